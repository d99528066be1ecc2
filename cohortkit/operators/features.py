"""Feature preparation: median / mode imputation, standardisation, one-hot indicators.

The fitted statistics are small (one number or level list per column), so
fitting is a handful of aggregations whose results reach the driver, and
applying them is a single projection of built-in expressions.
``FeatureEncoder`` packages the steps as a persistable ``pyspark.ml``
estimator so that a fitted encoder and a classifier save and load together
as one ``PipelineModel`` and also transform streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import nan_to_null
from cohortkit.session import cut_lineage


def medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over non-null, non-NaN values (mean of the middle two).

    Values are counted for all columns together and cut into ranges of nearly
    equal row counts.  The ranges' totals tell which ones hold the middle
    ranks, and only those, at most two per column, are searched.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), nan_to_null(F.col(c).cast("double")).alias("x")) for c in cols])).alias("p"))
    counts = pairs.select("p.*").where(F.col("x").isNotNull()).groupBy("c", "x").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts.repartitionByRange("c", "x").withColumn("range", F.spark_partition_id()))

    through = F.sum("n").over(Window.partitionBy("c").orderBy("range"))
    ranges = counts.groupBy("c", "range").agg(F.sum("n").alias("n")).select(
        "c", "range", (through - F.col("n")).alias("below"), through.alias("through"),
        F.sum("n").over(Window.partitionBy("c")).alias("total"))
    lower, upper = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = ranges.where((F.col("through") > lower) & (F.col("below") <= upper)).drop("through")
    last = F.col("below") + F.sum("n").over(Window.partitionBy("c", "range").orderBy("x"))
    found = counts.join(F.broadcast(middle), ["c", "range"]).withColumn("last", last).where(
        (F.col("last") > lower) & (F.col("last") - F.col("n") <= upper))
    rows = found.groupBy("c").agg(((F.min("x") + F.max("x")) / 2).alias("median")).collect()
    return dict.fromkeys(cols) | {r["c"]: r["median"] for r in rows}


def moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(mean, population sd) of each column over its values that are neither null nor NaN."""
    aggs = []
    for c in cols:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in cols}


def modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column; ties go to the smallest in byte order.

    One distributed count per (column, value) for all columns at once, then
    ``min_by`` over the counts: no buffer ever holds a column's distinct values.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])).alias("p")).select("p.*")
    counts = pairs.where(F.col("v").isNotNull()).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("c").agg(F.min_by("v", F.struct((-F.col("n")).alias("n"), F.col("v").alias("v"))).alias("m"))
    found = {r["c"]: r["m"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null values of each column in byte order, found for all columns in one distributed pass."""
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])))
    found: dict[str, list[str]] = {c: [] for c in cols}
    for row in pairs.where(F.col("v").isNotNull()).distinct().collect():
        found[row["c"]].append(row["v"])
    return {c: sorted(values) for c, values in found.items()}


def kept_levels(values: Sequence[str]) -> list[str]:
    """Indicator levels kept: a two-level column keeps only its second level."""
    return list(values[1:]) if len(values) == 2 else list(values)


def fill_median(c: str, median: float | None) -> Column:
    x = nan_to_null(F.col(c).cast("double"))
    return x if median is None else F.coalesce(x, F.lit(float(median)))


def standardise(x: Column, mean: float | None, sd: float | None, zero_sd: float = 1.0) -> Column:
    """(x - mean) / sd, dividing by ``zero_sd`` when sd is 0."""
    if mean is None:
        return x
    scale = sd if sd not in (None, 0.0) else zero_sd
    return (x - F.lit(float(mean))) / F.lit(float(scale))


def indicators(c: Column, kept: Sequence[str]) -> list[Column]:
    """1.0 where the value equals the level, else 0.0 (NULL and unseen values give zeros)."""
    return [F.when(c == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)) for level in kept]


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric feature columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical feature columns",
                            TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=list(presets.NUMERIC_FEATURES),
                         categoricalCols=list(presets.CATEGORICAL_FEATURES), outputCol="features")


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits imputation, scaling and indicator levels on training rows only."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "FeatureEncoderModel":
        num = self.getOrDefault(self.numericCols)
        cat = self.getOrDefault(self.categoricalCols)
        med = medians(df, num)
        filled = df.select(*[fill_median(c, med[c]).alias(c) for c in num])
        mom = moments(filled, num)
        mod = modes(df, cat)
        imputed = df.select(*[F.coalesce(F.col(c), F.lit(mod[c])).alias(c) for c in cat])
        lev = levels(imputed, cat)
        model = FeatureEncoderModel(
            numericCols=num, categoricalCols=cat, outputCol=self.getOrDefault(self.outputCol),
            medians=[med[c] if med[c] is not None else float("nan") for c in num],
            means=[mom[c][0] if mom[c][0] is not None else float("nan") for c in num],
            stds=[mom[c][1] if mom[c][1] is not None else 0.0 for c in num],
            modes=[mod[c] if mod[c] is not None else "" for c in cat],
            hasMode=[mod[c] is not None for c in cat],
            levels=[kept_levels(lev[c]) for c in cat],
        )
        return model


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted statistics: numerics first (median-filled, standardised), then indicators."""

    medians = Param(Params._dummy(), "medians", "fitted medians", TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population sds", TypeConverters.toListFloat)
    modes = Param(Params._dummy(), "modes", "fitted modes", TypeConverters.toListString)
    hasMode = Param(Params._dummy(), "hasMode", "whether a mode was found", TypeConverters.toList)
    levels = Param(Params._dummy(), "levels", "kept indicator levels per column", TypeConverters.toList)

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol=None, medians=None, means=None,
                 stds=None, modes=None, hasMode=None, levels=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def feature_names(self) -> list[str]:
        names = list(self.getOrDefault(self.numericCols))
        for c, kept in zip(self.getOrDefault(self.categoricalCols), self.getOrDefault(self.levels)):
            names += [f"{c}_{level}" for level in kept]
        return names

    def feature_columns(self) -> list[Column]:
        """The encoded features as a list of double expressions, in ``feature_names`` order."""
        import math

        out = []
        for c, med, mean, sd in zip(self.getOrDefault(self.numericCols), self.getOrDefault(self.medians),
                                    self.getOrDefault(self.means), self.getOrDefault(self.stds)):
            med = None if med is None or math.isnan(med) else med
            mean = None if mean is None or math.isnan(mean) else mean
            out.append(standardise(fill_median(c, med), mean, sd))
        for c, mode, has, kept in zip(self.getOrDefault(self.categoricalCols), self.getOrDefault(self.modes),
                                      self.getOrDefault(self.hasMode), self.getOrDefault(self.levels)):
            value = F.coalesce(F.col(c), F.lit(mode)) if has else F.col(c)
            out += indicators(value, kept)
        return out

    def feature_array(self) -> Column:
        return F.array(*self.feature_columns())

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.outputCol), array_to_vector(self.feature_array()))
