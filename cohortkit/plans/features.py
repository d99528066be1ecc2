"""Feature jobs: label, exact stratified split and folds, imputation, scaling, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import binary_label, nan_to_null
from cohortkit.operators import features as FE
from cohortkit.operators import sampling
from cohortkit.session import read_table


def labelled_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows with the 0/1 training label (1 only for exactly 'Yes')."""
    return read_table(spark, data_dir, "patient_cohort").withColumn("label", binary_label(presets.LABEL))


def split_cohort(spark: SparkSession, data_dir: str, seed: int = presets.SEED) -> DataFrame:
    """Labelled cohort rows with an exact stratified 80/20 ``split``."""
    return sampling.stratified_split(labelled_cohort(spark, data_dir), "label", "record_id", 0.2, seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint train/test assignment with exact test size and class shares kept."""
    return split_cohort(spark, data_dir).select("record_id", "label", "split")


def training_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = presets.SEED) -> DataFrame:
    """Training rows with class-stratified fold numbers 0..k-1."""
    train = split_cohort(spark, data_dir, seed).where(F.col("split") == "train")
    return sampling.stratified_folds(train, "label", "record_id", k, seed)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled, class-stratified fold numbers 0..4 for the training rows."""
    return training_folds(spark, data_dir).select("record_id", "label", "fold")


MEASURED = ["time", "tumor_size", "lymph_node_status"]


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing measurements filled with each column's exact median over the table."""
    df = read_table(spark, data_dir, "cell_measures")
    med = FE.medians(df, MEASURED)
    return df.select("id", *[FE.fill_median(c, med[c]).alias(c) for c in MEASURED])


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven numeric features centred and scaled by mean and population sd."""
    df = read_table(spark, data_dir, "patient_cohort")
    mom = FE.moments(df, presets.NUMERIC_FEATURES)
    cols = []
    for c in presets.NUMERIC_FEATURES:
        mean, sd = mom[c]
        x = nan_to_null(F.col(c).cast("double"))
        cols.append(FE.standardise(x, mean, sd, zero_sd=1.0).alias(f"{c}_z"))
    return df.select("record_id", *cols)


MODE_COLUMNS = ["Smoking_Alcohol_History", "Gene_Mutations", "Surgery_Type"]


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing categorical values filled with each column's most frequent value."""
    df = read_table(spark, data_dir, "patient_cohort")
    mod = FE.modes(df, MODE_COLUMNS)
    return df.select("record_id", *[
        (F.coalesce(F.col(c), F.lit(mod[c])) if mod[c] is not None else F.col(c)).alias(c) for c in MODE_COLUMNS])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen categorical features as indicators in sorted level order."""
    df = read_table(spark, data_dir, "patient_cohort")
    cats = presets.CATEGORICAL_FEATURES
    lev = FE.levels(df, cats)
    names, cols = [], []
    for c in cats:
        kept = FE.kept_levels(lev[c])
        names += [f"{c}_{level}" for level in kept]
        cols += FE.indicators(F.col(c), kept)
    return df.select(
        "record_id",
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("names"),
        F.array(*cols).cast("array<double>").alias("indicators"),
    )


def fit_encoder(split: DataFrame) -> FE.FeatureEncoderModel:
    """Fit the cohort encoder on the training rows of a split cohort."""
    return FE.FeatureEncoder().fit(split.where(F.col("split") == "train"))


def encoded_cohort(spark: SparkSession, data_dir: str, seed: int = presets.SEED):
    """(split cohort with a ``features`` array, fitted encoder)."""
    split = split_cohort(spark, data_dir, seed)
    encoder = fit_encoder(split)
    return split.withColumn("features", encoder.feature_array()), encoder


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort row encoded with statistics fitted on the training rows only."""
    encoded, encoder = encoded_cohort(spark, data_dir)
    names = F.array(*[F.lit(n) for n in encoder.feature_names()]).cast("array<string>")
    return encoded.select("record_id", "split", names.alias("names"), "features")


def approx_feature_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median estimate of each numeric feature with rank error at most n / ``accuracy``.

    One pass of ``percentile_approx`` sketches (mergeable, bounded memory); the
    estimate is always a value present in the column.
    """
    df = read_table(spark, data_dir, "patient_cohort")
    aggs = []
    for c in presets.NUMERIC_FEATURES:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.percentile_approx(x, 0.5, accuracy).alias(f"{c}__m"), F.count(x).alias(f"{c}__n")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("feature"),
                 F.col(f"{c}__m").cast("double").alias("median_estimate"), F.col(f"{c}__n").alias("n"))
        for i, c in enumerate(presets.NUMERIC_FEATURES)
    ]))
    return one.select(rows.alias("r")).select("r.*").orderBy("pos").drop("pos")
