"""Where the values of a harmonised cohort come from: measured, defaulted, constant or drawn at random."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import band_bounds, nan_to_null, strip
from cohortkit.operators.harmonise import thyroid_radiotherapy

ORIGINS = ["measured", "defaulted", "constant", "drawn"]


@dataclass
class Origins:
    """How a harmoniser fills the cohort columns of one source.

    ``known`` says for each column taken from the source when its field gives
    a value; otherwise the column's default stands in.  ``drawn`` says when a
    random draw decides a row's value instead.  Columns named nowhere are
    always drawn.
    """

    constants: Sequence[str]
    known: Mapping[str, Column]
    drawn: Mapping[str, Column] = field(default_factory=dict)

    def count(self, raw: DataFrame, source: str) -> DataFrame:
        """A row for each cohort column with the number of values of each origin, from one aggregation."""
        columns = [*presets.FEATURES, presets.LABEL]
        counts = []
        for name in columns:
            drawn = self.drawn.get(name, F.lit(name not in self.known and name not in self.constants))
            fixed, known = F.lit(name in self.constants), self.known.get(name, F.lit(False))
            counts.append(F.struct(F.lit(name).alias("cohort_column"), *[F.count_if(c).alias(o) for o, c in zip(ORIGINS, [
                ~fixed & ~drawn & known, ~fixed & ~drawn & ~known, fixed, ~fixed & drawn])]).alias(name))
        one = raw.agg(*counts)
        return one.select(F.explode(F.array(*columns)).alias("o")).select(F.lit(source).alias("source"), "o.*")


def _parses(c: str) -> Column:
    return F.coalesce(band_bounds(c)[0], F.lit(False))


def breast_band_origins() -> Origins:
    """Origins under ``harmonise_breast_bands``."""
    return Origins(
        constants=["Sex", "Cancer_Type", "Metastasis", "Tumor_Type", "Previous_Reoccurrence"],
        known={"Age": _parses("age"), "Tumor_Size_cm": _parses("tumor_size"), "Lymph_Nodes_Involved": _parses("inv_nodes"),
               "Tumor_Grade": F.col("deg_malig").isNotNull(), "Radiation_Therapy": F.col("irradiat").isNotNull(),
               "Relapse": F.col("class").isNotNull()})


def cell_measure_origins() -> Origins:
    """Origins under ``harmonise_cell_measures``."""
    return Origins(
        constants=["Sex", "Cancer_Type", "Metastasis", "Tumor_Type", "Previous_Reoccurrence"],
        known={"Tumor_Size_cm": F.lit(True), "Lymph_Nodes_Involved": nan_to_null("lymph_node_status").isNotNull(),
               "Tumor_Grade": nan_to_null("worst_radius").isNotNull(), "Relapse": F.col("outcome").isNotNull(),
               "Time_Since_Treatment_Months": F.col("time").isNotNull()},
        drawn={"Tumor_Size_cm": nan_to_null("tumor_size").isNull()})


def thyroid_record_origins(raw: DataFrame) -> Origins:
    """Origins under ``harmonise_thyroid_records``."""
    fields = {"Age": "patient_age", "Sex": "gender", "Smoking_Alcohol_History": "smoking", "Metastasis": "m_category",
              "Lymph_Nodes_Involved": "n_category", "Relapse": "recurred"}
    return Origins(
        constants=["Cancer_Type", "Tumor_Type", "Hormone_Receptor", "Surgery_Type", "Hormone_Therapy", "Previous_Reoccurrence"],
        known={name: F.col(c).isNotNull() for name, c in fields.items()} | {
            "Tumor_Stage": F.coalesce(strip("stage").isin(list(presets.THYROID_STAGES)), F.lit(False)),
            "Radiation_Therapy": thyroid_radiotherapy(raw).isNotNull()},
        drawn={"Smoking_Alcohol_History": F.coalesce(strip("smoking") == "Yes", F.lit(False))})
