"""Follow-up of patients over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def event_free_curve(df: DataFrame, group: str, time: str, event: Column) -> DataFrame:
    """Share of each group that stays free of an event up to each time at which one of its rows ends.

    Rows without the event count as at risk until their last time (the product-limit estimate).  Rows are first
    combined into one row per group and time, so the running product covers distinct times only.
    """
    ends = df.where(F.col(time).isNotNull()).groupBy(group, time).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(event).alias("events"))
    later, earlier = Window.partitionBy(group).orderBy(F.desc(time)), Window.partitionBy(group).orderBy(time)
    at_risk = ends.withColumn("at_risk", F.sum("rows").over(later))
    return at_risk.withColumn("event_free", F.product(1 - F.col("events") / F.col("at_risk")).over(earlier)).drop("rows")
