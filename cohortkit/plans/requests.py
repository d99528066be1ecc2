"""Jobs over the stream of scoring requests received as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions import bucket_right_closed
from cohortkit.operators.reports import AGE_EDGES
from cohortkit.operators.validate import apply_defaults, coerce_numeric, surgery_warning, validate
from cohortkit.session import read_table, spread, store_by_validity, table_path

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_requests")


def requests_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table spread over all cores, for row-local CPU-heavy checks."""
    return spread(read_table(spark, data_dir, "risk_requests"))


def coerce_request_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven numeric fields as int and double; junk, blanks and NaN become NULL."""
    df = coerce_numeric(requests_spread(spark, data_dir))
    return df.select("request_id", "received_at", "Age", "BMI", "Tumor_Stage", "Tumor_Grade", "Tumor_Size_cm",
                     "Time_Since_Treatment_Months", "Follow_Up_Visits")


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(requests_spread(spark, data_dir)).select(
        "request_id", "received_at", *presets.FEATURES, "valid", "reasons")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with typed fields, ``valid`` and the (field, reason) list.

    The rows are checked and written once; rejected rows lie, with their
    reasons, in a quarantine folder of their own.
    """
    return store_by_validity(validated(spark, data_dir), "risk_requests", table_path(data_dir, "risk_requests"))


def check_surgery_for_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn where the surgery is not offered for the request's cancer type."""
    df = requests(spark, data_dir)
    return df.select("request_id", "received_at", "Cancer_Type", "Surgery_Type",
                     surgery_warning(F.col("Cancer_Type"), F.col("Surgery_Type")).alias("surgery_warning"))


def apply_form_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial requests completed with the form defaults where a field is NULL."""
    return apply_defaults(requests(spark, data_dir)).select("request_id", "received_at", *presets.FEATURES)


def schema_position(field: str) -> F.Column:
    """Place of a field name in the record schema."""
    return F.array_position(F.array(*[F.lit(f) for f in presets.FEATURES]), F.col(field))


def request_rejects_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows and distinct requests per (field, reason), most frequent first."""
    # Exploding the reasons keeps only rejected rows (an empty list gives none) without a filter on
    # validity, which the optimizer would rewrite into a copy of every field's parsing expression.
    pairs = validated(spark, data_dir).select("request_id", F.explode("reasons").alias("r")).select(
        "request_id", "r.field", "r.reason")
    return (
        pairs.groupBy("field", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"), F.count_distinct("request_id").alias("distinct_requests"))
        .orderBy(F.desc("rejected_rows"), schema_position("field"), "reason")
    )


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def requests_by_client_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct requests, retries and late rows per client and UTC day.

    The hot client is spread over many partial aggregates before the shuffle;
    the exact distinct count runs on (client, day, request) keys, which are
    already deduplicated map-side.
    """
    df = requests(spark, data_dir).select(
        "client_id", utc_day(F.col("received_at")).alias("day"), "request_id",
        ((F.unix_micros("received_at") - F.unix_micros("submitted_at")) > F.lit(MICROS_PER_HOUR)).alias("late"))
    per_request = df.groupBy("client_id", "day", "request_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("late").alias("late_n"))
    return (
        per_request.groupBy("client_id", "day")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_requests"), F.sum("late_n").alias("late_rows"))
        .select("client_id", "day", "rows", "distinct_requests",
                (F.col("rows") - F.col("distinct_requests")).alias("retries"), "late_rows")
        .orderBy("day", F.desc("rows"), "client_id")
    )


def request_latency_by_channel(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Delay from submission to arrival per channel and UTC day of arrival.

    median_seconds and p95_seconds come from mergeable percentile sketches
    (rank error at most rows / ``accuracy``), so a busy channel-day is never
    held in one task; rows and late_rows (more than one hour) are exact.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(1_000_000.0)
    df = requests(spark, data_dir).select("channel", utc_day(F.col("received_at")).alias("day"),
                                          delay.alias("delay"))
    return (
        df.groupBy("channel", "day")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("q"),
             F.count_if(F.col("delay") > F.lit(3600.0)).alias("late_rows"))
        .select("channel", "day", "rows", F.col("q")[0].alias("median_seconds"),
                F.col("q")[1].alias("p95_seconds"), "late_rows")
        .orderBy("day", "channel")
    )


def client_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and rejects per client and UTC week, with the reason most rejected rows carry.

    ``week_start`` is the Monday.  Ties between reasons go to the earlier field
    of the record schema, then to the reason first in order.  Each request
    adds one entry without a field beside its reasons, so one pass over the
    validated rows counts both, and busy clients are combined before the
    shuffle.
    """
    every = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("reason")))
    entries = validate(requests_spread(spark, data_dir)).select(
        "client_id", F.trunc(utc_day(F.col("received_at")), "week").alias("week_start"), "valid",
        F.inline(F.concat(every, "reasons")))
    counts = entries.groupBy("client_id", "week_start", "field", "reason").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("valid")).alias("rejected"))
    total = F.col("field").isNull()
    first = F.when(~total, F.struct((-F.col("n")).alias("n"), schema_position("field").alias("at"), "reason", "field"))
    return counts.groupBy("client_id", "week_start").agg(
        F.max(F.when(total, F.col("n"))).alias("requests"), F.max(F.when(total, F.col("rejected"))).alias("rejected"),
        F.min(first).alias("top"),
    ).select("client_id", "week_start", "requests", "rejected", (F.col("rejected") / F.col("requests")).alias("reject_rate"),
             F.col("top.field").alias("top_field"), F.col("top.reason").alias("top_reason"))


def comparable_patient_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid request, the cohort's records of equal cancer type, stage and age group, and their relapses.

    Requests without comparable records have 0, 0 and no rate.  The table of
    rates is broadcast: valid requests know only the schema's cancer types,
    stages and age groups, which bounds it at a few hundred rows.
    """
    stages = presets.RANGES["Tumor_Stage"]
    group = ["Cancer_Type", "Tumor_Stage", "age_group"]
    records = read_table(spark, data_dir, "patient_cohort").where(
        F.col("Cancer_Type").isin(presets.DOMAINS["Cancer_Type"]) & F.col("Tumor_Stage").between(*stages)
    ).select("record_id", *group[:2], bucket_right_closed("Age", AGE_EDGES).alias("age_group"), presets.LABEL)
    rates = records.where(F.col("age_group").isNotNull()).dropDuplicates(["record_id"]).groupBy(*group).agg(
        F.count(F.lit(1)).alias("comparable"), F.count_if(F.col(presets.LABEL) == "Yes").alias("relapsed"))
    # A generator keeps the valid rows: a filter would copy every field's parser into itself.
    row = F.struct("request_id", "received_at", *group[:2], bucket_right_closed("Age", AGE_EDGES).alias("age_group"))
    wanted = validated(spark, data_dir).select(F.inline(F.when(F.col("valid"), F.array(row))))
    return wanted.join(F.broadcast(rates), group, "left").select(
        "request_id", "received_at", F.coalesce("comparable", F.lit(0)).alias("comparable"),
        F.coalesce("relapsed", F.lit(0)).alias("relapsed"),
        (F.col("relapsed") * F.lit(100.0) / F.col("comparable")).alias("relapse_rate"))
