"""Sources and sinks: optional sources, text and JSON round trips, idempotent landing."""

import os

from cohortkit import presets
from cohortkit.functions.bands import range_midpoint_int
from cohortkit.plans import ingest
from cohortkit.session import output_path
from cohortkit.sources.landing import land_once
from cohortkit.sources.tables import read_csv, read_optional, write_csv


def test_missing_source_is_empty_with_schema(spark, tmp_path):
    df = read_optional(spark, str(tmp_path / "absent.parquet"), ingest.CELL_SCHEMA)
    assert df.count() == 0
    assert df.schema == ingest.CELL_SCHEMA


def test_empty_source_is_empty(spark, tmp_path):
    empty = tmp_path / "empty"
    spark.createDataFrame([], ingest.CELL_SCHEMA).write.parquet(str(empty))
    assert read_optional(spark, str(empty), ingest.CELL_SCHEMA).count() == 0


def test_csv_round_trip_keeps_none_nulls_and_punctuation(spark, tmp_path):
    base = {c: None for c in presets.COHORT_SCHEMA.fieldNames()}
    rows = []
    for i, (gene, surgery) in enumerate([("None", ""), (None, 'a "quoted", value'), ("BRCA1/2", "x,y"),
                                         ("Not Applicable", "line\nbreak"), (" pad ", "\\N"), ("\\\\N", "\\x")]):
        r = dict(base, record_id=i, Gene_Mutations=gene, Surgery_Type=surgery, BMI=0.1 + 0.2, Age=i)
        rows.append(tuple(r[c] for c in presets.COHORT_SCHEMA.fieldNames()))
    df = spark.createDataFrame(rows, presets.COHORT_SCHEMA)
    path = str(tmp_path / "cohort_csv")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, presets.COHORT_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_output_path_of_a_uri_ignores_the_working_directory(spark, tmp_path, monkeypatch):
    before = output_path(spark, "landed", "t", "hdfs://store/tables/t.parquet")
    monkeypatch.chdir(tmp_path)
    assert output_path(spark, "landed", "t", "hdfs://store/tables/t.parquet") == before


def test_huge_band_gets_the_default(spark):
    row = spark.createDataFrame([("99999999999-99999999999", "40-49")], "a string, b string")
    assert tuple(row.select(range_midpoint_int("a"), range_midpoint_int("b")).first()) == (50, 44)


def test_landing_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "landed")
    first = spark.createDataFrame([(1, "?"), (2, "x")], "k long, v string")
    land_once(first, path, count_by="v")
    second = spark.createDataFrame([(9, "changed")], "k long, v string")
    again = land_once(second, path, count_by="v")
    assert sorted(map(tuple, again.collect())) == [(1, "?"), (2, "x")]
