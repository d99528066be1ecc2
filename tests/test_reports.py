"""Reports that SQL does not state: the dashboard bundle, value origins, type inference and chance leads."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.operators import features, reports
from cohortkit.operators.followup import event_free_curve
from cohortkit.plans import audit, cohort, dashboard
from cohortkit.session import read_table
from cohortkit.sources.text import VERBATIM, infer_types, read_inferred


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dashboard_equals_the_single_reports(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    bundle = {}
    for r in dashboard.dashboard_report(spark, data_dir).collect():
        bundle.setdefault(r.section, []).append(json.loads(r.payload))
    single = {"relapse_by_cancer_type": dashboard.relapse_rate_by_cancer_type, "age_group_crosstab": dashboard.age_group_crosstab,
              "relapse_by_stage": dashboard.relapse_rate_by_stage, "treatment_impact": dashboard.treatment_impact,
              "relapse_by_smoking": dashboard.relapse_rate_by_smoking, "summary": dashboard.cohort_summary}
    for name, job in single.items():
        assert bundle[name] == [json.loads(r) for r in job(spark, data_dir).toJSON().collect()], name
    assert len(bundle) == 8


def test_dashboard_scans_the_cohort_once(spark, small_dir, monkeypatch):
    scans = []
    monkeypatch.setattr(reports, "cut_lineage", lambda df: scans.append(df) or df.sparkSession.createDataFrame(df.collect(), df.schema))
    sections = reports.dashboard_sections(read_table(spark, small_dir, "patient_cohort"), read_table(spark, small_dir, "model_evaluations"))
    assert len(scans) == 1 and scans[0]._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in sections.values()]
    assert not any("patient_cohort" in p for p in plans)


def test_value_origins_follow_the_harmonised_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = cohort.cohort_value_origins(spark, data_dir).collect()
    assert len(rows) == 69
    for r in rows:
        assert r.measured + r.defaulted + r.constant + r.drawn == read_table(spark, data_dir, r.source).count()
        assert r.constant == 0 or r.measured + r.defaulted + r.drawn == 0
    # A drawn value changes with the seed, any other value doesn't.
    for source, harmonise in (("breast_bands", cohort.H.harmonise_breast_bands), ("cell_measures", cohort.H.harmonise_cell_measures),
                              ("thyroid_records", cohort.H.harmonise_thyroid_records)):
        raw = read_table(spark, data_dir, source)
        one, other = (harmonise(raw, seed).collect() for seed in (1, 2))
        for r in (r for r in rows if r.source == source):
            changed = sum(a[r.cohort_column] != b[r.cohort_column] for a, b in zip(one, other))
            assert changed <= r.drawn and (r.drawn == 0 or changed > 0), r


def test_types_of_made_up_columns(spark, tmp_path):
    columns = {
        "whole": ["1", " -7 ", "+3", "NaN", "9223372036854775807", "?"], "too_long": ["1", "9223372036854775808", "", "2", "3", "NA"],
        "number": ["1", ".5", "2.", "-1e-3", "Infinity", "None"], "one text": ["1", "2", "3", "4", "x", "6"],
        "tokens": ["?", "", "NaN", "null", "None", "N/A"], "wide digits": ["１", "2", "3", "4", "5", "6"],
        "suffix": ["1d", "2", "3", "4", "5", "6"], "sign": ["-", "1", "2", "3", "4", "5"], "line": ["1\n", "2", "3", "4", "5", "6\n7"]}
    table = spark.createDataFrame(list(zip(*columns.values())), [*columns])
    path = str(tmp_path / "text")
    table.repartition(3).write.options(**VERBATIM).options(header="true", quoteAll="true").csv(path)
    types = infer_types(spark, path)
    found = {r.column_name: (r.type, r.missing, r.present) for r in types.collect()}
    assert found == {"whole": ("bigint", 2, 4), "too_long": ("double", 2, 4), "number": ("double", 1, 5), "one text": ("string", 0, 6),
                     "tokens": ("string", 6, 0), "wide digits": ("string", 0, 6), "suffix": ("string", 0, 6), "sign": ("string", 0, 6),
                     "line": ("string", 0, 6)}
    typed = read_inferred(spark, path, types)
    assert {c: typed.where(F.col(f"`{c}`").isNull()).count() for c in typed.columns} == {c: n for c, (_, n, _) in found.items()}


def test_even_split_odds():
    for a, b in [(8, 2), (5, 0), (0, 0), (7, 7), (300, 371), (17, 16), (2, 8), (0, 900)]:
        n, few = a + b, min(a, b)
        exact = 1.0 if a == b else min(1.0, 2 * sum(math.comb(n, i) for i in range(few + 1)) / 2**n)
        assert math.isclose(audit._even_split_odds(a, b), exact, rel_tol=1e-10)
    assert audit._even_split_odds(10**6, 10**6 + 5000) < 0.001


def test_winner_lead(spark, data_root):
    rows = audit.winner_lead_by_chance(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and all(r.winner != r.other_model and r.only_winner + r.only_other <= r.compared and 0 < r.p_value <= 1 for r in rows)


def test_event_free_curve_by_hand(spark):
    rows = [("a", 1, True), ("a", 2, False), ("a", 3, True), ("a", 3, True), ("a", None, True), ("b", 5, True)]
    curve = event_free_curve(spark.createDataFrame(rows, "g string, t int, e boolean"), "g", "t", F.col("e"))
    assert sorted(map(tuple, curve.collect())) == [("a", 1, 1, 4, 0.75), ("a", 2, 0, 3, 0.75), ("a", 3, 2, 2, 0.0), ("b", 5, 1, 1, 0.0)]


def test_unknown_figures_do_not_win(spark):
    runs = spark.createDataFrame([(1, "Logistic Regression", None), (1, "Random Forest", 0.2)], "run_id int, model string, recall double")
    assert reports.winners(runs).first().best_model == "Random Forest"
    assert features.moments(spark.createDataFrame([(1.0,), (3.0,), (math.nan,), (None,)], "x double"), ["x"]) == {"x": (2.0, 1.0)}


def test_build_cohort_holds_all_sources(spark, small_dir):
    built = cohort.build_cohort(spark, small_dir)
    tags = {r[0]: r[1] for r in built.groupBy(presets.SOURCE_TAG).count().collect()}
    assert len(tags) == 8 and tags[presets.REAL_SOURCES[0]] == read_table(spark, small_dir, "breast_bands").count()
    assert built.where("BMI < 15 or BMI > 50").count() == 0
