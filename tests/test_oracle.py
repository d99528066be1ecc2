"""Every job that has SQL stating its result must equal that SQL on the small and odd tables."""

import os

import pytest

from cohortkit.plans import sql as job_sql
from cohortkit.plans.catalog import jobs
from tests.oracle import assert_same, duck

# Jobs whose SQL fixes the row order too.
ORDERED = {
    "value_counts", "relapse_rate_by_cancer_type", "relapse_rate_by_source", "age_group_crosstab",
    "relapse_rate_by_stage", "treatment_impact", "relapse_rate_by_smoking", "rate_severity_bands",
    "model_comparison", "top_features", "model_recall_trend", "risk_factor_prevalence", "risk_factor_prevalence_by_source",
    "request_rejects_by_field", "requests_by_client_day", "fold_score_calibration", "threshold_sweep",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", job_sql.available())
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = jobs()[name](spark, data_dir)
    assert_same(df, duck(data_dir), job_sql.load(name), ordered=name in ORDERED)
