"""Catalogue of the jobs a user can run by name over a folder of Parquet tables.

``python -m cohortkit <job> <data_dir>`` looks jobs up here.  Each job takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import audit, cohort, columns, dashboard, evaluation, features, ingest, requests, scoring, training
from cohortkit.streaming import requests as request_streams

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    out: dict[str, Job] = {
        "age_band_midpoint": columns.age_band_midpoint,
        "size_band_midpoint_cm": columns.size_band_midpoint_cm,
        "node_band_flag": columns.node_band_flag,
        "clip_malignancy_degree": columns.clip_malignancy_degree,
        "thyroid_token_flags": columns.thyroid_token_flags,
        "thyroid_stage_code": columns.thyroid_stage,
        "radius_grade_band": columns.radius_grade_band,
        "resolve_radiotherapy_flag": columns.resolve_radiotherapy_flag,
        "age_group_bucket": columns.age_group_bucket,
        "relapse_label": columns.relapse_label,
        "draw_categorical_fill": columns.draw_categorical_fill,
        "draw_uniform_int": columns.draw_uniform_int,
        "draw_normal_fill": columns.draw_normal_fill,
        "draw_gamma_fill": columns.draw_gamma_fill,
        "fill_missing_tumor_size": columns.fill_missing_tumor_size,
        "additive_risk_label": columns.additive_risk_label,
        "land_breast_bands": ingest.land_breast_bands,
        "land_cell_measures": ingest.land_cell_measures,
        "land_thyroid_records": ingest.land_thyroid_records,
        "profile_sources": ingest.profile_sources,
        "read_optional_source": ingest.read_optional_source,
        "write_cohort_csv": ingest.write_cohort_csv,
        "write_and_read_report": ingest.write_and_read_report,
        "harmonise_breast_bands": cohort.harmonise_breast_bands,
        "harmonise_cell_measures": cohort.harmonise_cell_measures,
        "harmonise_thyroid_records": cohort.harmonise_thyroid_records,
        "union_sources": cohort.union_sources,
        "cohort_value_origins": cohort.cohort_value_origins,
        "relapse_free_curve": cohort.relapse_free_curve,
        "build_cohort": cohort.build_cohort,
        "value_counts": dashboard.value_counts,
        "relapse_rate_by_cancer_type": dashboard.relapse_rate_by_cancer_type,
        "relapse_rate_by_source": dashboard.relapse_rate_by_source,
        "age_group_crosstab": dashboard.age_group_crosstab,
        "relapse_rate_by_stage": dashboard.relapse_rate_by_stage,
        "treatment_impact": dashboard.treatment_impact,
        "relapse_rate_by_smoking": dashboard.relapse_rate_by_smoking,
        "cohort_summary": dashboard.cohort_summary,
        "rate_severity_bands": dashboard.rate_severity_bands,
        "risk_factors": dashboard.risk_factors,
        "risk_factor_prevalence": dashboard.risk_factor_prevalence,
        "risk_factor_prevalence_by_source": dashboard.risk_factor_prevalence_by_source,
        "dashboard_report": dashboard.dashboard_report,
        "confusion_matrix": evaluation.confusion_matrix,
        "binary_metrics": evaluation.binary_metrics,
        "roc_auc": evaluation.roc_auc,
        "classification_report": evaluation.classification_report,
        "cross_val_recall": evaluation.cross_val_recall,
        "evaluation_report": evaluation.evaluation_report,
        "risk_level_tiers": evaluation.risk_level_tiers,
        "attach_model_stats": evaluation.attach_model_stats,
        "select_best_model": evaluation.select_best_model,
        "model_comparison": evaluation.model_comparison,
        "top_features": evaluation.top_features,
        "model_info": evaluation.model_info,
        "model_recall_trend": evaluation.model_recall_trend,
        "fold_score_calibration": evaluation.fold_score_calibration,
        "threshold_sweep": audit.threshold_sweep,
        "recall_by_patient_group": audit.recall_by_patient_group,
        "cohort_drift_by_run": audit.cohort_drift_by_run,
        "winner_lead_by_chance": audit.winner_lead_by_chance,
        "coerce_request_numbers": requests.coerce_request_numbers,
        "validate_requests": requests.validate_requests,
        "check_surgery_for_type": requests.check_surgery_for_type,
        "apply_form_defaults": requests.apply_form_defaults,
        "request_rejects_by_field": requests.request_rejects_by_field,
        "requests_by_client_day": requests.requests_by_client_day,
        "request_latency_by_channel": requests.request_latency_by_channel,
        "client_reject_rate": requests.client_reject_rate,
        "comparable_patient_rates": requests.comparable_patient_rates,
        "stratified_split": features.stratified_split,
        "stratified_folds": features.stratified_folds,
        "impute_median": features.impute_median,
        "standardize_numeric": features.standardize_numeric,
        "impute_mode": features.impute_mode,
        "one_hot_encode": features.one_hot_encode,
        "encode_features": features.encode_features,
        "approx_feature_medians": features.approx_feature_medians,
        "smote_oversample": training.smote_oversample,
        "smote_bucketed_approx": training.smote_bucketed_approx,
        "fit_logistic": training.fit_logistic,
        "fit_random_forest": training.fit_random_forest,
        "fit_gradient_boosting": training.fit_gradient_boosting,
        "fit_regularized_boosting": training.fit_regularized_boosting,
        "resampled_fit": training.resampled_fit,
        "train_and_evaluate": training.train_and_evaluate,
        "feature_importances": training.feature_importances,
        "score_cohort": training.score_cohort,
        "scored_risk_mix_by_cancer_type": training.scored_risk_mix_by_cancer_type,
        "save_and_load_model": training.save_and_load_model,
        "publish_model_versions": training.publish_model_versions,
        "score_requests": scoring.score_requests,
        "score_request_stream": request_streams.score_request_stream,
        "request_rejects_hourly_stream": request_streams.request_rejects_hourly_stream,
        "collapse_request_retries_stream": request_streams.collapse_request_retries_stream,
    }
    return out
