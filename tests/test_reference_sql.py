"""Jobs compared with reference SQL run in DuckDB over the same tables (sf0.01)."""

import pytest

from caliper.plans import drift_reports, ingest_jobs, latency_reports, monitoring, retrieval_jobs, training_jobs
from caliper.streaming import jobs as streaming
from caliper.plans.sql import reference_sql
from tests.compare import assert_same_rows

JOBS = {
    "quantile_edges": drift_reports.quantile_edges,
    "psi_all_features": drift_reports.psi_all_features,
    "bin_histogram": drift_reports.bin_histogram,
    "label_kl": drift_reports.label_kl,
    "label_rate_by_month": drift_reports.label_rate_by_month,
    "readmission_rate_by_site": drift_reports.readmission_rate_by_site,
    "feature_missing_rates": drift_reports.feature_missing_rates,
    "psi_severity_bands": drift_reports.psi_severity_bands,
    "stratified_split": training_jobs.stratified_split,
    "train_medians": training_jobs.train_medians,
    "balanced_weights": training_jobs.balanced_weights,
    "apply_threshold": monitoring.apply_threshold,
    "model_version_metrics": monitoring.model_version_metrics,
    "fairness_by_version": monitoring.fairness_by_version,
    "score_log_quarantine": monitoring.score_log_quarantine,
    "retrieval_latency_report": latency_reports.retrieval_latency_report,
    "latency_by_day_host": latency_reports.latency_by_day_host,
    "patients_quarantine": ingest_jobs.patients_quarantine,
    "rag_retrieval_results": retrieval_jobs.rag_retrieval_results,
    "production_intake_current": ingest_jobs.production_intake_current,
    "daily_model_metrics": monitoring.daily_model_metrics,
    "site_model_metrics": monitoring.site_model_metrics,
    "model_version_comparison": monitoring.model_version_comparison,
    "fairness_by_attribute": monitoring.fairness_by_attribute,
    "site_fairness": monitoring.site_fairness,
    "monthly_fairness": monitoring.monthly_fairness,
    "latest_prediction_upsert": monitoring.latest_prediction_upsert,
    "prediction_log_export": monitoring.prediction_log_export,
    "latency_by_corpus_size": latency_reports.latency_by_corpus_size,
    "latency_run_summary": latency_reports.latency_run_summary,
    "streaming_prediction_metrics": streaming.streaming_prediction_metrics,
    "streaming_latency_windows": streaming.streaming_latency_windows,
    "top5_neighbour_table": retrieval_jobs.top5_neighbour_table,
    "recall_at_k_curve": retrieval_jobs.recall_at_k_curve,
    "relevant_doc_ranks": retrieval_jobs.relevant_doc_ranks,
    "cosine_retrieval_results": retrieval_jobs.cosine_retrieval_results,
    "rag_retrieval_metrics": retrieval_jobs.rag_retrieval_metrics,
    "rag_qa_validation": retrieval_jobs.rag_qa_validation,
    "embedding_validation": retrieval_jobs.embedding_validation,
    "dataset_summary": ingest_jobs.dataset_summary,
    "normalized_embeddings": retrieval_jobs.normalized_embeddings,
    "monthly_drift": drift_reports.monthly_drift,
    "drift_by_site": drift_reports.drift_by_site,
    "score_drift_by_month": drift_reports.score_drift_by_month,
    "cohort_drift_report": drift_reports.cohort_drift_report,
    "streaming_label_rate": streaming.streaming_label_rate,
    "streaming_intake_drift": streaming.streaming_intake_drift,
    "feature_projection": training_jobs.feature_projection_job,
    "patients_validated": ingest_jobs.patients_validated,
    "train_scaling": training_jobs.train_scaling,
    "scaled_model_rows": training_jobs.scaled_model_rows,
    "calibration_by_version": monitoring.calibration_by_version,
    "latency_host_outliers": latency_reports.latency_host_outliers,
    "expected_calibration_error_by_month": monitoring.expected_calibration_error_by_month,
    "site_calibration": monitoring.site_calibration,
    "unscored_patients": monitoring.unscored_patients,
    "psi_band_changes_by_month": drift_reports.psi_band_changes_by_month,
}


def test_streaming_score_drift_matches_batch_sql(spark, sf001):
    assert_same_rows(streaming.streaming_score_drift(spark, sf001), reference_sql("score_drift_by_month"), sf001)
