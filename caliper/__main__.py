"""Run one job from the command line and print (or save) its result.

    python -m caliper JOB DATA_DIR [--master local[*]] [--show 20] [--out PATH]
    python -m caliper --list
"""

from __future__ import annotations

import argparse
import importlib

JOBS = {
    "drift_reports": ["quantile_edges", "bin_histogram", "psi_all_features", "approx_psi_all_features",
                      "psi_severity_bands", "label_kl", "cohort_drift_report", "drift_by_site", "monthly_drift",
                      "label_rate_by_month", "score_drift_by_month", "feature_missing_rates", "readmission_rate_by_site",
                      "psi_band_changes_by_month"],
    "training_jobs": ["stratified_split", "feature_projection_job", "train_medians", "approx_train_medians",
                      "train_scaling", "scaled_model_rows", "balanced_weights", "readmission_model_parameters",
                      "logistic_fit_unweighted", "readmission_test_predictions", "readmission_model_metrics",
                      "unweighted_model_metrics", "smoker_fairness_report"],
    "monitoring": ["apply_threshold", "model_version_metrics", "approx_auc_by_version", "daily_model_metrics",
                   "site_model_metrics", "model_version_comparison", "fairness_by_version", "fairness_by_attribute",
                   "site_fairness", "monthly_fairness", "score_log_quarantine", "latest_prediction_upsert",
                   "prediction_log_export", "calibration_by_version",
                   "expected_calibration_error_by_month"],
    "retrieval_jobs": ["rag_retrieval_results", "rag_retrieval_metrics", "cosine_retrieval_results",
                       "top5_neighbour_table", "recall_at_k_curve", "relevant_doc_ranks", "normalized_embeddings",
                       "embedding_validation", "rag_qa_validation", "approx_top3_retrieval", "text_embedding"],
    "latency_reports": ["retrieval_latency_report", "latency_by_day_host", "latency_by_corpus_size",
                        "latency_run_summary", "approx_latency_percentiles", "latency_host_outliers"],
    "ingest_jobs": ["patients_validated", "patients_quarantine", "production_intake_current", "patients_csv_roundtrip",
                    "embedding_shard_ingest", "dataset_manifest", "dataset_summary", "table_fingerprint",
                    "production_batch_scoring"],
    "audit": ["audit_all_tasks"],
}
"""Job names by module; streaming jobs live in ``caliper.streaming.jobs``."""

STREAMING = ["streaming_intake_drift", "streaming_label_rate", "streaming_scoring", "streaming_prediction_metrics",
             "streaming_latency_windows", "streaming_score_drift"]


def find(name: str):
    if name in STREAMING:
        return getattr(importlib.import_module("caliper.streaming.jobs"), name)
    for module, names in JOBS.items():
        if name in names:
            return getattr(importlib.import_module(f"caliper.plans.{module}"), name)
    raise SystemExit(f"unknown job {name!r}; see --list")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m caliper", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="also write the result as Parquet to this path")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    if args.list or not args.job:
        for names in list(JOBS.values()) + [STREAMING]:
            for n in names:
                doc = (find(n).__doc__ or "").strip().splitlines()
                print(f"{n:40s} {doc[0] if doc else ''}")
        return
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    from caliper.session import build_session

    spark = build_session(args.master)
    df = find(args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
