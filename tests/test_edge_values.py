"""Text that CSV could change, and a drift side without any value (rows altered for the tests)."""

import os

from pyspark.sql import functions as F

from caliper.plans import drift_reports
from caliper.sources.reports import read_csv, write_csv
from caliper.sources.tables import load


def test_csv_keeps_text_unchanged(spark, tmp_path):
    rows = spark.createDataFrame([(1, " H001"), (2, ""), (3, None), (4, 'a "q", b ')], "i int, s string")
    write_csv(rows, str(tmp_path / "t"))
    assert sorted(read_csv(spark, str(tmp_path / "t"), rows.schema).collect()) == sorted(rows.collect())


def test_drift_report_with_a_side_without_values(spark, sf0001, tmp_path):
    for name in ("patients", "patients_shifted"):
        table = load(spark, sf0001, name)
        if name == "patients_shifted":
            table = table.withColumn("hba1c", F.lit(None).cast("double"))
        table.write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    report = drift_reports.cohort_drift_report(spark, str(tmp_path)).first()
    psi = {r["feature"]: r["psi"] for r in drift_reports.psi_all_features(spark, str(tmp_path)).collect()}
    assert report["psi_hba1c"] is None
    assert all(abs(report[f"psi_{f}"] - psi[f]) < 1e-9 for f in ("age", "bmi", "systolic_bp"))
