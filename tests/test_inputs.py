"""Inputs as they arrive: tables as one file or as a folder of part files, and requests without a case."""

import os

from pyspark.sql import functions as F

from emberwise.operators.cleaning import ascii_names, resolve_target
from emberwise.plans.case_jobs import case_json_scan
from emberwise.plans.churn_jobs import approx_winsorize_bounds
from emberwise.plans.feature_jobs import impute_fill_values


def test_empty_lists_hold_no_case(spark, tmp_path):
    # Made-up requests.
    rows = [(1, "risk", '{"col": [], "col_1": []}'), (2, "risk", '{"col": ["1", "2"], "col_1": ["a", "b"]}')]
    spark.createDataFrame(rows, "request_id long, kind string, body string").write.parquet(str(tmp_path / "case_requests.parquet"))
    found = case_json_scan(spark, str(tmp_path)).collect()
    assert sorted((r.request_id, r.case_index) for r in found) == [(2, 0), (2, 1)]


def test_names_of_columns():
    assert resolve_target(["Label", "RISK‌_score", " risk - score"]) == (" risk - score", "risk_score")
    assert resolve_target(["y", "My-Label"], "my label") == ("My-Label", "my label")
    assert resolve_target(["a"], required=False) == (None, None)
    assert [n for _, _, n in ascii_names(["a b", "A-b", "نام", "a_b_1", "risk_score", "Target_Risk_Class", "x" * 90])] == ["a_b", "A_b_1", "col", "a_b_1_1", "target_risk_class", "Target_Risk_Class_1", "x" * 80]


def test_every_kept_column_has_a_fill_value(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = {r.column_name: r for r in impute_fill_values(spark, folder).collect()}
    ids = spark.read.parquet(f"{folder}/policy_raw.parquet").toPandas()
    assert found["policy_id"].fill_number == ids.policy_id.median() and found["customer_id"].fill_number == ids.customer_id.median()
    assert found["received_at"].kind == "timestamp" and found["received_at"].fill_time is not None


def test_bounds_of_a_column_without_values(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    snapshots = spark.read.parquet(f"{folder}/policyholders.parquet").withColumn("Avg_Claim_Amount", F.lit(None).cast("double"))
    snapshots.write.parquet(str(tmp_path / "policyholders.parquet"))
    found = approx_winsorize_bounds(spark, str(tmp_path)).collect()
    assert sorted((r.column_name, r.q, r.bound is None) for r in found) == [
        ("Avg_Claim_Amount", 0.005, True), ("Avg_Claim_Amount", 0.995, True), ("Total_Premium_Paid", 0.005, False), ("Total_Premium_Paid", 0.995, False)]
