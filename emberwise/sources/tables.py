"""Loading the raw input tables of a portfolio folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POLICY_TABLE = "policy_raw"
POLICYHOLDER_TABLE = "policyholders"
REPORT_LINES_TABLE = "report_lines"
CASE_REQUESTS_TABLE = "case_requests"
RESPONSES_TABLE = "llm_responses"
RISK_PREDICTIONS_TABLE = "risk_predictions"
CHURN_PREDICTIONS_TABLE = "churn_predictions"
RETENTION_ACTIONS_TABLE = "retention_actions"
CONVERSATIONS_TABLE = "conversations"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a portfolio folder by its name."""
    return spark.read.parquet(table_path(tables_dir, name))
