"""Jobs over single-case scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.cases import align_cases, fill_serving_defaults, scan_risk_cases
from ..sources.tables import CASE_REQUESTS_TABLE, read_table


def case_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk requests parsed into one row per case, plus one row per rejected request."""
    return scan_risk_cases(read_table(spark, tables_dir, CASE_REQUESTS_TABLE)).drop("case")


def align_case_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted risk cases aligned to the 52 training features."""
    return align_cases(scan_risk_cases(read_table(spark, tables_dir, CASE_REQUESTS_TABLE)))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned risk cases with serving defaults for missing features."""
    return fill_serving_defaults(align_case_values(spark, tables_dir))
