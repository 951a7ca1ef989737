"""Jobs run over the small dirty tables (nulls, repeated rows, repeated keys) and keep their laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from emberwise.plans import (churn_jobs, policy_jobs)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_split_sizes_and_shares(spark, sf001):
    split = policy_jobs.stratified_split(spark, sf001)
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    n = sum(sizes.values())
    assert sizes["test"] == math.ceil(0.15 * n)
    assert sizes["val"] == -(-3 * (n - sizes["test"]) // 17)
    labelled = policy_jobs.filter_labeled(spark, sf001).count()
    assert n == labelled


def test_dedup_equals_upsert_and_is_keyed(spark, sf001):
    d = churn_jobs.dedup_keep_last(spark, sf001)
    keys = d.groupBy("Customer_ID", "Last_Expiration_Date").count().where(F.col("count") > 1).count()
    assert keys == 0
    assert d.exceptAll(churn_jobs.upsert_policyholder_snapshots(spark, sf001)).count() == 0
