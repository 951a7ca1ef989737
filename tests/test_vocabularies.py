"""Closed vocabularies are the same whether their values are listed in every task or joined."""

import datetime as dt

from pyspark.sql import functions as F
from emberwise.functions.text import MISSING
from emberwise.plans.feature_jobs import closed_vocabulary
from emberwise.plans.policy_jobs import stratified_split

from helpers import rows_of


def test_listed_and_joined_vocabularies_agree(spark, tmp_path):
    day = dt.datetime(2025, 1, 1)
    rows = [(i, day, ["tile", "Tile ", None][i % 3], f"agent {i // 2}", str(i % 4 + 1)) for i in range(200)] + [(200, day, "tile", "agent 0", None)]
    spark.createDataFrame(rows, "policy_id long, received_at timestamp, roof string, agent string, risk_score string").write.parquet(f"{tmp_path}/policy_raw.parquet")
    train = {r.policy_id for r in stratified_split(spark, str(tmp_path)).collect() if r.split == "train"}
    want = []
    for column, place in (("roof", 2), ("agent", 3)):
        known = {r[place].strip() for r in rows if r[0] in train and r[place]}
        want += [(r[0], column, r[place].strip() if r[place] and r[place].strip() in known else MISSING) for r in rows]
    for most in (1000, 10, 0):
        got = closed_vocabulary(spark, str(tmp_path), most_listed=most)
        assert sorted((r.policy_id, r.column_name, r.value_out) for r in got.collect()) == sorted(want)
    listed = closed_vocabulary(spark, str(tmp_path))
    assert "Broadcast" in listed._jdf.queryExecution().executedPlan().toString() and len(rows_of(listed)) == 402


def _counted_texts(spark, read):
    def counted(x: int) -> str:
        read.add(1)
        return None if x == 7 else f"v{x % 5}"

    return spark.range(40).select(F.udf(counted, "string")("id").alias("a"), F.lit("b").alias("b"))
