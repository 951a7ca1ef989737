"""Exact quantiles, stratified quotas and ranking against brute force."""

import math
import random

from pyspark.sql import functions as F
from emberwise.operators import sampling as S


def numpy_style_quantile(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    k = math.floor(pos)
    k1 = min(k + 1, len(v) - 1)
    return v[k] + (v[k1] - v[k]) * (pos - k)


def test_largest_remainder_quotas():
    assert S.largest_remainder_quotas({1: 5, 2: 3, 3: 2}, 3) == {1: 1, 2: 1, 3: 1}
    q = S.largest_remainder_quotas({1: 1, 2: 1, 3: 1}, 2)
    assert q == {1: 1, 2: 1, 3: 0}


def test_rank_by_digest_matches_sort(spark):
    rows = [(i % 3, i) for i in range(500)]
    df = spark.createDataFrame(rows, "c int, k int").repartition(5)
    digest = F.md5(F.concat(F.lit("42:"), F.col("k").cast("string")))
    ranked = S.rank_by_digest(df, digest, ["k"], ["c"], "r", prefix_digits=1).collect()
    import hashlib
    for c in range(3):
        keys = sorted((hashlib.md5(f"42:{k}".encode()).hexdigest(), k) for cc, k in rows if cc == c)
        want = {k: i for i, (_, k) in enumerate(keys)}
        assert {r["k"]: r["r"] for r in ranked if r["c"] == c} == want


def test_stratified_split_sizes(spark):
    rows = [(i, (i % 10) + 1 if i % 7 else 1) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, y int")
    out = S.stratified_split(df, "y", F.md5(F.col("id").cast("string")), ["id"]).groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in out}
    assert sizes["test"] == 150 and sizes["val"] == math.ceil(3 * 850 / 17) and sum(sizes.values()) == 1000


def test_global_positions(spark):
    df = spark.createDataFrame([(f"f{i % 4}", i) for i in range(97)], "f string, i int")
    got = S.global_positions(df, ["f", "i"]).select("f", "i", "position").collect()
    want = sorted((r["f"], r["i"]) for r in got)
    assert sorted((r["position"], (r["f"], r["i"])) for r in got) == [(p + 1, k) for p, k in enumerate(want)]


def test_split_moves_no_rows(spark):
    df = spark.range(300).selectExpr("id", "int(id % 3) y", "string(id) wide")
    plan = S.stratified_split(df, "y", F.md5(F.col("wide")), ["wide"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan


def test_split_of_rows_that_share_a_digest(spark):
    rows = [(k % 2, k // 20, k) for k in range(200)] + [(0, 3, None)] * 3
    df = spark.createDataFrame(rows, "y int, k int, v int").repartition(3)
    found = S.stratified_split(df, "y", F.md5(F.col("k").cast("string")), ["v"])
    ranked = S.rank_by_digest(df, F.md5(F.col("k").cast("string")), ["v"], ["y"], "r").collect()
    counts = {y: sum(r.y == y for r in ranked) for y in (0, 1)}
    test = S.largest_remainder_quotas(counts, S.ceil_div(15 * len(rows), 100))
    val = S.largest_remainder_quotas({y: counts[y] - test[y] for y in counts}, S.ceil_div(3 * (len(rows) - sum(test.values())), 17))
    want = [(r.y, r.k, r.v, "test" if r.r < test[r.y] else "val" if r.r < test[r.y] + val[r.y] else "train") for r in ranked]
    assert sorted(((r.y, r.k, r.v, r.split) for r in found.collect()), key=repr) == sorted(want, key=repr)


def test_split_reads_the_rows_twice_to_find_where_parts_end(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(x: int) -> int:
        read.add(1)
        return x % 3

    df = spark.range(90).select("id", F.udf(counted, "int").asNondeterministic()("id").alias("y"))  # so that filters do not repeat it
    S.stratified_split(df, "y", F.md5(F.col("id").cast("string")), ["id"])
    assert read.value == 180
