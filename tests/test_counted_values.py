"""Fill values come from numbers and times that one reading of the policies has counted by batch."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from emberwise.operators.policy_schema import schema_and_values
from emberwise.plans import feature_jobs


def test_policy_texts_are_read_once_for_fill_values(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(x: int) -> str:
        read.add(1)
        return str(x % 7)

    raw = spark.range(90).select(F.col("id").alias("policy_id"), (F.col("id") % 5).alias("customer_id"), F.timestamp_seconds("id").alias("received_at"),
                                 F.udf(counted, "string").asNondeterministic()("id").alias("size"), F.lit("3").alias("risk_score"))
    monkeypatch.setattr(feature_jobs, "read_table", lambda *_: raw)
    found = {r.column_name: r.fill_number for r in feature_jobs.impute_fill_values(spark, "").collect()}
    assert found == {"policy_id": 44.5, "customer_id": 2, "received_at": None, "size": 3} and read.value == 90


def test_fill_values_match_brute_force_across_batches(spark, monkeypatch):
    # Made-up policies: ids that look like missing texts, numbers with commas, outliers and junk, dates in two forms.
    dice = random.Random(11)
    amounts = [dice.choice([None, 0.0, 2.5, 1e12, -7.0, *(round(dice.lognormvariate(9, 3), 3) for _ in range(40))]) for _ in range(700)]
    days = [dt.datetime(2020, 1, 1 + min(int(dice.expovariate(0.4)), 20)) for _ in range(700)]
    days[:] = [days[i] if i % 9 else dt.datetime(1969, 12, 31, 23, 59, 59) for i in range(700)]
    rows = [(-999 if i % 2 else i, None if i % 3 else -100, days[i], "n/a" if a is None else f" {a:,.3f}", f"{days[i]:%Y/%m/%d %H:%M:%S}" if i % 10 else "-", dice.choice("abc"), "5")
            for i, a in enumerate(amounts)]
    raw = spark.createDataFrame(rows, "policy_id long, customer_id long, received_at timestamp_ntz, amount string, day string, word string, risk_score string")
    raw = raw.withColumn("received_at", F.col("received_at").cast("timestamp")).repartition(3)
    monkeypatch.setattr(feature_jobs, "read_table", lambda *_: raw)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = {r.column_name: r for r in feature_jobs.impute_fill_values(spark, "").withColumn("fill_time", F.col("fill_time").cast("timestamp_ntz")).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    def median(values):
        known = [v for v in values if v is not None]
        return float(np.median(np.clip(known, *np.quantile(known, [0.01, 0.99]))))

    def mode(times):
        return min(set(times), key=lambda t: (-times.count(t), t))

    assert found["policy_id"].fill_number == median([r[0] for r in rows]) and found["customer_id"].fill_number == -100
    assert abs(found["amount"].fill_number - median(amounts)) < 1e-6
    assert found["received_at"].fill_time == mode(days) and found["day"].fill_time == mode([d for i, d in enumerate(days) if i % 10])
    assert found["word"].fill_text == "Missing"


def test_values_are_counted_not_repeated(spark):
    raw = spark.range(1000).select((F.col("id") % 4).cast("string").alias("few"), F.lit("x").alias("word")).coalesce(1)
    with schema_and_values(raw) as (schema, values):
        runs = values.runs.collect()
        assert schema.types == {"few": "double", "word": "string"} and values.stats["few"] == (1000, 0, 3)
        assert [(r.column_name, r.numbers, r.counts) for r in runs] == [("few", [0, 1, 2, 3], [250] * 4)]
