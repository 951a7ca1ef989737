"""Typed policy columns equal the column rules applied one by one, in code whose size does not grow with the columns."""

import math

from pyspark.sql import functions as F

from emberwise.functions.numeric import is_number_text, parse_number_text
from emberwise.functions.text import standardize_value
from emberwise.operators import cleaning as C
from emberwise.operators.policy_schema import PolicySchema

TEXTS = ["1", " 1,000 ", "-999", "-100", "999999", "1e3", "1e999", "-1E400", "n/a", "NaN", "", "+.5", "7‌", "5.", "x", "9" * 310, None, "2020/01/31", "1 2", " 3"]


def test_numbers_in_raw_texts(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    rows = df.select("t", C.number_in(F.col("t")).alias("got"), parse_number_text(standardize_value(F.col("t"))).alias("want"),
                     is_number_text(standardize_value(F.col("t"))).alias("is_number")).collect()
    assert all(r.got == r.want and bool(r.is_number) == (r.want is not None) for r in rows)
    assert {r.t: r.got for r in rows}[" 1,000 "] == 1000 and all(r.got is None or math.isfinite(r.got) for r in rows)


def test_rules_are_in_the_plan_once_per_kind(spark):
    names = [f"c{i}" for i in range(60)]
    raw = spark.createDataFrame([tuple(str(i) for i in range(60))], ", ".join(f"{n} string" for n in names))
    typed = PolicySchema("", names, types={n: "double" for n in names}).transform(raw)
    assert list(typed.first()) == [float(i) for i in range(60)]
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") < 10
