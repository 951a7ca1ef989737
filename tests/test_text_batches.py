"""Texts parsed in batches equal the column rules, and profiles of whole tables hold across batches and parts."""

import random

from pyspark.sql import functions as F

from emberwise.functions.batches import parsed_texts, text_profiles
from emberwise.functions.dates import parse_timestamp_text
from emberwise.functions.numeric import parse_number_text
from emberwise.functions.text import standardize_value
from emberwise.operators.policy_schema import fit_policy_schema

# Made-up texts at the edges of the rules.
TEXTS = ["2020-02-29", "2021-02-29", " 2020/01/31 ", "2020/01-31", "2020-01-31 23:59", "2020-01-31 24:00", "2020-01-31 07:08:09", "2020-01-31 07:08:60", "1677-01-01",
         "1678-01-01", "2261-12-31", "2262-01-01", "2020-13-01", "2020-00-10", "2020-10-00", "1399/12/29", "۲۰۲۰-01-01", "2020-1-1", "1969-12-31 23:59:59",
         "1,2,3", ", 5", "5\n", "‌7 　", "+.5", "-0", "1e-400", "1E400", "--1", ".", "5.", "-999", "- 999", "9‌99999", "nan", "NaN", "nAn", "Infinity", "1d", "0x1",
         "آتش‌ \t سوزی", "a\x1cb", "a\x00b", "\x7f", "﻿1", "", " ", None]


def test_batches_equal_the_column_rules(spark):
    alphabet, dice = "0123456789-/:,.eE+ ‌ \n\x85۱", random.Random(3)
    texts = TEXTS + ["".join(dice.choices(alphabet, k=dice.randint(1, 8))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    plain = standardize_value(F.col("t"))
    for kind, rule in {"string": plain, "double": parse_number_text(plain), "timestamp": parse_timestamp_text(plain)}.items():
        rows = df.select("t", parsed_texts([F.col("t"), F.lit("x")], kind)[0].alias("got"), rule.alias("want")).collect()
        assert [r for r in rows if r.got != r.want] == [] and any(r.got is not None for r in rows)


def test_schema_holds_across_parts(spark):
    rows = [(i, str(i), f" {i}", "u", None, "v" if i < 900 else None, str(i if i != 999 else 0), i) for i in range(1000)]
    raw = spark.createDataFrame(rows, "id long, a string, copy string, one string, none string, half string, nearly string, id2 long").repartitionByRange(4, "id")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        schema = fit_policy_schema(raw)
        n_known = {r.column: r.n_known for r in text_profiles(raw, [F.col("id").cast("string"), F.col("half")], ["bigint", "string"]).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert schema.constant == ["one", "none"] and n_known == {0: 1000, 1: 900}
    assert schema.duplicate_of == {"id": None, "a": None, "copy": "a", "half": None, "nearly": None, "id2": "id"}


def test_parts_with_different_constants_vary(spark):
    raw = spark.createDataFrame([(i, "x" if i < 50 else "y") for i in range(100)], "id long, t string").repartitionByRange(2, "id")
    assert fit_policy_schema(raw).constant == []
