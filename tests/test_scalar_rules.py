"""Edge cases of the row-level rules on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from emberwise.functions.dates import floor_days, parse_timestamp_text
from emberwise.functions.jsontext import balanced_span, outer_span, strict_json_object
from emberwise.functions.text import normalize_text, standardize_value
from emberwise.operators import cleaning as C
from emberwise.operators import scoring as SC


def col_values(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_text(spark):
    got = col_values(spark, ["a‌b  c", "  x\x1cy  ", None, ""], normalize_text)
    assert got == ["ab c", "x y", None, ""]


def test_standardize_nulls_tokens(spark):
    got = col_values(spark, ["N/A", "--", "-999", "Null", "-999.0", " NaN ", "ok"], standardize_value)
    assert got == [None, None, None, "Null", "-999.0", None, "ok"]


def test_sanitize_label(spark):
    got = col_values(spark, ["0", "11", "x", "7", " 7.0 ", "3.5", "1e1", None], lambda c: C.sanitize_label(standardize_value(c)))
    assert got == [None, None, None, 7, 7, None, 10, None]


def test_dates_parse_and_floor(spark):
    got = col_values(spark, ["2020-01-02", "2020/01/02 05:06", "1401/05/12", "2019-13-45", "31/12/2019", "2020-01/02"],
                     parse_timestamp_text)
    assert got == [dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 2, 5, 6), None, None, None, None]
    df = spark.createDataFrame([(dt.datetime(2020, 1, 2, 0, 0), dt.datetime(2020, 1, 1, 22, 0)),
                                (dt.datetime(2020, 1, 1, 22, 0), dt.datetime(2020, 1, 2, 0, 0))], "a timestamp, b timestamp")
    assert [r[0] for r in df.select(floor_days(F.col("a"), F.col("b"))).collect()] == [-1, 0]


def test_segments_levels_caps(spark):
    assert col_values(spark, [0.3999, 0.4, 0.7, None, float("nan")], SC.churn_segment, "double") == ["Low", "Mid", "High", None, None]
    assert col_values(spark, [3.0, 3.5, 7.0, 8.0, None], SC.risk_level, "double") == ["Low", "Medium", "Medium", "High", None]
    assert col_values(spark, [60, 61, None], lambda c: SC.discount_cap(c), "int") == [10, 6, 10]
    assert col_values(spark, [61], lambda c: SC.discount_cap(c, max_discount=3), "int") == [0]


def test_majority_vote(spark):
    df = spark.createDataFrame([([2, 5, 5],), ([2, 5, 7],), ([4, 4, 1],)], "v array<int>")
    w, a = SC.majority_vote(F.col("v"))
    assert [(r[0], round(r[1], 6)) for r in df.select(w, a).collect()] == [(5, 0.666667), (2, 0.333333), (4, 0.666667)]


def test_json_spans(spark):
    df = spark.createDataFrame([('{"a":1} x {"b":2}',), ('{"a":"}"}',), ("none",), ('{"a":1',)], "t string")
    b_status, b_span = balanced_span(F.col("t"))
    o_status, o_span = outer_span(F.col("t"))
    rows = df.select(b_status, b_span, o_status, o_span).collect()
    assert tuple(rows[0]) == ("ok", '{"a":1}', "ok", '{"a":1} x {"b":2}')
    assert tuple(rows[1]) == ("ok", '{"a":"}"}', "ok", '{"a":"}"}')
    assert tuple(rows[2]) == ("no_object", None, "no_object", None)
    assert rows[3][0] == "unterminated"
    strict = df.select(strict_json_object(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in strict] == [False, True, False, False]


def test_ascii_names():
    names = C.ascii_names(["نام", "کد", "شماره", "risk_score", "Col"])
    assert [n for _, _, n in names] == ["col", "col_1", "col_2", "target_risk_class", "Col_3"]


def test_resolve_target():
    assert C.resolve_target(["a", "Risk-Score "], None) == ("Risk-Score ", "risk_score")
