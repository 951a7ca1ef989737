"""Single-case scoring requests received as JSON bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.jsontext import strict_json_object
from ..functions.numeric import parse_number_text
from ..functions.text import MISSING

# The 52 serving features: 32 numeric and 20 categorical, in training order.
NUMERIC_FEATURES = (["col", "col_1", "col_3", "col_6"] + [f"col_{i}" for i in range(10, 16)] +
                    [f"col_{i}" for i in range(17, 22)] + ["col_25", "col_27", "col_29"] +
                    [f"col_{i}" for i in range(36, 39)] + [f"col_{i}" for i in range(40, 44)] +
                    [f"col_{i}" for i in range(45, 52)])
ALL_FEATURES = ["col"] + [f"col_{i}" for i in range(1, 52)]
TEXT_FEATURES = [c for c in ALL_FEATURES if c not in NUMERIC_FEATURES]

_VMAP = "map<string,variant>"


def _vt(x: Column) -> Column:
    return F.schema_of_variant(x)


def scan_risk_cases(requests: DataFrame) -> DataFrame:
    """One row per accepted case and one per rejected risk request.

    Accepted shapes: {"values": {...}}, a bare object of fields, or an object
    whose fields are all lists of equal length (one case per position).
    Columns: request_id, case_index, status, n_fields, values_json, case (map of field to Variant).
    """
    risk = requests.where(F.col("kind") == "risk")
    v = strict_json_object(F.col("body"))
    fields = F.try_variant_get(v, "$", _VMAP)
    has_values = F.map_contains_key(fields, F.lit("values"))
    values = F.element_at(fields, F.lit("values"))
    values_obj = F.coalesce(_vt(values).startswith("OBJECT"), F.lit(False))
    kinds = F.transform(F.map_values(fields), lambda x: _vt(x).startswith("ARRAY"))
    all_lists = (F.size(fields) > 0) & F.aggregate(kinds, F.lit(True), lambda a, k: a & k)
    sizes = F.transform(F.map_values(fields), lambda x: F.size(F.try_variant_get(x, "$", "array<variant>")))
    ragged = F.array_min(sizes) != F.array_max(sizes)
    status = (F.when(v.isNull(), "unparseable")
              .when(has_values & ~values_obj, "no_values")
              .when(~has_values & all_lists & ragged, "ragged").otherwise("ok"))
    shape = F.when(has_values, "values").when(all_lists, "lists").otherwise("bare")
    parsed = risk.select("request_id", status.alias("status"), shape.alias("shape"), fields.alias("_f"),
                         F.try_variant_get(values, "$", _VMAP).alias("_vals"), F.array_max(sizes).alias("_n"))
    single = parsed.where((F.col("status") == "ok") & (F.col("shape") != "lists")).select(
        "request_id", F.lit(0).alias("case_index"),
        F.when(F.col("shape") == "values", F.col("_vals")).otherwise(F.col("_f")).alias("case"))
    lists = parsed.where((F.col("status") == "ok") & (F.col("shape") == "lists"))
    positions = F.when(F.col("_n") > 0, F.sequence(F.lit(0), F.col("_n") - 1))  # empty lists hold no case
    per_pos = lists.select("request_id", "_f", F.explode(positions).alias("case_index")).select(
        "request_id", "case_index",
        F.transform_values("_f", lambda k, x: F.element_at(F.try_variant_get(x, "$", "array<variant>"), F.col("case_index") + 1)).alias("case"))
    accepted = single.unionByName(per_pos).select(
        "request_id", F.col("case_index").cast("int").alias("case_index"), F.lit("ok").alias("status"),
        F.size("case").cast("int").alias("n_fields"), F.to_json("case").alias("values_json"), "case")
    rejected = parsed.where(F.col("status") != "ok").select(
        "request_id", F.lit(None).cast("int").alias("case_index"), "status", F.lit(None).cast("int").alias("n_fields"),
        F.lit(None).cast("string").alias("values_json"), F.lit(None).cast(_VMAP).alias("case"))
    return accepted.unionByName(rejected)


def feature_value(case: Column, name: str, numeric: bool) -> Column:
    """A case field as a double (numbers, or numeric text) or as text (strings, other JSON as text)."""
    x = F.element_at(case, F.lit(name))
    t = _vt(x)
    if numeric:
        is_num = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        d = F.when(is_num, F.try_variant_get(x, "$", "double")).when(t == "STRING", parse_number_text(F.try_variant_get(x, "$", "string")))
        return F.when(~F.isnan(d), d).alias(name)
    return F.when(t == "STRING", F.try_variant_get(x, "$", "string")).when(t != "VOID", F.to_json(x)).alias(name)


def align_cases(cases: DataFrame) -> DataFrame:
    """Accepted cases aligned to the 52 features: absent ones null, extras dropped, numbers coerced."""
    ok = cases.where(F.col("status") == "ok")
    return ok.select("request_id", "case_index", *[feature_value(F.col("case"), c, c in NUMERIC_FEATURES) for c in ALL_FEATURES])


def fill_serving_defaults(aligned: DataFrame) -> DataFrame:
    """0 for missing numeric features and 'Missing' for text ones (an opt-in serving step)."""
    return aligned.fillna({**{c: 0.0 for c in NUMERIC_FEATURES}, **{c: MISSING for c in TEXT_FEATURES}})
