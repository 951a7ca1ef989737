"""JSON text handling: brace-balanced extraction, strict parsing, typed field access.

Parsing goes through the Variant type (``try_parse_json``), which rejects
single quotes, trailing commas, NaN and duplicate keys but ignores trailing
text; ``strict_json_object`` closes that gap by requiring the brace-balanced
span of the text to be the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Tokens: a double-quoted string (possibly unterminated), a brace, or a run of other characters.
TOKEN_PATTERN = r'("(?:[^"\\]|\\.)*+"?|[{}]|[^"{}]++)'
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
BOM = "﻿"


def balanced_span(text: Column) -> tuple[Column, Column]:
    """(status, span) of the first brace-balanced object of ``text``.

    Scanning starts at the first '{'; braces inside double-quoted strings
    (with backslash escapes) are ignored. status is 'no_object' without a
    '{' (null text counts as empty), 'unterminated' when the depth never
    returns to 0, else 'ok'; span is null unless ok.
    """
    t = F.coalesce(text, F.lit(""))
    start = F.instr(t, "{")
    tail = F.substring(t, start, 1 << 30)
    tokens = F.regexp_extract_all(tail, F.lit(TOKEN_PATTERN), 1)
    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("pos"), F.lit(-1).alias("end"))

    def step(acc, tok):
        depth = (F.when(tok == "{", acc["depth"] + 1).when(tok == "}", acc["depth"] - 1).otherwise(acc["depth"]))
        pos = acc["pos"] + F.length(tok)
        closes = (acc["end"] < 0) & (tok == "}") & (depth == 0)
        return F.struct(depth.alias("depth"), pos.alias("pos"),
                        F.when(closes, pos).otherwise(acc["end"]).alias("end"))

    end = F.aggregate(tokens, init, step)["end"]
    status = F.when(start == 0, "no_object").when(end < 0, "unterminated").otherwise("ok")
    span = F.when(status == "ok", F.substring(tail, 1, end))
    return status, span


def outer_span(text: Column) -> tuple[Column, Column]:
    """(status, span) from the first '{' to the last '}', with no awareness of strings."""
    t = F.coalesce(text, F.lit(""))
    start = F.instr(t, "{")
    last = F.length(t) - F.instr(F.reverse(t), "}") + 1
    has_close = F.instr(F.reverse(t), "}") > 0
    status = F.when(start == 0, "no_object").when(~has_close | (last < start), "unterminated").otherwise("ok")
    span = F.when(status == "ok", F.substring(t, start, last - start + 1))
    return status, span


def strict_json_object(text: Column) -> Column:
    """A Variant when the trimmed text is exactly one strict JSON object, else null."""
    t = F.trim(F.regexp_replace(text, "^" + BOM, ""), F.lit(" \t\n\r"))
    status, span = balanced_span(t)
    whole = (F.substring(t, 1, 1) == "{") & (status == "ok") & (F.length(span) == F.length(t))
    v = F.try_parse_json(t)
    return F.when(whole & F.schema_of_variant(v).startswith("OBJECT"), v)


def strict_json_value(text: Column) -> Column:
    """A Variant for strict JSON text; trailing text after an object or array is rejected."""
    t = F.trim(text, F.lit(" \t\n\r"))
    v = F.try_parse_json(t)
    first = F.substring(t, 1, 1)
    last = F.substring(t, -1, 1)
    return F.when(((first == "{") & (last == "}")) | ((first == "[") & (last == "]")) |
                  ~first.isin("{", "["), v)


def vtype(v: Column, path: str) -> Column:
    """The Variant type name at ``path`` ('VOID' for JSON null, null when absent)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_number(v: Column, path: str) -> Column:
    """The double at ``path`` when it is a JSON number, else null."""
    t = vtype(v, path)
    ok = t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")
    d = F.when(ok, F.try_variant_get(v, path, "double"))
    return F.when(~F.isnan(d), d)


def json_integer(v: Column, path: str) -> Column:
    """The bigint at ``path`` when it is a JSON integer, else null."""
    t = vtype(v, path)
    ok = t.isin(*INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(ok, F.try_variant_get(v, path, "bigint"))


def json_string(v: Column, path: str) -> Column:
    """The text at ``path`` when it is a JSON string, else null."""
    return F.when(vtype(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(vtype(v, path).startswith("OBJECT"), F.lit(False))


def json_is_array(v: Column, path: str = "$") -> Column:
    return F.coalesce(vtype(v, path).startswith("ARRAY"), F.lit(False))


def json_text(v: Column, path: str) -> Column:
    """JSON text of the value at ``path``; null when absent or JSON null."""
    x = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(x) != "VOID", F.to_json(x))


def json_scalar_text(v: Column, path: str) -> Column:
    """A string as is, other non-null values as their JSON text."""
    t = vtype(v, path)
    return F.when(t == "STRING", F.try_variant_get(v, path, "string")).when(t != "VOID", json_text(v, path))
