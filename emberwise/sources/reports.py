"""Underwriting report files delivered as text lines: JSON Lines or one JSON array per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.jsontext import BOM, json_integer, strict_json_object, vtype
from ..operators.sampling import rank_by_digest

LINE_BUCKET = 1 << 16


def strip_bom(line: Column, is_first: Column) -> Column:
    return F.when(is_first, F.regexp_replace(line, "^" + BOM, "")).otherwise(line)


def report_customer_id(v: Column) -> Column:
    """input.Customer_ID when present and not null, else top-level Customer_ID; integers only."""
    inner = vtype(v, "$.input.Customer_ID")
    return F.when(inner.isNotNull() & (inner != "VOID"), json_integer(v, "$.input.Customer_ID")).otherwise(
        json_integer(v, "$.Customer_ID"))


def _number_within_file(df: DataFrame, order_col: str, out: str) -> DataFrame:
    """1-based rank of rows within their file by ``order_col`` without a per-file window.

    Rows are bucketed by line number range so a single huge file is numbered
    by many tasks; bucket totals give offsets.
    """
    bucket = F.lpad(F.floor(F.col(order_col) / LINE_BUCKET).cast("string"), 12, "0")
    ranked = rank_by_digest(df, bucket, [order_col], ["file_name"], "_r", prefix_digits=12)
    return ranked.withColumn(out, (F.col("_r") + 1).cast("int")).drop("_r")


def ingest_reports(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse report lines into (reports, rejects).

    reports: file_name, item_no, line_no, report_json, customer_id.
    rejects: file_name, line_no, line, error.
    A file whose first non-blank character is '[' is a JSON array and must
    parse as one; otherwise the job fails. In strict mode a bad JSON Lines
    line fails the job too.
    """
    first_line = lines.groupBy("file_name").agg(F.min("line_no").alias("_first"))
    clean = lines.join(first_line, "file_name").withColumn("line", strip_bom(F.col("line"), F.col("line_no") == F.col("_first")))
    trimmed = F.trim(F.col("line"), F.lit(" \t\n\r\x0b\x0c"))
    first_char = (clean.where(trimmed != "").groupBy("file_name")
                  .agg(F.min(F.struct("line_no", F.substring(trimmed, 1, 1).alias("c"))).alias("_fc"))
                  .select("file_name", (F.col("_fc.c") == "[").alias("_is_array")))
    tagged = clean.join(first_char, "file_name", "left").withColumn("_is_array", F.coalesce("_is_array", F.lit(False)))

    # JSON Lines files: one object per non-skipped line.
    jl = tagged.where(~F.col("_is_array")).withColumn("_t", trimmed)
    jl = jl.where((F.col("_t") != "") & ~F.col("_t").startswith("#") & ~F.col("_t").startswith("//"))
    jl = jl.withColumn("_v", strict_json_object(F.col("_t")))
    bad = jl.where(F.col("_v").isNull())
    rejects = bad.select("file_name", "line_no", "line", F.lit("not a strict JSON object").alias("error"))
    good = jl.where(F.col("_v").isNotNull())
    jl_reports = _number_within_file(good.select("file_name", "line_no", "_v"), "line_no", "item_no").select(
        "file_name", "item_no", "line_no", "_v")

    # JSON array files: the whole file is one JSON document.
    arr_lines = tagged.where(F.col("_is_array"))
    docs = arr_lines.groupBy("file_name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]), "\n").alias("doc"))
    doc_t = F.trim(F.col("doc"), F.lit(" \t\n\r\x0b\x0c"))
    # The parser ignores text after a value. Such text breaks one of the two wrappers or adds an item to the first.
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), doc_t, F.lit("]"))), "$", "array<array<variant>>")
    named = F.try_parse_json(F.concat(F.lit('{"all":'), doc_t, F.lit("}")))
    ok = F.coalesce((F.size(listed) == 1) & named.isNotNull(), F.lit(False))
    checked = docs.withColumn("_arr", F.when(ok, listed[0]).otherwise(
        F.raise_error(F.concat(F.lit("malformed JSON array file "), F.col("file_name"))).cast("array<variant>")))
    arr_reports = checked.select("file_name", F.posexplode("_arr").alias("_i", "_v")).select(
        "file_name", (F.col("_i") + 1).cast("int").alias("item_no"), F.lit(None).cast("int").alias("line_no"), "_v")

    reports = jl_reports.unionByName(arr_reports).select(
        "file_name", "item_no", "line_no", F.to_json("_v").alias("report_json"), report_customer_id(F.col("_v")).alias("customer_id"))
    if strict:
        fail = bad.select(F.raise_error(F.concat(F.lit("bad report line "), F.col("file_name"), F.lit(":"),
                                                 F.col("line_no").cast("string"))).cast("string").alias("report_json"))
        reports = reports.unionByName(fail, allowMissingColumns=True)
    return reports, rejects
