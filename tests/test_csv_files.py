"""CSV files: made-up awkward texts survive, and readers see the newest edition only."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberwise.plans.export_jobs import export_training_splits, split_manifest
from emberwise.plans.policy_jobs import stratified_split
from emberwise.sources.csv_files import newest_edition, publish_csv, read_edition, scan_policy_csv, write_csv

TEXTS = [" outer blanks ", 'a "quoted" word', "back\\slash\\", 'ends in \\"', "comma, comma", "two\nlines", "dos\r\nlines", " NBSP‌", "#comment", "Null", "1.0", '"']
TOKENS = ["", "NA", "nan", "<NA>", "None", None]


def test_texts_survive_and_reader_tokens_are_null(spark, tmp_path):
    at = dt.datetime(2025, 3, 1, 12, 30, 15, 123456)
    rows = [(i, None if i % 2 else i, at, t) for i, t in enumerate(TEXTS + TOKENS)]
    table = spark.createDataFrame(rows + rows[:2], "policy_id bigint, customer_id bigint, received_at timestamp, col string")
    write_csv(table, f"file://{tmp_path}/policies")
    back = scan_policy_csv(spark, f"file://{tmp_path}/policies")
    assert back.dtypes == table.dtypes
    expected = [(i, c, a, t if i < len(TEXTS) else None) for i, c, a, t in rows + rows[:2]]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(expected, key=repr)
    assert scan_policy_csv(spark, f"file://{tmp_path}/policies", ["a", "b", "c", "d"]).columns == ["a", "b", "c", "d"]
    with pytest.raises(ValueError, match="1 names for 4 columns"):
        scan_policy_csv(spark, f"file://{tmp_path}/policies", ["a"])


def test_newest_edition_replaces_the_first(spark, tmp_path):
    folder, schema = f"file://{tmp_path}/out", "id int, part string, text string"
    first = spark.createDataFrame([(1, "a", "old"), (2, "b", None)], schema)
    publish_csv(first, folder, "part")
    path = publish_csv(first.where("id = 2").withColumn("text", F.lit("new, text")), folder, "part")
    assert newest_edition(spark, folder) == path
    assert [tuple(r) for r in read_edition(spark, folder, schema, "part").collect()] == [(2, "b", "new, text")]


def test_exports_hold_every_labelled_policy(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    identity = ["policy_id", "received_at", "target_risk_class", "split"]
    expected = sorted(map(tuple, stratified_split(spark, tables).select(*identity).collect()))
    assert sorted(map(tuple, split_manifest(spark, tables, f"file://{tmp_path}/ids").collect())) == expected
    rows = export_training_splits(spark, tables, f"file://{tmp_path}/rows")
    assert sorted(map(tuple, rows.select(*identity).collect())) == expected
    assert dict(rows.dtypes)["col"] == "double" and dict(rows.dtypes)["col_2"] == "string" and rows.where("col is not null").count() > 0.5 * len(expected)
