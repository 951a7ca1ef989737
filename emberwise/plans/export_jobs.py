"""Jobs that hand policy tables to readers outside the cluster as CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.numeric import parse_number_text
from ..functions.text import normalize_text, null_if_token
from ..operators.cleaning import ASCII_TARGET, q
from ..session import shared_dir
from ..sources.cases import ALL_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from ..sources.csv_files import publish_csv, read_edition
from ..sources.tables import POLICY_TABLE, read_table
from .policy_jobs import split_policies

IDENTITY = f"policy_id bigint, received_at timestamp, {ASCII_TARGET} tinyint, split string"


def training_rows(raw: DataFrame) -> DataFrame:
    """Labelled policies with their split, numbers as doubles and the other features as standardised text."""
    def parsed(columns: list[str], steps: tuple) -> Column:
        values = F.array(*map(q, columns))
        for step in steps:  # one array per step keeps the generated code small
            values = F.transform(values, lambda v: step(v))
        return values

    rules = normalize_text, null_if_token
    arrays = F.struct(parsed(NUMERIC_FEATURES, (*rules, parse_number_text)).alias("numbers"), parsed(TEXT_FEATURES, rules).alias("texts"))
    rows = split_policies(raw).select("policy_id", "received_at", "split", ASCII_TARGET, F.inline(F.array(arrays)))
    place = {c: F.col(kind)[i].alias(c) for kind, names in (("numbers", NUMERIC_FEATURES), ("texts", TEXT_FEATURES)) for i, c in enumerate(names)}
    return rows.select("policy_id", "received_at", "split", ASCII_TARGET, *[place[c] for c in ALL_FEATURES])


def export_training_splits(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Labelled policies as CSV files in `folder`, one subfolder per split, read back from there.

    Nothing is capped, filled or encoded: trainers fit that on the train files. A second export replaces the first for readers.
    """
    folder = folder or shared_dir(spark, "exports", "training-splits", unique=True)
    rows = training_rows(read_table(spark, tables_dir, POLICY_TABLE))
    publish_csv(rows, folder, "split")
    return read_edition(spark, folder, ", ".join(f"`{c}` {t}" for c, t in rows.dtypes), "split")


def split_manifest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Which policies belong to train, val and test: identities written per split to `folder` and read back."""
    folder = folder or shared_dir(spark, "exports", "split-manifest", unique=True)
    publish_csv(split_policies(read_table(spark, tables_dir, POLICY_TABLE)).select("policy_id", "received_at", ASCII_TARGET, "split"), folder, "split")
    return read_edition(spark, folder, IDENTITY, "split")
