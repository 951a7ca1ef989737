"""Fitted schema decisions for the raw policy table: drops and inferred types."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, functions as F

from ..functions.batches import text_summaries, whole_profiles
from ..functions.text import standardize_value
from .cleaning import LABEL_COLUMN, inferred_type, parsed_arrays, q, string_columns
from .quantiles import CountedValues


@dataclass
class PolicySchema:
    """What cleaning learned from a policy table.

    ``constant``: columns with at most one distinct value (null counted);
    ``duplicate_of``: column -> earlier equal column (None when kept);
    ``types``: inferred type per text column (label excluded).
    """
    label: str
    columns: list[str]
    constant: list[str] = field(default_factory=list)
    duplicate_of: dict[str, str | None] = field(default_factory=dict)
    types: dict[str, str] = field(default_factory=dict)

    @property
    def dropped(self) -> set[str]:
        return set(self.constant) | {c for c, d in self.duplicate_of.items() if d is not None}

    def feature_columns(self, kind: str | None = None) -> list[str]:
        """Typed text-derived features in table order (label and dropped columns excluded)."""
        out = [c for c in self.columns if c in self.types and c not in self.dropped]
        return [c for c in out if kind is None or self.types[c] == kind]

    def transform(self, raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """standardize_nulls, drop constant and duplicate columns, apply inferred types."""
        keep = [c for c in (keep or []) if c in raw.columns]
        extra = [c for c in raw.columns if c not in set(self.columns) and c not in keep]
        kinds = {"double": "__numbers", "timestamp": "__times", "string": "__texts"}
        columns, text = {k: self.feature_columns(k) for k in kinds}, set(string_columns(raw))
        kept = [(standardize_value(q(c)) if c in text else q(c)).alias(c) for c in keep + extra]
        parsed = parsed_arrays(raw, kept, *[[q(c) for c in columns[k]] for k in kinds])
        typed = {c: F.col(kinds[k])[i].alias(c) for k in kinds for i, c in enumerate(columns[k])}
        return parsed.select(*[q(c) for c in keep + extra], *[typed[c] for c in self.feature_columns()])


def fit_policy_schema(raw: DataFrame, label: str = LABEL_COLUMN) -> PolicySchema:
    """Profile the table in one pass: nulls, whether values differ, fingerprints and parse rates of all columns."""
    return _schema(raw, label, _profiles(raw, label, _summaries(raw, label)))


@contextmanager
def schema_and_values(raw: DataFrame, label: str = LABEL_COLUMN):
    """The schema of the table and the counted numbers and times of its columns, from one pass; the values are kept while the block runs."""
    summaries = _summaries(raw, label, with_values=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = _profiles(raw, label, summaries)
        names = F.array(*[F.lit(c) for c in raw.columns if c != label])
        runs = summaries.where(F.col("n").isNull()).select(F.get(names, F.col("column")).alias("column_name"), "numbers", "times", "counts")
        yield _schema(raw, label, found), CountedValues(runs, {c: (r.n_number, r.least, r.most) for c, r in found.items()})
    finally:
        summaries.unpersist()


def _summaries(raw: DataFrame, label: str, with_values: bool = False) -> DataFrame:
    types = {c: t for c, t in raw.dtypes if c != label}
    return text_summaries(raw, [q(c).cast("string") for c in types], [*types.values()], with_values)


def _profiles(raw: DataFrame, label: str, summaries: DataFrame) -> dict[str, Row]:
    columns = [c for c in raw.columns if c != label]
    kind = inferred_type(F.col("n_number") / F.col("n"), F.col("n_date") / F.col("n"))
    return {columns[r.column]: r for r in whole_profiles(summaries).withColumn("kind", kind).collect()}


def _schema(raw: DataFrame, label: str, found: dict[str, Row]) -> PolicySchema:
    columns, text = [c for c in raw.columns if c != label], set(string_columns(raw))
    if not found:  # an empty table says nothing about its columns
        return PolicySchema(label, list(raw.columns), columns, {}, {c: "string" for c in columns if c in text})
    constant = [c for c in columns if found[c].n_known == 0 or (found[c].n_known == found[c].n and not found[c].varies)]
    first: dict[str, str] = {}
    copies = {c: first.setdefault(found[c].same, c) for c in columns if c not in constant}
    return PolicySchema(label, list(raw.columns), constant, {c: b if b != c else None for c, b in copies.items()}, {c: found[c].kind for c in columns if c in text})
