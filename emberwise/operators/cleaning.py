"""Cleaning and profiling of the raw policy table.

Every profile is one aggregation over all columns at once (never a pass per
column), followed by an unpivot of its single result row, so the number of
Spark jobs does not grow with the number of columns.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain, count

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..functions.batches import parsed_texts
from ..functions.dates import parse_timestamp_text
from ..functions.numeric import clip, is_number_text, parse_decimal
from ..functions.text import MISSING, normalize_text, null_if_token, standardize_value, WHITESPACE_CLASS
from .quantiles import CountedValues, column_counts, exact_order_statistics, quantile_positions, interpolate

LABEL_COLUMN = "risk_score"
ASCII_TARGET = "target_risk_class"

# Label aliases tried in order after the preferred name.
TARGET_ALIASES = ("risk_score", "target_risk_class", "risk_class", "riskcategory", "risk_cat",
                  "target", "label", "y", "class", "category")

NUMERIC_PARSE_THRESHOLD = 0.85
DATETIME_PARSE_THRESHOLD = 0.85
MAX_UNIQUE_ABS = 1000
MAX_UNIQUE_RATIO = 0.5


def q(name: str) -> Column:
    """A column reference that tolerates dots, spaces and non-ASCII names."""
    return F.col("`" + name.replace("`", "``") + "`")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply normalize_text to every string column (or the given ones) in one projection."""
    cols = set(string_columns(df) if columns is None else columns)
    return df.select(*[normalize_text(q(c)).alias(c) if c in cols else q(c) for c in df.columns])


def standardize_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """normalize_text, then null-like tokens and sentinels to null, in every string column."""
    cols = set(string_columns(df) if columns is None else columns)
    return df.select(*[standardize_value(q(c)).alias(c) if c in cols else q(c) for c in df.columns])


# ---------------------------------------------------------------- target

def name_words(name: str) -> tuple[str, ...]:
    """The lower-case words of a column name, whatever separates them; zero-width marks do not count."""
    visible = name.translate(dict.fromkeys([0x200C, 0x200E, 0x200F]))
    return tuple(w for w in re.split(f"(?:[_-]|{WHITESPACE_CLASS})+", visible.lower()) if w)


def resolve_target(columns: list[str], preferred: str | None = None, required: bool = True) -> tuple[str | None, str | None]:
    """The label column and the alias that found it: `preferred` first, then TARGET_ALIASES in order.

    Of several columns with the words of that alias, the last one is the label.
    """
    rank: dict[tuple[str, ...], tuple[int, str]] = {}
    for place, alias in enumerate(filter(None, (preferred, *TARGET_ALIASES))):
        rank.setdefault(name_words(alias), (place, alias))
    known = [(*rank[name_words(c)], -position, c) for position, c in enumerate(columns) if name_words(c) in rank]
    if known:
        _, alias, _, column = min(known)
        return column, alias
    if required:
        raise ValueError(f"no label column among {columns!r}")
    return None, None


def sanitize_label(text: Column) -> Column:
    """An integer class 1..10 from a label text, else null (fractions, words, out of range)."""
    return class_of(parse_decimal(text))


def class_of(number: Column) -> Column:
    return F.when((number == F.floor(number)) & number.between(1, 10), number.cast("tinyint"))


def in_steps(columns: list[Column], *steps: Callable[[Column], Column]) -> Column:
    """The text columns as an array after all steps. Each step's result is computed once, however often the next one uses it."""
    values = F.array(*columns).cast("array<string>")
    for step in steps:
        values = F.transform(values, lambda v: step(v))
    return values


def sanitize_target(df: DataFrame, label: str = LABEL_COLUMN, out: str = ASCII_TARGET) -> DataFrame:
    """Add ``out``: the label after standardize_nulls coerced to a class 1..10 or null."""
    text = q(label).cast("string")
    other = F.get(in_steps([text], normalize_text, null_if_token, parse_decimal, class_of), F.lit(0))
    return df.withColumn(out, F.when(text.isin(*map(str, range(1, 11))), text.try_cast("tinyint")).otherwise(other))  # most labels are plain


def filter_labeled(df: DataFrame, target: str = ASCII_TARGET) -> DataFrame:
    """Rows with a valid class, the class shifted to 0..9 as ``label``."""
    return df.where(q(target).isNotNull()).withColumn("label", (q(target) - 1).cast("int"))


# ---------------------------------------------------------------- profiles

def long_form(df: DataFrame, columns: list[str], cast: str | None = "string", extra: list[str] | None = None) -> DataFrame:
    """One (column_name, value) row per input row and column.

    Per-column profiles aggregate this form grouped by column_name, so the
    generated code stays the same size whatever the number of columns.
    """
    def val(c):
        return q(c).cast(cast) if cast else q(c)
    items = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), val(c).alias("value")) for c in columns]))
    return df.select(*[q(e) for e in (extra or [])], items.alias("_p")).select(*(extra or []), "_p.column_name", "_p.value")


def standardized_long_form(raw: DataFrame, columns: list[str], extra: list[str] | None = None) -> DataFrame:
    """long_form of the raw table with standardize_nulls applied to the text values.

    Standardising after the unpivot keeps one copy of the expression per row
    instead of one per column. Exploding the result as an array of one makes
    Spark compute it once, however often the value is used afterwards.
    """
    names = F.array(*map(F.lit, columns))
    return standardized_values(raw, columns, *map(q, extra or [])).select(*(extra or []), F.get(names, F.col("_column")).alias("column_name"), "value")


def standardized_values(raw: DataFrame, columns: list[str], *kept: Column) -> DataFrame:
    """standardized_long_form with the columns' positions in the list, as _column, for their names."""
    text = set(string_columns(raw))
    places = [i for i, c in enumerate(columns) if c in text]
    names = [*raw.select(*kept).columns]
    lf = raw.select(*kept, F.posexplode(F.array(*[q(c).cast("string") for c in columns])).alias("_column", "value"))
    is_text = F.col("_column").isin(*places) if places else F.lit(False)
    for step in (normalize_text, null_if_token):
        value = F.when(is_text, step(F.col("value"))).otherwise(F.col("value"))
        lf = lf.select(*map(q, names), "_column", F.explode(F.array(value)).alias("value"))
    return lf


def distinct_profile_long(lf: DataFrame) -> DataFrame:
    """distinct_profile from an existing (column_name, value) long form."""
    pairs = lf.groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
    return pairs.groupBy("column_name").agg(F.count("value").alias("n_distinct_non_null"),
                                            F.max(F.col("value").isNull()).alias("has_null"))


def distinct_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-null distinct count and whether a null occurs.

    Distinct (column, value) pairs are found by a grouped aggregation (map-side
    combined), then counted per column.
    """
    pairs = long_form(df, columns).groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
    prof = pairs.groupBy("column_name").agg(F.count("value").alias("n_distinct_non_null"),
                                            F.max(F.col("value").isNull()).alias("has_null"))
    return prof


def constant_columns(profile: DataFrame) -> DataFrame:
    """From distinct_profile: n_distinct with null counted as a value; dropped when at most 1."""
    nd = F.col("n_distinct_non_null") + F.coalesce(F.col("has_null").cast("bigint"), F.lit(0))
    return profile.select("column_name", nd.alias("n_distinct"), (nd <= 1).alias("dropped"))


def infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse rates over all rows and the inferred type per text column."""
    return infer_types_long(long_form(df, columns))


def parse_counts(value: Column) -> list[Column]:
    """Aggregates n_number and n_date: how many of the standardised texts parse as a number, and as a timestamp."""
    may_be_number = F.substring(value, 1, 1).isin(*"0123456789+-.,")
    return [F.count_if(may_be_number & is_number_text(value)).alias("n_number"), F.count(parse_timestamp_text(value)).alias("n_date")]


def inferred_type(number_rate: Column, date_rate: Column) -> Column:
    return (F.when((number_rate >= NUMERIC_PARSE_THRESHOLD) & (number_rate >= date_rate), "double")
            .when(date_rate >= DATETIME_PARSE_THRESHOLD, "timestamp").otherwise("string"))


def infer_types_long(lf: DataFrame) -> DataFrame:
    """infer_types from a (column_name, value) long form of standardised text."""
    found = lf.groupBy("column_name").agg(F.count("*").alias("n"), *parse_counts(F.col("value")))
    rates = found.select("column_name", (F.col("n_number") / F.col("n")).alias("numeric_rate"), (F.col("n_date") / F.col("n")).alias("date_rate"))
    return rates.withColumn("inferred_type", inferred_type(F.col("numeric_rate"), F.col("date_rate")))


def number_in(text: Column) -> Column:
    """The number in a raw text after standardisation, else null."""
    return parsed_texts([text], "double")[0]


def parsed_arrays(df: DataFrame, kept: list[Column], numbers: list[Column], times: list[Column], texts: list[Column]) -> DataFrame:
    """The kept columns, and raw text columns standardised and parsed as the arrays __numbers, __times and __texts.

    Columns of a kind share one array, and arrays that are not used are not computed.
    """
    return df.select(*kept, parsed_texts(numbers, "double").alias("__numbers"), parsed_texts(times, "timestamp").alias("__times"),
                     parsed_texts(texts, "string").alias("__texts"))


def categorical_flags(profile: DataFrame, n_rows: int | Column) -> DataFrame:
    """Categorical when the non-null distinct count is <= 1000 and <= half the row count."""
    ratio = F.col("n_distinct_non_null") / (n_rows if isinstance(n_rows, Column) else F.lit(n_rows))
    return profile.select("column_name", F.col("n_distinct_non_null").alias("n_distinct"), ratio.alias("ratio"),
                          ((F.col("n_distinct_non_null") <= MAX_UNIQUE_ABS) & (ratio <= MAX_UNIQUE_RATIO)).alias("is_categorical"))


# ---------------------------------------------------------------- winsorising and filling

@dataclass
class WinsorBounds:
    """Fitted clipping bounds per numeric column."""
    bounds: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[clip(q(c), *self.bounds[c]).alias(c) if c in self.bounds else q(c) for c in df.columns])


def fit_winsor_bounds(df: DataFrame, columns: list[str], q_low: float, q_high: float,
                      stats=None, extra_ranks: dict[str, list[int]] | None = None):
    """Interpolated quantile bounds per column, plus any extra order statistics wanted.

    Returns ``(WinsorBounds, order_statistics, stats)`` so callers can derive
    medians of the clipped columns without another scan: clipping is
    monotone, so an order statistic of the clipped column is the clipped
    order statistic.
    """
    stats = stats or column_counts(df, columns)
    targets: dict[str, list[int]] = {}
    for c in columns:
        n = stats[c][0]
        r = list((extra_ranks or {}).get(c, []))
        if n:
            for qq in (q_low, q_high):
                k, k1, _ = quantile_positions(n, qq)
                r += [k, k1]
        targets[c] = r
    values = exact_order_statistics(df, targets, stats)
    bounds = {}
    for c in columns:
        n = stats[c][0]
        if n == 0:
            bounds[c] = (None, None)
            continue
        out = []
        for qq in (q_low, q_high):
            k, k1, frac = quantile_positions(n, qq)
            out.append(interpolate(values[(c, k)], values[(c, k1)], frac))
        bounds[c] = tuple(out)
    return WinsorBounds(bounds), values, stats


def median_ranks(n: int) -> list[int]:
    if n == 0:
        return []
    k, k1, _ = quantile_positions(n, 0.5)
    return [k, k1]


def clipped_median(values, column: str, n: int, bounds: tuple | None = None):
    if n == 0:
        return None
    k, k1, frac = quantile_positions(n, 0.5)
    a, b = values[(column, k)], values[(column, k1)]
    if bounds is not None:
        lo, hi = bounds
        a = min(max(a, lo), hi) if lo is not None else a
        b = min(max(b, lo), hi) if lo is not None else b
    return interpolate(a, b, frac)


def timestamp_modes(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Most frequent non-null value per timestamp column, the earliest on ties.

    Counts are a grouped aggregation of (column, value) pairs; only one row
    per column comes back.
    """
    if not columns:
        return {}
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("timestamp").alias("v"))
                                          for c in columns])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    return _modes(pairs.groupBy("column_name", "v").count())


def counted_modes(values: CountedValues, columns: list[str]) -> dict[str, object]:
    """timestamp_modes from times that are counted by batch."""
    if not columns:
        return {}
    times = values.runs.where(F.col("times").isNotNull() & F.col("column_name").isin(columns)).select("column_name", F.explode(F.arrays_zip("times", "counts")).alias("p"))
    return _modes(times.groupBy("column_name", F.col("p.times").cast("timestamp").alias("v")).agg(F.sum("p.counts").alias("count")))


def _modes(counts: DataFrame) -> dict[str, object]:
    best = counts.groupBy("column_name").agg(
        F.max(F.struct(F.col("count"), (-F.unix_micros("v")).alias("neg"), F.col("v"))).alias("b"))
    return {r["column_name"]: r["b"]["v"] for r in best.collect()}


# ---------------------------------------------------------------- names

def ascii_names(columns: list[str], label: str | None = LABEL_COLUMN, target_name: str = ASCII_TARGET, longest: int = 80) -> list[tuple[int, str, str]]:
    """Position, name and unique ASCII name of each column.

    The label becomes `target_name`. Other names keep their ASCII letters and digits; those that are taken, in any case,
    get the first free number behind them.
    """
    taken = {target_name.lower()} if label in columns else set()
    out = []
    for position, column in enumerate(columns, start=1):
        free = target_name
        if column != label:
            base = "_".join(re.findall("[A-Za-z0-9]+", column))[:longest] or "col"
            free = next(n for n in chain([base], (f"{base}_{k}" for k in count(1))) if n.lower() not in taken)
            taken.add(free.lower())
        out.append((position, column, free))
    return out


def null_profile(df: DataFrame) -> DataFrame:
    """Null count, rate and any-null flag per column."""
    lf = long_form(df, df.columns)
    agg = lf.groupBy("column_name").agg(F.count_if(F.col("value").isNull()).alias("null_count"), F.count("*").alias("rows"))
    return agg.select("column_name", "null_count", (F.col("null_count") / F.col("rows")).alias("null_rate"),
                      (F.col("null_count") > 0).alias("any_null"))
