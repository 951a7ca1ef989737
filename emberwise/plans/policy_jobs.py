"""Jobs over the raw policy table: cleaning, profiling, splits and vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.dates import parse_timestamp_text
from ..functions.text import MISSING, normalize_text as normalize_value
from ..operators import cleaning as C
from ..operators.cleaning import ASCII_TARGET, LABEL_COLUMN, q
from ..operators.policy_schema import PolicySchema, fit_policy_schema
from ..operators import sampling as S
from ..sources.tables import POLICY_TABLE, read_table

ID_COLUMNS = ["policy_id", "received_at"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POLICY_TABLE)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text value of the raw policy table with marks removed and white space collapsed."""
    return C.normalize_strings(_raw(spark, tables_dir))


def standardize_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-like tokens and numeric sentinels turned into real nulls after normalisation."""
    return C.standardize_nulls(_raw(spark, tables_dir))


def resolve_target(spark: SparkSession, tables_dir: str, preferred: str | None = None,
                   required: bool = True) -> DataFrame:
    """The label column of the policy table, found by alias."""
    raw = _raw(spark, tables_dir)
    col, cand = C.resolve_target(raw.columns, preferred, required)
    return spark.createDataFrame([(col, cand)], "target_column string, matched_candidate string")


def sanitize_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk label coerced to a class 1..10 or null, one row per raw row."""
    raw = C.sanitize_target(_raw(spark, tables_dir))
    return raw.select("policy_id", "received_at", ASCII_TARGET)


def filter_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a valid label, shifted to 0..9 for training."""
    raw = C.filter_labeled(C.sanitize_target(_raw(spark, tables_dir)))
    return raw.select("policy_id", "received_at", "label")


def label_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sanitised labels with row counts (null is its own row)."""
    return C.sanitize_target(_raw(spark, tables_dir)).groupBy(ASCII_TARGET).agg(F.count("*").alias("n"))


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns with at most one distinct value (null counted) are marked dropped."""
    raw = _raw(spark, tables_dir)
    cols = [c for c in raw.columns if c != LABEL_COLUMN]
    return C.constant_columns(C.distinct_profile_long(C.standardized_long_form(raw, cols)))


def drop_duplicate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns equal to an earlier kept column in every row, with the column they copy."""
    raw = _raw(spark, tables_dir)
    schema = fit_policy_schema(raw)
    rows = [(c, d) for c, d in schema.duplicate_of.items()]
    return spark.createDataFrame(rows, "column_name string, duplicate_of string")


def infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric and date parse rates per text column and the type they imply."""
    raw = _raw(spark, tables_dir)
    cols = [c for c in C.string_columns(raw) if c != LABEL_COLUMN]
    return C.infer_types_long(C.standardized_long_form(raw, cols))


def _string_typed_columns(raw: DataFrame) -> list[str]:
    cols = [c for c in C.string_columns(raw) if c != LABEL_COLUMN]
    types = {r[0]: r[1] for r in C.infer_types_long(C.standardized_long_form(raw, cols)).select("column_name", "inferred_type").collect()}
    return [c for c in cols if types[c] == "string"]


def mark_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical flags for the columns that stay text: distinct count <= 1000 and <= half the rows."""
    raw = _raw(spark, tables_dir)
    cols = _string_typed_columns(raw)
    n_rows = raw.count()
    return C.categorical_flags(C.distinct_profile_long(C.standardized_long_form(raw, cols)), n_rows)


def approx_column_cardinality(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog distinct counts of the text columns and the categorical rule applied to them."""
    raw = _raw(spark, tables_dir)
    cols = _string_typed_columns(raw)
    lf = C.standardized_long_form(raw, cols)
    est = lf.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("double").alias("n_distinct_approx"))
    rows = F.lit(raw.count())
    return est.select("column_name", "n_distinct_approx",
                      ((F.col("n_distinct_approx") <= C.MAX_UNIQUE_ABS) &
                       (F.col("n_distinct_approx") / rows <= C.MAX_UNIQUE_RATIO)).alias("is_categorical"))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count, rate and flag per column after null standardisation."""
    raw = _raw(spark, tables_dir)
    lf = C.standardized_long_form(raw, raw.columns)
    agg = lf.groupBy("column_name").agg(F.count_if(F.col("value").isNull()).alias("null_count"), F.count("*").alias("rows"))
    return agg.select("column_name", "null_count", (F.col("null_count") / F.col("rows")).alias("null_rate"),
                      (F.col("null_count") > 0).alias("any_null"))


def null_rate_by_arrival_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null rate of each column per calendar month of arrival."""
    raw = _raw(spark, tables_dir)
    cols = [c for c in raw.columns if c != "received_at"]
    month = F.trunc(F.to_date(F.col("received_at")), "month").alias("month")
    lf = C.standardized_long_form(raw.select(month, *[q(c) for c in cols]), cols, extra=["month"])
    agg = lf.groupBy("month", "column_name").agg(F.count("*").alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_null"))
    return agg.select("month", "column_name", "n_rows", "n_null", (F.col("n_null") / F.col("n_rows")).alias("null_rate"))


def ascii_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique ASCII names for the policy table's columns; the label becomes target_risk_class."""
    raw = _raw(spark, tables_dir)
    return spark.createDataFrame(C.ascii_names(raw.columns), "position int, original_name string, ascii_name string")


# ---------------------------------------------------------------- dates

DATE_LIKE_PATTERN = r"\p{Nd}{4}[-/]\p{Nd}{1,2}[-/]\p{Nd}{1,2}"
DATE_LIKE_THRESHOLD = 0.2


def detect_dates_frame(raw: DataFrame) -> DataFrame:
    cols = [c for c in C.string_columns(raw) if c != LABEL_COLUMN]
    hit = F.coalesce(normalize_value(F.col("value")).rlike(DATE_LIKE_PATTERN), F.lit(False)).cast("double")
    rates = C.long_form(raw, cols).groupBy("column_name").agg(F.avg(hit).alias("date_like_rate"))
    return rates.select("column_name", "date_like_rate", (F.col("date_like_rate") > DATE_LIKE_THRESHOLD).alias("is_date"))


def detect_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows holding a year-month-day pattern per text column; a date column above 20%."""
    return detect_dates_frame(_raw(spark, tables_dir))


def date_parts(ts) -> list:
    """year, month, day, dow (Monday = 0), hour, month-start and month-end flags of a timestamp."""
    d = F.to_date(ts)
    return [F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
            F.weekday(d).alias("dow"), F.coalesce(F.hour(ts), F.lit(0)).alias("hour"),
            F.coalesce((F.dayofmonth(ts) == 1).cast("int"), F.lit(0)).alias("mstart"),
            F.coalesce((d == F.last_day(d)).cast("int"), F.lit(0)).alias("mend")]


def expand_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date parts of every detected date column, one row per policy row and date column."""
    raw = _raw(spark, tables_dir)
    date_cols = [r[0] for r in detect_dates_frame(raw).where("is_date").select("column_name").collect()]
    norm = C.normalize_strings(raw)
    if not date_cols:
        return spark.createDataFrame([], "policy_id bigint, received_at timestamp, column_name string, year int, month int, "
                                         "day int, dow int, hour int, mstart int, mend int")
    pairs = norm.select("policy_id", "received_at", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), parse_timestamp_text(q(c)).alias("ts")) for c in date_cols])).alias("p"))
    ts = F.col("p.ts")
    return pairs.select("policy_id", "received_at", F.col("p.column_name").alias("column_name"), *date_parts(ts))


# ---------------------------------------------------------------- samples and splits

def _tiebreak(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in ID_COLUMNS]


def sample_exact(spark: SparkSession, tables_dir: str, fraction_num: int = 1, fraction_den: int = 10) -> DataFrame:
    """An exact, reproducible 10% sample of the raw rows (5% is the other preset)."""
    raw = _raw(spark, tables_dir)
    return S.exact_sample(raw, S.policy_digest(42), _tiebreak(raw), fraction_num, fraction_den)


def split_policies(raw: DataFrame) -> DataFrame:
    """Labelled raw rows with ``target_risk_class`` and ``split``."""
    labelled = C.sanitize_target(raw).where(F.col(ASCII_TARGET).isNotNull())
    return S.stratified_split(labelled, ASCII_TARGET, S.policy_digest(42), _tiebreak(raw))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled policies split 70/15/15 with exact class-proportional sizes."""
    return split_policies(_raw(spark, tables_dir)).select("policy_id", "received_at", ASCII_TARGET, "split")


def _train_subset(split: DataFrame, fraction_num: int = 2, fraction_den: int = 10) -> DataFrame:
    train = split.where(F.col("split") == "train")
    return S.stratified_take(train, ASCII_TARGET, S.policy_digest(42), [c for c in _tiebreak(train) if c not in (ASCII_TARGET, "split")], fraction_num, fraction_den)


def stratified_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A class-proportional 20% subset of the train split for fast tuning."""
    split = split_policies(_raw(spark, tables_dir))
    return _train_subset(split).select("policy_id", "received_at", ASCII_TARGET)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights from the train split."""
    split = split_policies(_raw(spark, tables_dir)).where(F.col("split") == "train")
    counts = split.groupBy(ASCII_TARGET).agg(F.count("*").alias("n"))
    tot = counts.agg(F.sum("n").alias("tot"), F.count("*").alias("k"))
    return counts.crossJoin(tot).select(ASCII_TARGET, "n", (F.col("tot") / (F.col("k") * F.col("n"))).alias("weight"))


def label_distribution_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts and shares per split."""
    split = split_policies(_raw(spark, tables_dir))
    counts = split.groupBy("split", ASCII_TARGET).agg(F.count("*").alias("n"))
    w = Window.partitionBy("split")
    return counts.select("split", ASCII_TARGET, "n", (F.col("n") / F.sum("n").over(w)).alias("share"))
