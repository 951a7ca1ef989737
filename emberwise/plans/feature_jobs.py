"""Jobs that fit policy feature encodings on the train split and apply them to all rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.numeric import clip
from ..functions.text import MISSING
from ..operators import cleaning as C
from ..operators import features as FE
from ..operators.cleaning import ASCII_TARGET, q
from ..operators.policy_schema import PolicySchema, fit_policy_schema, schema_and_values
from ..operators.quantiles import CountedValues, interpolate, numbers_at_hand, quantile_positions
from ..sources.tables import POLICY_TABLE, read_table
from .policy_jobs import split_policies

IDS = ["policy_id", "received_at"]


@dataclass
class TypedPolicies:
    schema: PolicySchema
    all_rows: DataFrame
    train: DataFrame

    @property
    def numeric(self) -> list[str]:
        return self.schema.feature_columns("double")

    @property
    def text(self) -> list[str]:
        return self.schema.feature_columns("string")

    @property
    def timestamps(self) -> list[str]:
        return self.schema.feature_columns("timestamp")


def typed_policies(spark: SparkSession, tables_dir: str) -> TypedPolicies:
    """Typed features of all rows and of the train split's rows."""
    raw = read_table(spark, tables_dir, POLICY_TABLE)
    schema = fit_policy_schema(raw)
    all_rows = schema.transform(raw, keep=IDS)
    split = split_policies(raw).where(F.col("split") == "train")
    train = schema.transform(split.drop("split"), keep=IDS + [ASCII_TARGET])
    return TypedPolicies(schema, all_rows, train)


def fitted_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-split median per numeric feature, the value that fills nulls at fit and scoring time."""
    tp = typed_policies(spark, tables_dir)
    med = FE.medians(tp.train, tp.numeric)
    return spark.createDataFrame([(c, med[c]) for c in tp.numeric], "column_name string, median double")


def narrow_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed range and the narrowest fitting type per numeric feature."""
    tp = typed_policies(spark, tables_dir)
    lf = C.long_form(tp.all_rows, tp.numeric, cast="double")
    agg = lf.groupBy("column_name").agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                                        F.bool_and(F.when(F.col("value").isNotNull(), F.col("value") == F.floor("value"))).alias("_int"))
    lo, hi = F.col("min_value"), F.col("max_value")
    integral = F.coalesce(F.col("_int"), F.lit(False)) & lo.isNotNull()
    kind = (F.when(~integral, "float").when((lo >= -128) & (hi <= 127), "tinyint").when((lo >= -32768) & (hi <= 32767), "smallint")
            .when((lo >= -(2 ** 31)) & (hi <= 2 ** 31 - 1), "int").otherwise("bigint"))
    return agg.select("column_name", "min_value", "max_value", kind.alias("narrow_type"))


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted one-hot vocabularies of text features with at most 128 training values."""
    tp = typed_policies(spark, tables_dir)
    return FE.one_hot_vocabulary(tp.train, tp.text)


def hash_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-1 bins of wide text features for every policy row."""
    tp = typed_policies(spark, tables_dir)
    wide = FE.wide_columns(tp.train, tp.text)
    if not wide:
        return spark.createDataFrame([], "policy_id bigint, received_at timestamp, column_name string, bin int, feature_name string")
    lf = C.long_form(tp.all_rows, wide, extra=IDS)
    b = FE.hash_bin(F.col("value"))
    return lf.select(*IDS, "column_name", b.alias("bin"), F.concat(F.col("column_name"), F.lit("__h"), b.cast("string")).alias("feature_name"))


def closed_vocabulary(spark: SparkSession, tables_dir: str, open_vocabulary: bool = False, most_listed: int = 1000) -> DataFrame:
    """Text features mapped to the training vocabulary; null or unseen values become Missing.

    Vocabularies of at most ``most_listed`` values are sent to every task, so only values of wider columns are shuffled.
    """
    tp = typed_policies(spark, tables_dir)
    if open_vocabulary:
        return C.long_form(tp.all_rows, tp.text, extra=IDS).select(*IDS, "column_name", F.coalesce("value", F.lit(MISSING)).alias("value_out"))

    def vocabulary(columns: list[str]) -> DataFrame:
        return C.long_form(tp.train, columns).where(F.col("value").isNotNull()).distinct()

    def closed(columns: list[str], vocab: DataFrame) -> DataFrame:
        joined = C.long_form(tp.all_rows, columns, extra=IDS).join(vocab.withColumn("_seen", F.lit(True)), ["column_name", "value"], "left")
        return joined.select(*IDS, "column_name", F.when(F.col("_seen"), F.col("value")).otherwise(F.lit(MISSING)).alias("value_out"))

    pairs = vocabulary(tp.text).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wide = [r[0] for r in pairs.groupBy("column_name").count().where(F.col("count") > most_listed).collect()]
        values = pairs.where(~F.col("column_name").isin(wide)).collect()  # at most most_listed per column
    finally:
        pairs.unpersist()
    listed = F.broadcast(spark.createDataFrame(values, "column_name string, value string"))
    parts = [closed(columns, vocab) for columns, vocab in (([c for c in tp.text if c not in wide], listed), (wide, wide and vocabulary(wide))) if columns]
    return reduce(DataFrame.unionByName, parts)


def top_k_vocabulary(spark: SparkSession, tables_dir: str, cap: int = FE.TOPK_CAP) -> DataFrame:
    """The 499 most frequent training values per text feature plus Missing, with counts."""
    tp = typed_policies(spark, tables_dir)
    return FE.top_k_vocabulary(tp.train, tp.text, cap)


def ordinal_encode(spark: SparkSession, tables_dir: str, missing_first: bool = False) -> DataFrame:
    """Integer codes of the capped vocabularies; unknown values take Missing's code."""
    vocab = top_k_vocabulary(spark, tables_dir)
    return FE.ordinal_codes(vocab.select("column_name", "value"), missing_first)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training mean and population deviation per numeric feature after median filling."""
    tp = typed_policies(spark, tables_dir)
    with numbers_at_hand(tp.train, tp.numeric) as train:
        rows = FE.standard_scaling(train, tp.numeric, FE.medians(train, tp.numeric)).collect()  # one per column
    return spark.createDataFrame(rows, "column_name string, mean double, scale double")


def winsor_and_medians(values: CountedValues, columns: list[str], q_low: float = 0.01, q_high: float = 0.99):
    """Bounds at the two quantiles and medians of the clipped columns, from one selection."""
    bounds, meds, stats = {}, {}, values.stats
    vals = values.order_statistics({c: [k for qq in (q_low, q_high, 0.5) for k in quantile_positions(stats[c][0], qq)[:2]] if stats[c][0] else [] for c in columns})
    for c in columns:
        n, b = stats[c][0], []
        for qq in (q_low, q_high) if n else ():
            k, k1, frac = quantile_positions(n, qq)
            b.append(interpolate(vals[(c, k)], vals[(c, k1)], frac))
        bounds[c] = tuple(b) if n else (None, None)
        meds[c] = C.clipped_median(vals, c, n, bounds[c])
    return bounds, meds


def impute_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill value per cleaned column: median of winsorised numbers, modal time, or Missing."""
    raw = read_table(spark, tables_dir, POLICY_TABLE)
    with schema_and_values(raw) as (schema, values):
        numbers, times = ([c for c in names if c not in schema.dropped] for names in (["policy_id", "customer_id"], ["received_at"]))  # typed in the raw table
        _, meds = winsor_and_medians(values, numbers + schema.feature_columns("double"))
        modes = C.timestamp_modes(raw, times) | C.counted_modes(values, schema.feature_columns("timestamp"))
    rows = [(c, "numeric", meds[c], None, None) for c in numbers] + [(c, "timestamp", None, modes.get(c), None) for c in times]
    for c in schema.feature_columns():
        kind = schema.types[c]
        if kind == "double":
            rows.append((c, "numeric", meds[c], None, None))
        elif kind == "timestamp":
            rows.append((c, "timestamp", None, modes.get(c), None))
        else:
            rows.append((c, "string", None, None, MISSING))
    return spark.createDataFrame(rows, "column_name string, kind string, fill_number double, fill_time timestamp_ntz, fill_text string") \
        .withColumn("fill_time", F.col("fill_time").cast("timestamp"))


def clean_policy_tables(raw: DataFrame, q_low: float = 0.01, q_high: float = 0.99) -> dict[str, DataFrame]:
    """Cleaned (typed, winsorised) and model-ready (imputed) tables, each also under ASCII names."""
    with schema_and_values(raw) as (schema, values):
        num, ts, txt = schema.feature_columns("double"), schema.feature_columns("timestamp"), schema.feature_columns("string")
        bounds, meds = winsor_and_medians(values, num, q_low, q_high)
        modes = C.counted_modes(values, ts)
    typed = schema.transform(C.sanitize_target(raw), keep=IDS + ["customer_id", ASCII_TARGET])
    cleaned = typed.select(*[clip(q(c), *bounds[c]).alias(c) if c in bounds else q(c) for c in typed.columns])
    fills = {**{c: meds[c] for c in num if meds[c] is not None}, **{c: MISSING for c in txt}}
    ready = cleaned.fillna(fills)
    for c, m in modes.items():
        ready = ready.withColumn(c, F.coalesce(q(c), F.lit(m).cast("timestamp_ntz")))
    names = dict((orig, new) for _, orig, new in C.ascii_names(ready.columns, label=ASCII_TARGET))
    to_ascii = lambda df: df.select(*[q(c).alias(names.get(c, c)) for c in df.columns])
    return {"cleaned": cleaned, "model_ready": ready, "cleaned_ascii": to_ascii(cleaned), "model_ready_ascii": to_ascii(ready)}


def clean_policy_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-ready policy table under ASCII column names."""
    return clean_policy_tables(read_table(spark, tables_dir, POLICY_TABLE))["model_ready_ascii"]
