"""Jobs over policyholder snapshots, stored churn scores and the retention ladder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.dates import parse_iso_date
from ..functions.jsontext import json_integer, json_number, json_string, json_is_object, strict_json_object
from ..functions.numeric import clip, nan_to_null, non_negative
from ..operators import churn as CH
from ..operators import cleaning as C
from ..operators import scoring as SC
from ..operators.quantiles import exact_quantiles
from ..sources.tables import (CASE_REQUESTS_TABLE, CHURN_PREDICTIONS_TABLE, POLICYHOLDER_TABLE, POLICY_TABLE,
                              RETENTION_ACTIONS_TABLE, read_table)

PRIMARY_CHURN_MODEL = "churn_boost_a"


def _snapshots(spark, tables_dir):
    return read_table(spark, tables_dir, POLICYHOLDER_TABLE)


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest snapshot per customer and raw expiry text."""
    return CH.dedup_keep_last(_snapshots(spark, tables_dir))


def upsert_policyholder_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the keyed snapshot table after merging every snapshot.

    The batch form of the streaming upsert: merging is a keyed max over
    record_id, so the state does not depend on batch split or order.
    """
    return CH.dedup_keep_last(_snapshots(spark, tables_dir))


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot dates parsed and invalid measures nulled, one row per snapshot."""
    df = CH.coerce_measures(_snapshots(spark, tables_dir))
    return df.select("record_id", *CH.MEASURES, *CH.DATE_COLUMNS)


def tenure_features(spark: SparkSession, tables_dir: str, as_of=CH.DEFAULT_AS_OF) -> DataFrame:
    """Day counts of deduplicated snapshots against the table's latest expiry."""
    base = CH.coerce_measures(CH.dedup_keep_last(_snapshots(spark, tables_dir)))
    ref = base.agg(F.coalesce(F.max(CH.EXPIRY), F.lit(as_of).cast("timestamp_ntz")).alias("_ref"))
    # A single-row side: the broadcast is bounded by construction.
    return base.crossJoin(F.broadcast(ref)).select("record_id", *CH.tenure_days(F.col("_ref")))


def winsorize(spark: SparkSession, tables_dir: str, q_low: float = 0.005, q_high: float = 0.995) -> DataFrame:
    """Premium and claim amounts clipped to their interpolated quantiles, nulls kept."""
    df = _snapshots(spark, tables_dir).select("record_id", *[non_negative(F.col(c)).alias(c) for c in CH.WINSORISED])
    bounds = exact_quantiles(df, CH.WINSORISED, [q_low, q_high])
    return df.select("record_id", *[clip(F.col(c), *bounds[c]).alias(c) for c in CH.WINSORISED])


def approx_winsorize_bounds(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quantile bounds from a sketch: rank error at most n / accuracy. Null for a column without values."""
    df = _snapshots(spark, tables_dir).select(*[non_negative(F.col(c)).alias(c) for c in CH.WINSORISED])
    lf = C.long_form(df, CH.WINSORISED, cast="double")
    qs = [CH.WINSOR_LOW, CH.WINSOR_HIGH]
    agg = lf.groupBy("column_name").agg(F.percentile_approx("value", qs, accuracy).alias("b"))
    each = F.explode(F.array(*[F.struct(F.lit(x).alias("q"), F.lit(i).alias("i")) for i, x in enumerate(qs)]))
    return agg.select("column_name", "b", each.alias("e")).select("column_name", "e.q", F.col("b")[F.col("e.i")].alias("bound"))


def churn_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight training features of deduplicated snapshots."""
    snaps = _snapshots(spark, tables_dir)
    model = CH.fit_churn_features(snaps)
    base = CH.dedup_keep_last(snaps)
    return model.transform(base, keep=["record_id", CH.LABEL]).select("record_id", *CH.FEATURES, CH.LABEL)


def churn_scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted features for every snapshot, repeats included."""
    snaps = _snapshots(spark, tables_dir)
    model = CH.fit_churn_features(snaps)
    return model.transform(snaps, keep=["record_id"])


def magnitude_top_reasons(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Names of the three features with the largest absolute values per snapshot."""
    feats = churn_scoring_features(spark, tables_dir)
    return feats.select("record_id", SC.top_magnitude_names([F.col(f) for f in CH.FEATURES], CH.FEATURES, k).alias("top_reasons"))


# ---------------------------------------------------------------- cases

def churn_case_values(requests: DataFrame) -> DataFrame:
    """Churn requests whose body is a JSON object with a values object, with the parsed values."""
    churn = requests.where(F.col("kind") == "churn")
    v = strict_json_object(F.col("body"))
    parsed = churn.withColumn("_v", v)
    return parsed.where(json_is_object(F.col("_v"), "$.values"))


def customer_profile_frame(cases: DataFrame, as_of=CH.DEFAULT_AS_OF.date()) -> DataFrame:
    v = F.col("_v")
    measures = [json_number(v, f"$.values.{m}") for m in CH.MEASURES]
    dates = [parse_iso_date(json_string(v, f"$.values.{d}")) for d in CH.DATE_COLUMNS]
    return cases.select("request_id", json_integer(v, "$.values.Customer_ID").alias("customer_id"),
                        *CH.case_profile(measures, *dates, as_of=as_of))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of churn case requests against each case's own expiry."""
    requests = read_table(spark, tables_dir, CASE_REQUESTS_TABLE)
    return customer_profile_frame(churn_case_values(requests))


# ---------------------------------------------------------------- stored scores and retention

def _churn_scores(spark, tables_dir):
    return read_table(spark, tables_dir, CHURN_PREDICTIONS_TABLE)


def churn_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment of every stored churn score."""
    df = _churn_scores(spark, tables_dir)
    return df.select("prediction_id", "p_churn", SC.churn_segment(F.col("p_churn")).alias("segment"))


def churn_block_columns(p: F.Column, reasons_text: F.Column | None = None) -> list:
    """The churn block: score (null or NaN -> 0.0), segment ('' when null) and reasons list."""
    score = F.coalesce(nan_to_null(p), F.lit(0.0)).alias("p_churn")
    segment = F.coalesce(SC.churn_segment(p), F.lit("")).alias("segment")
    if reasons_text is None:
        reasons = F.array().cast("array<string>")
    else:
        parts = F.transform(F.split(reasons_text, ","), lambda x: F.trim(x))
        reasons = F.when(F.trim(F.coalesce(reasons_text, F.lit(""))) == "", F.array().cast("array<string>")).otherwise(parts)
    return [score, segment, reasons.alias("top_reasons")]


def churn_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored churn scores normalised into the language-model churn block."""
    df = _churn_scores(spark, tables_dir)
    return df.select("prediction_id", *churn_block_columns(F.col("p_churn")))


def latest_churn_per_customer(scores: DataFrame, model_name: str = PRIMARY_CHURN_MODEL) -> DataFrame:
    """One row per Customer_ID of a model: the one with the largest prediction_id."""
    return CH.latest_per_key(scores.where(F.col("model_name") == model_name), ["Customer_ID"], "prediction_id")


def latest_labelled_policy(policies: DataFrame) -> DataFrame:
    """Per customer: label and coverage of the latest labelled policy.

    Latest by received_at, then larger policy_id, label and coverage. A keyed
    max, so the large portfolio account is combined map-side.
    """
    label = C.sanitize_label(C.standardize_value(F.col(C.LABEL_COLUMN)))
    coverage = C.standardize_value(F.col("col_44"))
    rows = policies.select("customer_id", "received_at", "policy_id", label.alias("label"), coverage.alias("coverage"))
    rows = rows.where(F.col("label").isNotNull() & F.col("customer_id").isNotNull())
    best = rows.groupBy("customer_id").agg(F.max(F.struct("received_at", "policy_id", "label", "coverage")).alias("b"))
    return best.select("customer_id", F.col("b.label").cast("int").alias("risk_score"), F.col("b.coverage").alias("coverage"))


def _segment_actions(spark, tables_dir):
    # One row per segment of the retention ladder, a dimension that does not grow with the data.
    return F.broadcast(SC.actions_by_segment(read_table(spark, tables_dir, RETENTION_ACTIONS_TABLE)))


def retention_policy(spark: SparkSession, tables_dir: str, max_discount: int = SC.MAX_DISCOUNT,
                     gate: float = SC.RISK_GATE) -> DataFrame:
    """Segment, allowed actions and discount cap for every scored customer."""
    cust = latest_churn_per_customer(_churn_scores(spark, tables_dir)).where(F.col("p_churn").isNotNull())
    cust = cust.select(F.col("Customer_ID").alias("customer_id"), SC.churn_segment(F.col("p_churn")).alias("segment"))
    risk = latest_labelled_policy(read_table(spark, tables_dir, POLICY_TABLE)).select("customer_id", "risk_score")
    joined = cust.join(risk, "customer_id", "left").join(_segment_actions(spark, tables_dir), "segment", "left")
    return joined.select("customer_id", "segment", "risk_score",
                         SC.discount_cap(F.col("risk_score"), max_discount, gate).alias("max_discount_pct"),
                         F.coalesce("allowed_actions", F.array().cast("array<string>")).alias("allowed_actions"))


def segment_risk_discount_summary(spark: SparkSession, tables_dir: str, max_discount: int = SC.MAX_DISCOUNT,
                                  gate: float = 7) -> DataFrame:
    """Customers per churn segment and risk level with mean score and the discount cap."""
    cust = latest_churn_per_customer(_churn_scores(spark, tables_dir))
    cust = cust.select(F.col("Customer_ID").alias("customer_id"), nan_to_null(F.col("p_churn")).alias("p_churn"),
                       SC.churn_segment(F.col("p_churn")).alias("segment"))
    risk = latest_labelled_policy(read_table(spark, tables_dir, POLICY_TABLE)).select("customer_id", "risk_score")
    joined = cust.join(risk, "customer_id", "left").withColumn("risk_level", SC.risk_level(F.col("risk_score")))
    cap = SC.discount_cap(F.col("risk_score"), max_discount, gate)
    # With the gate on a level boundary every customer of a group has the same cap.
    agg = joined.groupBy("segment", "risk_level").agg(F.count("*").alias("n_customers"), F.avg("p_churn").alias("avg_p_churn"),
                                                      F.max(cap).alias("max_discount_pct"))
    return agg
