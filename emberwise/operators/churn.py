"""Churn features from policyholder snapshots.

Training deduplicates snapshots, coerces dates and measures, winsorises the
two amounts, measures tenure in days against a reference date, fills nulls
with medians and clips the day counts. All learned values (reference date,
bounds, medians) live in ``ChurnFeatureModel`` so scoring applies exactly
the same transform to any batch, including a single case.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.dates import floor_days, parse_timestamp_text
from ..functions.numeric import clip, non_negative
from .cleaning import clipped_median, median_ranks, q
from .quantiles import column_counts, exact_order_statistics, interpolate, quantile_positions

CUSTOMER_KEY = "Customer_ID"
EXPIRY = "Last_Expiration_Date"
FIRST_DATE = "First_Policy_Date_Gre"
RENEWAL_DATE = "Last_Renewal_Date_Gre"
DATE_COLUMNS = [FIRST_DATE, RENEWAL_DATE, EXPIRY]
MEASURES = ["Years_With_Company", "Total_Premium_Paid", "Renewal_Count", "Avg_Claim_Amount", "Claim_Count"]
WINSORISED = ["Total_Premium_Paid", "Avg_Claim_Amount"]
DAY_FEATURES = ["days_since_first_policy", "days_since_last_renewal", "days_to_expiration"]
FEATURES = [m.lower() for m in MEASURES] + DAY_FEATURES
LABEL = "Churn_Status"
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
DAY_CLIPS = {"days_since_first_policy": (-1825.0, 18250.0),
             "days_since_last_renewal": (-1825.0, 1825.0),
             "days_to_expiration": (-1825.0, 1825.0)}
WINSOR_LOW, WINSOR_HIGH = 0.005, 0.995


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """The row with the largest ``order_col`` per key; null keys are equal to each other.

    A grouped ``max`` over a struct led by the order column: partial
    aggregation keeps one row per key per task before the shuffle, so a hot
    key does not pile up in one task.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.max(F.struct(q(order_col), *[q(c) for c in rest])).alias("_latest")
    out = df.groupBy(*[q(k) for k in keys]).agg(packed)
    return out.select(*[F.col(f"_latest.`{c}`").alias(c) if c not in keys else q(c) for c in df.columns])


def dedup_keep_last(df: DataFrame) -> DataFrame:
    """Latest snapshot (largest record_id) per customer and raw expiry text."""
    return latest_per_key(df, [CUSTOMER_KEY, EXPIRY], "record_id")


def coerce_measures(df: DataFrame) -> DataFrame:
    """Dates parsed (null when unreadable or out of range); NaN and negative measures nulled."""
    def conv(c):
        if c in DATE_COLUMNS:
            return parse_timestamp_text(q(c)).alias(c)
        if c in MEASURES:
            return non_negative(q(c)).alias(c)
        return q(c)
    return df.select(*[conv(c) for c in df.columns])


def tenure_days(ref: Column) -> list[Column]:
    """The three day counts against ``ref``, elapsed time floored."""
    return [floor_days(F.col(FIRST_DATE), ref).alias("days_since_first_policy"),
            floor_days(F.col(RENEWAL_DATE), ref).alias("days_since_last_renewal"),
            floor_days(ref, F.col(EXPIRY)).alias("days_to_expiration")]


def raw_features(coerced: DataFrame, ref: Column, keep: list[str] | None = None) -> DataFrame:
    """Measures renamed to feature names plus tenure days, before clipping and filling."""
    keep = keep or []
    return coerced.select(*[q(c) for c in keep], *[q(m).alias(m.lower()) for m in MEASURES], *tenure_days(ref))


@dataclass
class ChurnFeatureModel:
    """Fitted churn feature state: reference date, winsor bounds, medians, day clips."""
    reference: str
    bounds: dict = field(default_factory=dict)
    medians: dict = field(default_factory=dict)
    day_clips: dict = field(default_factory=lambda: dict(DAY_CLIPS))
    feature_order: list = field(default_factory=lambda: list(FEATURES))

    @property
    def reference_ts(self) -> dt.datetime:
        return dt.datetime.fromisoformat(self.reference)

    def transform(self, df: DataFrame, keep: list[str] | None = None, ref: Column | None = None,
                  coerced: bool = False) -> DataFrame:
        """Features for every row of a snapshot table (no deduplication).

        ``ref`` overrides the fitted reference date, e.g. with a case's own expiry.
        """
        base = df if coerced else coerce_measures(df)
        ref_col = ref if ref is not None else F.lit(self.reference_ts).cast("timestamp_ntz")
        feats = raw_features(base, ref_col, keep)
        out = []
        for c in keep or []:
            out.append(q(c))
        for f in self.feature_order:
            v = F.col(f).cast("double")
            bound = self.bounds.get(_measure_name(f))
            if bound:
                v = clip(v, *bound)
            med = self.medians.get(f)
            if med is not None:
                v = F.coalesce(v, F.lit(float(med)))
            if f in self.day_clips:
                v = clip(v, *self.day_clips[f])
            out.append(v.alias(f))
        return feats.select(*out)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "ChurnFeatureModel":
        d = json.loads(text)
        d["bounds"] = {k: tuple(v) for k, v in d["bounds"].items()}
        return ChurnFeatureModel(**d)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ChurnFeatureModel":
        rows = spark.read.text(path).collect()
        if not rows:
            raise FileNotFoundError(f"no churn feature state at {path}")
        return ChurnFeatureModel.from_json(rows[0][0])


def _measure_name(feature: str) -> str:
    for m in MEASURES:
        if m.lower() == feature:
            return m
    return feature


def reference_date(coerced: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> dt.datetime:
    """The latest expiry of the rows, else ``as_of``."""
    latest = coerced.agg(F.max(EXPIRY)).collect()[0][0]
    return latest if latest is not None else as_of


def fit_churn_features(snapshots: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> ChurnFeatureModel:
    """Learn reference date, winsor bounds and medians on deduplicated snapshots.

    Jobs: one for the reference date, one for counts, then a few selection
    passes that return one row per wanted order statistic.
    """
    base = coerce_measures(dedup_keep_last(snapshots)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ref = reference_date(base, as_of)
        feats = raw_features(base, F.lit(ref).cast("timestamp_ntz"))
        stats = column_counts(feats, FEATURES)
        wins = [m.lower() for m in WINSORISED]
        targets = {f: median_ranks(stats[f][0]) for f in FEATURES}
        for f in wins:
            n = stats[f][0]
            for qq in (WINSOR_LOW, WINSOR_HIGH):
                if n:
                    k, k1, _ = quantile_positions(n, qq)
                    targets[f] += [k, k1]
        values = exact_order_statistics(feats, targets, stats)
        bounds = {}
        for f in wins:
            n = stats[f][0]
            if n == 0:
                continue
            pair = []
            for qq in (WINSOR_LOW, WINSOR_HIGH):
                k, k1, frac = quantile_positions(n, qq)
                pair.append(interpolate(values[(f, k)], values[(f, k1)], frac))
            bounds[_measure_name(f)] = tuple(pair)
        medians = {f: clipped_median(values, f, stats[f][0], bounds.get(_measure_name(f))) for f in FEATURES}
        return ChurnFeatureModel(reference=ref.isoformat(), bounds=bounds, medians=medians)
    finally:
        base.unpersist()


def case_profile(measures: list[Column], first: Column, renewal: Column, expiry: Column,
                 as_of: dt.date = DEFAULT_AS_OF.date()) -> list[Column]:
    """A customer profile against the case's own expiry (else ``as_of``).

    ``first``, ``renewal`` and ``expiry`` are dates (null when unreadable).
    days_to_expiration is 0 when the expiry is a date, else null.
    """
    ref = F.coalesce(expiry, F.lit(as_of))
    return [m.alias(n) for m, n in zip(measures, FEATURES[:5])] + [
        F.datediff(ref, first).alias("days_since_first_policy"),
        F.datediff(ref, renewal).alias("days_since_last_renewal"),
        F.when(expiry.isNotNull(), F.lit(0)).alias("days_to_expiration")]
