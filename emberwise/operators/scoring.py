"""Row-level scoring rules: segments, risk levels, discount caps, votes and probabilities."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ..functions.numeric import nan_to_null

HIGH_CHURN, MID_CHURN = 0.7, 0.4
RISK_LOW_MAX, RISK_MEDIUM_MAX = 3, 7
MAX_DISCOUNT, RISK_GATE, HIGH_RISK_DISCOUNT_CUT = 10, 60, 4
N_CLASSES = 10


def churn_segment(p: Column) -> Column:
    """'High' at p >= 0.7, 'Mid' at p >= 0.4, else 'Low'; null or NaN gives null."""
    v = nan_to_null(p)
    return F.when(v >= HIGH_CHURN, "High").when(v >= MID_CHURN, "Mid").when(v.isNotNull(), "Low")


def risk_level(score: Column) -> Column:
    """'Low' up to 3, 'Medium' up to 7, 'High' above; null stays null."""
    return (F.when(score <= RISK_LOW_MAX, "Low").when(score <= RISK_MEDIUM_MAX, "Medium")
            .when(score.isNotNull(), "High"))


def discount_cap(risk_score: Column, max_discount: int = MAX_DISCOUNT, gate: float = RISK_GATE) -> Column:
    """The full discount up to the risk gate (or without a score), else cut by 4, not below 0."""
    cut = max(0, max_discount - HIGH_RISK_DISCOUNT_CUT)
    return F.when(risk_score.isNull() | (risk_score <= gate), F.lit(max_discount)).otherwise(F.lit(cut)).cast("int")


def argmax_class(proba: Column) -> Column:
    """1 + index of the first largest probability."""
    return F.array_position(proba, F.array_max(proba)).cast("int")


def softmax(logits: Column) -> Column:
    """Softmax of one logit vector, shifted by its maximum."""
    mx = F.array_max(logits)
    e = F.transform(logits, lambda x: F.exp(x - mx))
    s = F.aggregate(e, F.lit(0.0), lambda a, x: a + x)
    return F.transform(e, lambda x: x / s)


def elementwise_mean(vectors: Column, width: int = N_CLASSES) -> Column:
    """Element-wise mean of an array of equal-length vectors."""
    n = F.size(vectors)
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda i: F.aggregate(vectors, F.lit(0.0), lambda a, v: a + v[i]) / n)


def softmax_member_mean(member_logits: Column, width: int = N_CLASSES) -> Column:
    """Mean over ensemble members of each member's softmax probabilities.

    A vectorised kernel over Arrow batches: the same arithmetic written with
    nested higher-order functions is evaluated row by row by an interpreter
    and measured several times slower. The kernel is a nested function so it
    ships to Python workers by value and needs only NumPy and pandas there.
    """
    def kernel(logits: pd.Series) -> pd.Series:
        import numpy
        import pandas
        out = [None] * len(logits)
        for i, members in enumerate(logits):
            if members is None or len(members) == 0 or any(m is None for m in members):
                continue
            z = numpy.array([numpy.asarray(m, dtype=float) for m in members])
            z = z - z.max(axis=1, keepdims=True)
            e = numpy.exp(z)
            out[i] = (e / e.sum(axis=1, keepdims=True)).mean(axis=0).tolist()
        return pandas.Series(out, dtype=object)

    return F.pandas_udf(kernel, "array<double>")(member_logits)


def majority_vote(votes: Column) -> tuple[Column, Column]:
    """(winner, agreement) of three votes; a three-way split goes to the first vote."""
    v1, v2, v3 = votes[0], votes[1], votes[2]
    winner = F.when((v1 == v2) | (v1 == v3), v1).when(v2 == v3, v2).otherwise(v1)
    agreement = F.size(F.filter(votes, lambda x: x == winner)) / F.lit(3.0)
    return winner.cast("int"), agreement


def class_prob_map(proba: Column, width: int = N_CLASSES) -> Column:
    names = F.array(*[F.lit(f"class_{i}") for i in range(1, width + 1)])
    return F.map_from_arrays(names, proba)


def top_magnitude_names(values: list[Column], names: list[str], k: int = 3) -> Column:
    """Names of the k entries with the largest absolute value; ties by position, nulls last."""
    items = F.array(*[F.struct((-F.coalesce(F.abs(v), F.lit(-1.0))).alias("key"), F.lit(i).alias("pos"),
                               F.lit(n).alias("name")) for i, (v, n) in enumerate(zip(values, names))])
    return F.transform(F.slice(F.array_sort(items), 1, k), lambda s: s["name"])


def actions_by_segment(actions: DataFrame) -> DataFrame:
    """(segment, allowed_actions) with actions ordered by step."""
    return actions.groupBy("segment").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("step", "action"))), lambda s: s["action"]).alias("allowed_actions"))
