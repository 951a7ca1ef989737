"""A quality score for every text: random Fourier features of document statistics, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import textcode as tc
from .common import fold, load, written

STATISTICS = ["log_words", "word_length", "distinct_share", "neighbour_share", "upper_share", "digit_share", "symbol_share", "mark_share", "wide_share", "line_words", "repeat_pairs"]
FOLDS = 4
SCORE_STEPS = 2000


def _statistics(texts: pa.Array) -> np.ndarray:
    """STATISTICS of each text, all finite; a text without words has zeros."""
    words, n = tc.split_words(texts, tc.space_separated(), False), len(texts)
    data, offsets = tc.text_bytes(texts)
    total, size = words.counts, np.maximum(np.diff(offsets), 1)
    least, doc = np.maximum(total, 1), words.doc
    per_doc = lambda kind: np.diff(np.r_[0, np.cumsum(kind)][offsets])
    kinds = np.zeros((5, 256), bool)
    kinds[0, 65:91] = kinds[1, 48:58] = kinds[4, 192:] = True
    kinds[2, list(b"#*$%&|<>{}[]\\/=+~^@_")] = kinds[3, list(b"!?.,;:")] = True
    upper, digit, symbol, mark, wide = (per_doc(k[data]) / size for k in kinds)

    def distinct(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
        both = np.unique(np.stack([of.astype(np.uint64), keys], 1).view([("d", np.uint64), ("k", np.uint64)]).ravel()) if len(keys) < 64 else None
        if both is not None:
            return np.bincount(both["d"].astype(np.int64), minlength=n)
        mixed = tc.mix(keys + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(mixed)
        first = order[np.r_[True, np.diff(mixed[order]) != 0]]
        return np.bincount(of[first], minlength=n)

    at, pairs = words.windows(2)
    same = np.bincount(doc[at], words.hash[at] == words.hash[at + 1] if len(at) else None, n) if len(at) else np.zeros(n)
    lines = per_doc(data == 10) + 1
    return np.stack([
        np.log1p(total), np.bincount(doc, words.end - words.start, n) / least, distinct(words.hash, doc) / np.sqrt(least), same / least,
        upper, digit, symbol, mark, wide, np.log1p(total / lines), 1 - distinct(pairs, doc[at]) / np.maximum(total - 1, 1) * (total > 1),
    ], 1) * (total > 0)[:, None]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of its whole text, as x array<double>."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tc.chunks(batches):
            x = _statistics(batch["text"])
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), rows], ["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class QualityModel:
    """score = calibration(features(x) . weights), where features approximate a Gaussian kernel over scaled statistics."""

    mean: np.ndarray
    deviation: np.ndarray
    frequency: np.ndarray
    phase: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.deviation, -6, 6)
        return np.c_[np.ones(len(x)), np.cos(x @ self.frequency + self.phase) * np.sqrt(2 / len(self.phase))]

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, self.steps, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to the values in weighted least squares (adjacent violators are pooled)."""
    blocks: list[list[float]] = []
    for v, w in zip(values.tolist(), weights.tolist()):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.concatenate([np.full(n, v) for v, _, n in blocks])


def fit_quality_model(labelled: DataFrame, n_features: int = 256, width: float = 2.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on rows (x array<double>, y double, part int from 0 to 3).

    Every task adds up its rows' normal equations and the sums are added by matrix row. Calibration uses, for each part,
    the scores of weights fitted without it. With rows of one class or none, every score is that class's share.
    """
    spark, dims = labelled.sparkSession, len(STATISTICS)
    sums = labelled.agg(F.count("*").alias("n"), F.avg("y").alias("y"), *[f(F.col("x")[i]).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(dims)]).first()
    rng = np.random.default_rng(seed)
    mean, deviation = (np.array([sums[f"{f}{i}"] or 0.0 for i in range(dims)]) for f in ("avg", "stddev_pop"))
    model = QualityModel(mean, np.where(deviation > 1e-9, deviation, 1.0), rng.normal(0, 1 / width, (dims, n_features)) / np.sqrt(dims) * 2, rng.uniform(0, 2 * np.pi, n_features))
    if not sums.n or sums.y in (0.0, 1.0):
        model.weights, model.steps, model.levels = np.zeros(n_features + 1), np.zeros(1), np.array([0.5 if sums.y is None else sums.y])
        return model

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, n_features + 1, n_features + 2))
        for batch in batches:
            z, y, part = model.features(_matrix(batch["x"])), batch["y"].to_numpy(), batch["part"].to_numpy()
            for p in range(FOLDS):
                own = z[part == p]
                total[p] += np.c_[own.T @ own, own.T @ y[part == p]]
        for p in range(FOLDS):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_features + 1) + p * (n_features + 1)), pa.array(list(total[p]), pa.list_(pa.float64()))], ["at", "sums"])

    added = labelled.mapInArrow(equations, "at long, sums array<double>").select("at", F.posexplode("sums").alias("col", "v")).groupBy("at", "col").agg(F.sum("v").alias("v"))
    total = np.zeros((FOLDS * (n_features + 1), n_features + 2))
    found = added.toArrow()
    total[found["at"].to_numpy(), found["col"].to_numpy()] = found["v"].to_numpy()
    total = total.reshape(FOLDS, n_features + 1, n_features + 2)

    def solve(s: np.ndarray) -> np.ndarray:
        return np.linalg.solve(s[:, :-1] + ridge * max(s[0, 0], 1) * np.eye(n_features + 1) / n_features, s[:, -1])

    model.weights = solve(total.sum(0))
    without = np.stack([solve(total.sum(0) - total[p]) for p in range(FOLDS)], 1)

    def outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (model.features(_matrix(batch["x"])) @ without)[np.arange(batch.num_rows), batch["part"].to_numpy()]
            step = np.clip(np.round((raw + 0.5) / 2 * SCORE_STEPS), 0, SCORE_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch["y"]], ["step", "y"])

    steps = labelled.mapInArrow(outside, "step long, y double").groupBy("step").agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("step").toArrow()
    model.steps = steps["step"].to_numpy() / SCORE_STEPS * 2 - 0.5
    model.levels = isotonic(steps["y"].to_numpy(), steps["n"].to_numpy())
    return model


def score_quality(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """doc_id and score, the calibrated probability that a text is good, for every document.

    `labels` has doc_id and quality (0 or 1); rows without either are left out and the highest of several labels counts.
    `training` selects the documents to learn from. Null and empty texts get the score of a text whose statistics are 0.
    """
    spark = docs.sparkSession
    measured = written(document_statistics(docs), "text-statistics")
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("double").alias("y"))
    known = measured.where(training).join(labels, "doc_id").select("x", "y", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("part"))
    model = spark.sparkContext.broadcast(fit_quality_model(written(known, "labelled-statistics")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.value.score(_matrix(batch["x"])))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learnt from labelled documents outside fold 2 of 4; good from a score of 0.7."""
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = score_quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
