"""Toxicity by compression distance: which of two zstandard dictionaries shortens the windows of a text more?

Dictionaries are trained on ordinary and on toxic text. Most of what they hold is the same everyday language, so the toxic
ones are cut down to the pieces that shorten windows of toxic texts clearly more often than ordinary ones; they are put in
front of the ordinary dictionary. A window then compresses differently only if it shares words with those pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import textcode as tc
from .common import fold, load, written
from .quality_model import isotonic

WINDOW, STRIDE = 64, 32
DICTIONARY_BYTES = 8192
PIECE, PIECE_STRIDE, LEVEL = 12, 6, 3
SEGMENTS = (12, 8)      # lengths of the segments that toxic dictionaries are made of
SHORTEST = 5            # bytes that a trimmed piece keeps at least
CLEAR_GAIN = 3          # bytes a piece must save for a window to count for it
CLEAR_DIFFERENCE = 3.0  # standard deviations between a piece's windows in toxic and in ordinary texts
FALSE_ALARM = 5
GAINS = 13              # a window's saving is counted as 0 to 12 bytes
SLAB = 1 << 15          # windows compressed at once


def _windows(texts: pa.Array, stride: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes with A to Z lower-cased, and start, length and text of each window; every text has one at least."""
    data, offsets = tc.text_bytes(texts)
    size = np.diff(offsets)
    count = np.maximum(1, -(-(size - WINDOW // 2) // stride))
    doc = np.repeat(np.arange(len(size)), count)
    start = offsets[:-1][doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * stride
    return data.tobytes().lower(), start, np.minimum(WINDOW, offsets[1:][doc] - start), doc


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)


def _lengths(compressor: zstandard.ZstdCompressor, data: bytes, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Compressed length of each window; an empty one has 0."""
    out = np.zeros(len(start), np.int64)
    full = np.flatnonzero(length)
    for at in range(0, len(full), SLAB):
        part = full[at:at + SLAB]
        first = start[part[0]]
        slab = data[first:start[part[-1]] + length[part[-1]]]
        places = np.stack([start[part] - first, length[part]], 1).astype("<u8").tobytes()
        packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(slab, places), threads=0)
        out[part] = [len(p) for p in packed]
    return out


def _train(windows: list[bytes], segment: int) -> bytes:
    """A dictionary of what recurs most in the windows; the windows themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, windows, k=segment, d=6, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(windows)[-DICTIONARY_BYTES:]


@dataclass
class ToxicityModel:
    """Both dictionaries, the evidence in each saving, and the calibration from a text's evidence to its score."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    levels: np.ndarray | None = None

    def gains(self, texts: pa.Array, compressors: tuple) -> np.ndarray:
        """Per text, how many of its windows the toxic dictionary shortens by 0, 1, ... GAINS - 1 bytes more."""
        data, start, length, doc = _windows(texts, STRIDE)
        saved = np.subtract(*(_lengths(c, data, start, length) for c in compressors)) if compressors else np.zeros(len(doc), np.int64)
        return np.bincount(doc * GAINS + np.clip(saved, 0, GAINS - 1), minlength=len(texts) * GAINS).reshape(-1, GAINS)

    def compressors(self) -> tuple:
        return (_compressor(self.ordinary), _compressor(self.toxic)) if self.toxic else ()

    def evidence(self, gains: np.ndarray) -> np.ndarray:
        return gains @ self.weights / np.sqrt(gains.sum(1))

    def score(self, gains: np.ndarray) -> np.ndarray:
        return np.interp(self.evidence(gains), self.steps, self.levels)


def _sampled_windows(labelled: DataFrame, toxic: int, most: int) -> list[bytes]:
    """At most `most` windows of the texts with that label, spread evenly over all of them by a hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tc.chunks(batches):
            data, start, length, doc = _windows(batch["text"], WINDOW)
            first = np.searchsorted(doc, doc)
            at = batch["at"].to_numpy().view(np.uint64)[doc] + (start - start[first]).astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(tc.mix(at).view(np.int64)), pa.array([data[a:a + n] for a, n in zip(start.tolist(), length.tolist())], pa.binary())], ["at", "piece"])

    cut_up = labelled.where(F.col("y") == toxic).select("text", F.xxhash64("doc_id").alias("at")).mapInArrow(cut, "at long, piece binary")
    return [p for p in cut_up.orderBy("at", "piece").limit(most).select("piece").toArrow()["piece"].to_pylist() if p]


def _telling_pieces(spark: SparkSession, ordinary: bytes, toxic: list[bytes], samples: tuple[list[bytes], list[bytes]]) -> bytes:
    """The pieces of the toxic dictionaries that shorten toxic windows clearly more often than ordinary ones, best last.

    Each piece is trimmed to the part that tells most: a window of an ordinary text counts against it FALSE_ALARM times.
    """
    joined = [(b"".join(s), np.cumsum([0] + [len(w) for w in s])) for s in samples]
    windows = spark.sparkContext.broadcast([(data, ends[:-1], np.diff(ends)) for data, ends in joined])
    scale = min(map(len, samples)) / np.array([len(s) for s in samples])

    def shortened(pieces: set[bytes], gain: int) -> list[tuple[bytes, float, float]]:
        """Each piece with the number of ordinary and of toxic windows that it shortens by `gain` bytes or more."""

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            plain = _compressor(bytes(PIECE) + ordinary)
            before = [_lengths(plain, *w) for w in windows.value]
            for batch in batches:
                found = []
                for piece in batch["piece"].to_pylist():
                    extended = _compressor(piece.ljust(PIECE, b"\0") + ordinary)
                    found.append([int((b - _lengths(extended, *w) >= gain).sum()) for b, w in zip(before, windows.value)])
                yield pa.RecordBatch.from_arrays([batch["piece"], pa.array(found, pa.list_(pa.int64()))], ["piece", "hits"])

        rows = spark.createDataFrame([(bytearray(p),) for p in sorted(pieces)], "piece binary").repartition(spark.sparkContext.defaultParallelism)
        return [(bytes(r.piece), *(np.array(r.hits) * scale)) for r in rows.mapInArrow(judge, "piece binary, hits array<long>").collect()]

    pieces = {t[a:a + PIECE] for t in toxic for a in range(0, len(t) - PIECE + 1, PIECE_STRIDE)}
    clear = [p for p, o, t in shortened(pieces, CLEAR_GAIN) if (t - o) / np.sqrt(t + o + 1) >= CLEAR_DIFFERENCE]
    if not clear:
        return b""
    parts = {p: [p[a:b] for a in range(PIECE - SHORTEST + 1) for b in range(a + SHORTEST, PIECE + 1)] for p in clear}
    worth = {p: (t - FALSE_ALARM * o, -len(p), p) for p, o, t in shortened({q for qs in parts.values() for q in qs}, CLEAR_GAIN - 1)}
    kept: list[bytes] = []
    for value, _, piece in sorted({max(worth[q] for q in qs) for qs in parts.values()}, reverse=True):
        if value > 0 and not any(piece in k for k in kept):
            kept.append(piece)
    return b"".join(p.ljust(PIECE, b"\0") for p in reversed(kept))


def fit_toxicity_model(labelled: DataFrame, most_windows: int = 60_000, judged_windows: int = 6_000) -> ToxicityModel:
    """Fit on rows (doc_id, text, y 0 or 1): a quarter of them, by hash, calibrate what the others' windows taught.

    At most `most_windows` windows of each class train a dictionary, and `judged_windows` of them judge its pieces. With
    rows of one class or none, every score is that class's share, or one half.
    """
    spark = labelled.sparkSession
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    samples = [_sampled_windows(labelled.where(part != 0), y, most_windows) for y in (0, 1)]
    share = labelled.agg(F.avg("y")).first()[0]
    flat = ToxicityModel(b"", b"", np.zeros(GAINS), np.zeros(1), np.array([0.5 if share is None else share]))
    if not all(samples):
        return flat
    ordinary, toxic = _train(samples[0], SEGMENTS[0]), [_train(samples[1], k) for k in SEGMENTS]
    telling = _telling_pieces(spark, ordinary, toxic, tuple(s[:judged_windows] for s in samples))
    if not telling:
        return flat
    model = ToxicityModel(bytes(len(telling)) + ordinary, telling + ordinary)
    found = document_gains(labelled.where(part == 0), model, "y double").toArrow()
    if not len(found) or found["y"].to_numpy().min() == found["y"].to_numpy().max():
        return flat
    gains, y = np.array(found["gains"].to_pylist()), found["y"].to_numpy()
    seen = [gains[y == c].sum(0) + 1.0 for c in (0, 1)]
    model.weights = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    model.weights = np.maximum.accumulate(model.weights)  # a larger saving is never weaker evidence
    evidence = model.evidence(gains)
    steps, at = np.unique(np.round(evidence, 3), return_inverse=True)
    n = np.bincount(at)
    model.steps, model.levels = steps, isotonic(np.bincount(at, y) / n, n)
    return model


def document_gains(docs: DataFrame, model: ToxicityModel, carried: str) -> DataFrame:
    """One carried column (as `name type`) of each row and the savings of its text's windows, as gains array<long>."""
    name = carried.split()[0]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in tc.chunks(batches):
            yield pa.RecordBatch.from_arrays([batch[name], pa.array(list(model.gains(batch["text"], compressors)), pa.list_(pa.int64()))], [name, "gains"])

    return docs.select(F.col(name).cast(carried.split()[1]).alias(name), "text").mapInArrow(measure, f"{carried}, gains array<long>")


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, most_labelled: int = 40_000) -> DataFrame:
    """doc_id and score, the calibrated probability that a text is toxic, for every row of `docs`.

    `labels` has doc_id and toxic (0 or 1); rows without either are left out and the highest of several labels counts.
    `training` selects the documents to learn from, of which at most `most_labelled`, chosen by hash, are used. Null and
    empty texts score like a text in which no window is toxic; repeated rows are all scored. Other columns are ignored.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("y"))
    chosen = labels.where(training).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = spark.sparkContext.broadcast(fit_toxicity_model(written(known, "labelled-texts")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.value.compressors()
        for batch in tc.chunks(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.value.score(model.value.gains(batch["text"], compressors)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from labelled documents outside fold 0 of 5; toxic from a score of 0.5."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score_toxicity(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
