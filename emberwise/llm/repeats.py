"""Passages that documents repeat word for word, found without comparing documents in pairs.

Every window of `length` words is owned by one seed inside it: the k-word group with the smallest hash. Equal windows own
equal seeds at equal places. The neighbouring windows of one seed form a run, and a run's surroundings are all the words
of its windows. So where seeds meet in different documents, either the surroundings are equal as well and the later
document repeats the whole run, or the match is extended to both sides window by window, from one document for each
distinct surroundings. The work grows with the text, however many documents share a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from . import textcode as tc
from .common import written

_PLACE = np.uint64((1 << 28) - 1)
NONE = np.iinfo(np.int64).max  # no such document


@dataclass
class Runs:
    """Runs of windows with one seed: first window's word, number of windows, seed hash and surroundings hash."""

    start: np.ndarray
    size: np.ndarray
    seed: np.ndarray
    around: np.ndarray


def sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbours, by minima over doubled widths."""
    have, least = 1, keys
    while have * 2 <= width:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    rest = width - have
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def find_runs(words: tc.Words, length: int, k: int) -> Runs:
    n = len(words.hash)
    at, seeds = words.windows(k)
    full = np.full(n, ~np.uint64(0))
    full[at] = seeds
    inside = np.flatnonzero(np.arange(n) + length <= np.repeat(words.first[1:], words.counts))
    if not len(inside):
        none = np.zeros(0, np.uint64)
        return Runs(inside, inside, none, none)
    # The place in the low bits settles ties for the leftmost seed.
    place = (sliding_least(full & ~_PLACE | np.arange(n, dtype=np.uint64), length - k + 1)[inside] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (np.diff(place) != 0) | (np.diff(inside) != 1)])
    start, size = inside[first], np.diff(np.r_[first, len(inside)])
    total = np.zeros(n + 1, np.uint64)
    up, down = tc.powers(tc._STEP, n + 1)
    np.cumsum(words.hash * up[:n], out=total[1:])
    end = start + size + length - 1
    return Runs(start, size, full[place[first]], tc.mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64)))


def seed_table(docs: DataFrame, length: int, k: int) -> DataFrame:
    """Distinct seed long, around long, doc_id long of every document's runs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tc.chunks(batches):
            words = tc.split_words(batch["text"], tc.space_separated(), False)
            runs = find_runs(words, length, k)
            doc = np.searchsorted(words.first, runs.start, side="right") - 1
            once = np.unique(_tag(doc, runs.around), return_index=True)[1]
            ids = batch["doc_id"].cast(pa.int64()).take(pa.array(doc[once]))
            yield pa.RecordBatch.from_arrays([pa.array(runs.seed[once].view(np.int64)), pa.array(runs.around[once].view(np.int64)), ids], ["seed", "around", "doc_id"])

    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(find, "seed long, around long, doc_id long")


def _with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Documents with what was found about their runs and windows: marks array<struct<h,first>>, null for most."""
    marks = marks.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("h", "first")).alias("marks"))
    texts = docs.select("doc_id", "text")
    return texts.join(marks, texts["doc_id"] == marks["of"], "left").select("doc_id", "text", "marks")


def _lookup(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The marks of a batch: document, hash, first document."""
    marks = batch["marks"]
    size = np.nan_to_num(marks.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = marks.flatten()
    return np.repeat(np.arange(len(size)), size), flat.field("h").to_numpy().view(np.uint64), flat.field("first").to_numpy()


def _tag(doc: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return tc.mix(keys + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _find(doc: np.ndarray, keys: np.ndarray, marks: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The first document marked for each (document, key), or NONE."""
    known = _tag(marks[0], marks[1])
    order = np.argsort(known)
    known, wanted = known[order], _tag(doc, keys)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, marks[2][order][at], NONE)


def _run_windows(runs: Runs, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window of the chosen runs, and its run."""
    size = runs.size[chosen]
    run = np.repeat(chosen, size)
    return runs.start[run] + np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size), run


def extend_windows(docs: DataFrame, unsure: DataFrame, length: int, k: int) -> DataFrame:
    """Windows that an earlier document holds too, for the runs in `unsure` (doc_id, h: surroundings): doc_id, h, first."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tc.chunks(batches):
            batch = batch.filter(batch["marks"].is_valid())
            if not batch.num_rows:
                continue
            words = tc.split_words(batch["text"], tc.space_separated(), False)
            runs = find_runs(words, length, k)
            doc = np.searchsorted(words.first, runs.start, side="right") - 1
            at, run = _run_windows(runs, np.flatnonzero(_find(doc, runs.around, _lookup(batch)) != NONE))
            hashes = np.zeros(len(words.hash), np.uint64)
            place, h = words.windows(length)
            hashes[place] = h
            once = np.unique(_tag(doc[run], hashes[at]), return_index=True)[1]
            at, run = at[once], run[once]
            ids = batch["doc_id"].take(pa.array(doc[run]))
            yield pa.RecordBatch.from_arrays([pa.array(runs.seed[run].view(np.int64)), pa.array(hashes[at].view(np.int64)), ids], ["seed", "h", "doc_id"])

    found = _with_marks(docs, unsure.select("doc_id", "h", F.lit(0).cast("long").alias("first"))).mapInArrow(windows, "seed long, h long, doc_id long")
    shared = found.groupBy("seed", "h").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("seed", "h", "first")
    return found.join(shared, ["seed", "h"]).where("doc_id > first").select("doc_id", "h", "first")


def surroundings(seeds: DataFrame) -> DataFrame:
    """Per seed and surroundings that matter: the first document with them, and whether the seed has others as well."""
    around = seeds.groupBy("seed", "around").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    several = around.groupBy("seed").agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("last").alias("b")).where("n > 1 and a < b").select("seed", F.lit(True).alias("mixed"))
    found = written(around, "seed-runs").join(written(several, "mixed-seeds"), "seed", "left").where("mixed or first < last")
    return written(found.select("seed", "around", "first", F.coalesce("mixed", F.lit(False)).alias("mixed")), "shared-runs")


def repeated_words(docs: DataFrame, seeds: DataFrame, length: int, k: int, report: Callable[[pa.RecordBatch, tc.Words, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Extend the seeds that met (rows of seed_table) and report on every document.

    `report` gets a batch, its words and, per word, the smallest document that repeats a window over it, or NONE.
    """
    seen = written(seeds.join(surroundings(seeds), ["seed", "around"]).select("doc_id", F.col("around").alias("h"), "first", "mixed"), "repeat-runs")
    copied = seen.where("doc_id > first").select("doc_id", "h", "first")
    extended = extend_windows(docs, seen.where("mixed and doc_id = first").select("doc_id", "h"), length, k)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tc.chunks(batches):
            words = tc.split_words(batch["text"], tc.space_separated(), False)
            first = np.full(len(words.hash), NONE)
            marks = _lookup(batch)
            if len(marks[0]):
                runs = find_runs(words, length, k)
                doc = np.searchsorted(words.first, runs.start, side="right") - 1
                whole = _find(doc, runs.around, marks)
                at, run = _run_windows(runs, np.flatnonzero(np.isin(doc, marks[0])))
                hashes = np.zeros(len(words.hash), np.uint64)
                place, h = words.windows(length)
                hashes[place] = h
                other = np.where(whole[run] != NONE, whole[run], _find(doc[run], hashes[at], marks))
                # A word takes the least document of the `length` windows over it.
                starts = np.full(len(first) + length - 1, NONE)
                starts[at + length - 1] = other
                first = sliding_least(starts, length)
            yield report(batch, words, first)

    return _with_marks(docs, copied.unionByName(extended)).mapInArrow(mark, schema)
