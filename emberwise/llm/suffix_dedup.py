"""Repeated passages from a sparse suffix array.

Only suffixes that start at minimiser positions are kept. They are sorted over the cluster by their first words, and
sorted neighbours that begin alike are matches, which are then extended to the left and right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from . import textcode as tc
from .common import load, written
from .repeats import NONE, repeated_words, seed_table

LENGTH, PREFIX = 50, 20


def matching_neighbours(suffixes: DataFrame) -> DataFrame:
    """The suffixes (rows of seed_table) that begin like a neighbour in sorted order.

    The order is by prefix, surroundings and document, so a prefix that very many documents share is spread over
    partitions. The first and last suffix of a partition may have their match in another one and are kept; extending them
    finds out.
    """
    columns = ["seed", "around", "doc_id"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, matched = None, True  # the last suffix so far waits for its right neighbour
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            seed = rows["seed"].to_numpy()
            same = seed[1:] == seed[:-1]
            keep = np.r_[matched, same] | np.r_[same, False]
            held, matched = rows.slice(len(seed) - 1), bool(keep[-1])
            yield rows.slice(0, len(seed) - 1).filter(pa.array(keep[:-1]))
        if held is not None:
            yield held

    ordered = suffixes.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return ordered.mapInArrow(compare, "seed long, around long, doc_id long")


def repeated_passages(docs: DataFrame, length: int = LENGTH, prefix: int = PREFIX) -> DataFrame:
    """Passages of at least `length` words that an earlier document holds too, longest possible, one row each.

    Returns doc_id, start_word, n_words and first_doc_id, the smallest document that shares a part of `length` words.
    Words end at white space and compare exactly. Documents without an id or with shorter texts have no rows.
    """

    def report(batch: pa.RecordBatch, words: tc.Words, first: np.ndarray) -> pa.RecordBatch:
        doc, again = words.doc, first != NONE
        new = np.r_[True, np.diff(doc) != 0] if len(doc) else np.zeros(0, bool)
        begin = np.flatnonzero(again & (new | ~np.r_[False, again[:-1]])) if len(doc) else np.zeros(0, np.int64)
        end = np.flatnonzero(again & (np.r_[new[1:], True] | ~np.r_[again[1:], False])) + 1 if len(doc) else begin
        least = np.minimum.reduceat(first, begin) if len(begin) else begin
        return pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()).take(pa.array(doc[begin])), pa.array(begin - words.first[doc[begin]]), pa.array(end - begin), pa.array(least.astype(np.int64))], ["doc_id", "start_word", "n_words", "first_doc_id"])

    suffixes = written(matching_neighbours(seed_table(docs, length, prefix)), "suffixes")
    return repeated_words(docs, suffixes, length, prefix, report, "doc_id long, start_word long, n_words long, first_doc_id long")


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more in any document that repeat an earlier document."""
    return repeated_passages(load(spark, tables_dir, "documents"))
