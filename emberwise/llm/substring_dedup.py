"""Substring deduplication by seed and extend: winnowed anchors join the documents that may share a passage."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import textcode as tc
from .common import load, written
from .repeats import NONE, repeated_words, seed_table

LENGTH, ANCHOR = 50, 20


def joined_anchors(anchors: DataFrame) -> DataFrame:
    """The anchors that documents share with other documents."""
    shared = anchors.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("seed")
    return anchors.join(written(shared, "shared-anchors"), "seed")


def deduplicated_texts(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, digest: bool = False) -> DataFrame:
    """Every text without the words that a window of `length` words repeats from a document with a smaller id.

    Returns doc_id, n_words, n_removed and text: the words left, joined by single spaces, or with `digest` their SHA-256.
    Windows are judged on the input. Words end at white space; a null text has none. Documents without an id keep all
    their words and take none from others; texts shorter than a window stay as they are.
    """

    def report(batch: pa.RecordBatch, words: tc.Words, first: np.ndarray) -> pa.RecordBatch:
        keep, doc, n = first == NONE, words.doc, batch.num_rows
        kept = np.flatnonzero(keep)
        marks = np.zeros(len(words.data) + 1, np.int8)
        marks[words.start[kept]] += 1
        np.add.at(marks, words.end[kept], -1)
        chosen = np.cumsum(marks[:-1], dtype=np.int8) > 0
        follows = kept[:-1][doc[kept[:-1]] == doc[kept[1:]]]  # a separator stays after each of these
        chosen[words.end[follows]] = True
        data = words.data.copy()
        data[words.end[follows]] = 32
        _, offsets = tc.text_bytes(batch["text"])
        ends, text = np.r_[0, np.cumsum(chosen)][offsets].tolist(), data[chosen].tobytes()
        parts = [text[a:b] for a, b in zip(ends, ends[1:])]
        out = pa.array([hashlib.sha256(p).hexdigest() for p in parts]) if digest else pa.array(parts, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(words.counts), pa.array(np.bincount(doc, ~keep, n).astype(np.int64)), out], ["doc_id", "n_words", "n_removed", "text"])

    anchors = written(joined_anchors(seed_table(docs, length, anchor)), "anchors")
    return repeated_words(docs, anchors, length, anchor, report, "doc_id long, n_words long, n_removed long, text string")


def corpus_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier ones in windows of 50 words, and the digest of the rest."""
    return deduplicated_texts(load(spark, tables_dir, "documents"), digest=True).withColumnRenamed("text", "kept_sha256")
