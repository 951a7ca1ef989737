"""Removing benchmark items from training text with a generalised suffix automaton.

The automaton accepts every word sequence inside the normalised test items. Training words stream through it while it
tracks the longest match that ends at each word; wherever that match reaches the window length, the window is hit. Runs
of words that cannot hold a window (their short word groups occur in no item) are skipped before the automaton.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import textcode as tc
from .common import load, written

BLOCK_WORDS = 200_000
_SEED_WORDS = 3
_ROW, _SPANS = "_row_number", "_item_spans"


class ItemAutomaton:
    """Suffix automaton over the items' word hashes.

    A window is `window` consecutive words of an item, or a shorter item as a whole. `found(words)` streams one run of
    words and yields (end, length, items) for each window that ends at a word.
    """

    def __init__(self, items: list[tuple[object, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.full: list[set] = [set()]
        self.short: list[dict[int, set]] = [{}]
        shorts: dict[tuple[int, ...], set] = {}
        for name, words in items:
            if 0 < len(words) < window:
                shorts.setdefault(tuple(words), set()).add(name)
            last = 0
            for w in words:
                last = self._extend(last, w)
        for name, words in items:
            state, size = 0, 0
            for w in words:
                state, size = self._step(state, size, w)
                if size >= window:
                    self.full[self._holding(state, window)].add(name)
        for words, names in shorts.items():
            state = 0
            for w in words:
                state = self.next[state][w]
            self.short[state].setdefault(len(words), set()).update(names)
        order = sorted(range(len(self.link)), key=self.length.__getitem__)
        for v in order[1:]:  # a state also ends with what its shorter suffixes end with
            above = self.short[self.link[v]]
            if above:
                self.short[v] = {n: above.get(n, set()) | self.short[v].get(n, set()) for n in {*above, *self.short[v]}}

    def _new(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.full.append(set())
        self.short.append({})
        return len(self.link) - 1

    def _split(self, p: int, w: int) -> int:
        """The state reached from p by w, made to hold sequences of just one word more than p's."""
        q = self.next[p][w]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._new(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        state, p = self._new(self.length[last] + 1, 0, {}), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = state
            p = self.link[p]
        if p >= 0:
            self.link[state] = self._split(p, w)
        return state

    def _step(self, state: int, size: int, w: int) -> tuple[int, int]:
        while state and w not in self.next[state]:
            state = self.link[state]
            size = self.length[state]
        return (self.next[state][w], size + 1) if w in self.next[state] else (0, 0)

    def _holding(self, state: int, size: int) -> int:
        """The state whose sequences include the last `size` words of this state's."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def found(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        state, size = 0, 0
        for i, w in enumerate(words):
            state, size = self._step(state, size, w)
            if size >= self.window:
                yield i + 1, self.window, self.full[self._holding(state, self.window)]
            if self.short[state]:
                for n, names in self.short[state].items():
                    if n <= size:
                        yield i + 1, n, names


class BenchmarkMatcher:
    """An automaton with a vectorised test for where its windows can lie."""

    def __init__(self, items: list[tuple[object, list[int]]], window: int):
        items = [(name, words) for name, words in items if words]
        self.automaton = ItemAutomaton(items, window)
        self.least = min((min(len(words), window) for _, words in items), default=0)
        self.seed = min(_SEED_WORDS, self.least)
        grams = []
        for _, words in items:
            h = np.array(words, np.uint64)
            grams.append(tc.Words(None, None, None, h, np.array([0, len(h)])).windows(max(1, self.seed))[1])
        self.grams = np.unique(np.concatenate(grams)) if grams else np.zeros(0, np.uint64)

    def hits(self, words: tc.Words) -> tuple[np.ndarray, dict[int, set]]:
        """Which words lie in a window, and the items found per document."""
        marks, named = np.zeros(len(words.hash) + 1, np.int64), {}
        if not len(self.grams):
            return marks[:-1] > 0, named
        at, h = words.windows(self.seed)
        place = np.minimum(np.searchsorted(self.grams, h), len(self.grams) - 1)
        at = at[self.grams[place] == h]
        if not len(at):
            return marks[:-1] > 0, named
        doc = np.searchsorted(words.first, at, side="right") - 1
        cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(doc) != 0)) + 1
        begins, ends = at[np.r_[0, cut]], at[np.r_[cut - 1, len(at) - 1]] + self.seed
        docs = doc[np.r_[0, cut]]
        enough = ends - begins >= self.least
        for a, b, d in zip(begins[enough].tolist(), ends[enough].tolist(), docs[enough].tolist()):
            for end, n, names in self.automaton.found(words.hash[a:b].tolist()):
                marks[a + end - n] += 1
                marks[a + end] -= 1
                named.setdefault(d, set()).update(names)
        return np.cumsum(marks[:-1]) > 0, named


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[object, list[int]]]]:
    """Normalised items as word hashes, in blocks of about `block_words` words, read one partition at a time."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        words = tc.split_words(pa.array([row.text], pa.large_string()), tc.alphanumeric(), True).hash.tolist()
        if words:
            block.append((row.item_id, words))
            held += len(words)
        if held >= block_words:
            yield block
            block, held = [], 0
    if block:
        yield block


def _matches(docs: DataFrame, block: list[tuple[object, list[int]]], window: int, key: str) -> DataFrame:
    """Per row of `docs` (`key`, a long, and text) its number of words, the spans inside windows of the block and the items found."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = BenchmarkMatcher(shared.value, window)
        for batch in tc.chunks(batches):
            words = tc.split_words(batch["text"], tc.alphanumeric(), True)
            hit, named = matcher.hits(words)
            spans = [[] for _ in range(batch.num_rows)]
            for d in named:
                own = hit[words.first[d]:words.first[d + 1]].astype(np.int8)
                edges = np.flatnonzero(np.diff(np.r_[0, own, 0]))
                spans[d] = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            items = [sorted({"" if x is None else str(x) for x in named.get(d, ())}) for d in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch[key].cast(pa.int64()), pa.array(words.counts, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(items, pa.list_(pa.string()))], [key, "n_words", "spans", "items"])

    return docs.select(key, "text").mapInArrow(scan, f"{key} long, n_words long, spans array<struct<start:long,end:long>>, items array<string>")


def _merged(rows: DataFrame, blocks: Iterable[list[tuple[object, list[int]]]], window: int) -> DataFrame:
    """What all blocks find in the numbered rows, one block after the other: a row for each with findings."""
    parts = [written(_matches(rows, block, window, _ROW).where(F.size("items") > 0), "block-matches") for block in blocks]
    # At most one row per block and document meets here.
    return reduce(DataFrame.unionByName, parts).groupBy(_ROW).agg(F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document the words and items that it shares with the benchmark.

    Returns doc_id, n_words, spans (word ranges [start, end) inside item windows) and items (ids of the items found, as
    text, sorted). Items without an id count under the name ''. Null and empty texts have no words; an empty benchmark
    finds nothing. The benchmark is matched in blocks of bounded size, each one a broadcast automaton, so its total size
    has no limit; with several blocks their findings are merged per document. Repeated document ids are merged too.
    """
    parts = [_matches(docs, block, window, "doc_id") for block in [*item_blocks(benchmark, block_words)] or [[]]]
    if len(parts) == 1:
        return parts[0]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    # At most one row per block and document meets here.
    return both.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def _covered(spans) -> F.Column:
    """Words in the union of spans, which may overlap."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    add = lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(s["start"], a["to"]))).alias("n"), F.greatest(a["to"], s["end"]).alias("to"))
    return F.aggregate(F.array_sort(spans), zero, add, lambda a: a["n"])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their count of words and items shared with the benchmark in windows of ten words."""
    found = find_contamination(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_hit_share: float = 0.5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents without what they share with the benchmark.

    A document more than `max_hit_share` of whose words lie in item windows is dropped; from the others the hit words go,
    with the separators between them. Untouched texts stay byte for byte. All other columns are kept. A benchmark of several
    blocks is first matched as a whole against the texts as they are, so results do not depend on the blocks.
    """
    spark = docs.sparkSession
    columns = docs.columns

    def clean(batch: pa.RecordBatch, words: tc.Words, hit: np.ndarray, found: Iterable[int]) -> pa.RecordBatch:
        keep, text = np.ones(batch.num_rows, bool), batch["text"].to_pylist()
        data, offsets = tc.text_bytes(batch["text"])
        for d in found:
            a, b = words.first[d], words.first[d + 1]
            own = hit[a:b]
            if own.mean() > max_hit_share:
                keep[d] = False
                continue
            edges = np.flatnonzero(np.diff(np.r_[0, own.astype(np.int8), 0])).reshape(-1, 2)
            left, parts = int(offsets[d]), []
            for x, y in edges.tolist():
                parts.append(data[left:words.start[a + x]].tobytes())
                left = int(words.start[a + y]) if a + y < b else int(words.end[a + y - 1])
            text[d] = b"".join([*parts, data[left:offsets[d + 1]].tobytes()]).decode()
        arrays = [pa.array(text, batch.schema.field(c).type) if c == "text" else batch[c] for c in columns]
        return pa.RecordBatch.from_arrays(arrays, names=columns).filter(pa.array(keep))

    def match_and_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = BenchmarkMatcher(shared.value, window)
        for batch in tc.chunks(batches):
            words = tc.split_words(batch["text"], tc.alphanumeric(), True)
            hit, named = matcher.hits(words)
            yield clean(batch, words, hit, named) if named else batch

    def clean_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tc.chunks(batches):
            words = tc.split_words(batch["text"], tc.alphanumeric(), True)
            hit, found = np.zeros(len(words.hash), bool), []
            for d, spans in enumerate(batch[_SPANS].to_pylist()):
                for s in spans or ():
                    hit[words.first[d] + s["start"]:words.first[d] + s["end"]] = True
                if spans:
                    found.append(d)
            yield clean(batch, words, hit, found)

    blocks = item_blocks(benchmark, block_words)
    first, second = next(blocks, None), next(blocks, None)
    if first is None:
        return docs
    if second is None:
        shared = spark.sparkContext.broadcast(first)
        return docs.mapInArrow(match_and_clean, docs.schema)
    rows = written(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-documents")
    spans = _merged(rows, chain([first, second], blocks), window).select(_ROW, F.col("spans").alias(_SPANS))
    return rows.join(spans, _ROW, "left").select(*columns, _SPANS).mapInArrow(clean_found, docs.schema)
