"""Scoring texts with n-gram counts kept in a log-frequency Bloom filter.

Each word pair and word of the training texts enters one filter once per level of its count (1, 2-3, 4-7, ...). A count
is read back by probing rising levels until one is absent. The filter grows with the corpus, so counts of a large one are as
close as those of a small one. A small filter is broadcast. The parts of a larger one stay in a table, and the distinct keys
of each batch of texts go to the parts that hold them; scores are the same either way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import textcode as tc
from .common import fold, load, written

END = 0x5EED0F7E47E17D01
BLOCK_BITS = 512
CHUNK_BLOCKS = 1 << 13
LEVELS = 40
PRIORS = (1.0, 10.0, 100.0, 1e3, 1e4, 1e6)


def token_stream(words: tc.Words) -> tuple[np.ndarray, np.ndarray]:
    """Words of all documents in a row, each document followed by the end token, and the document of each token."""
    n, docs = len(words.hash), len(words.first) - 1
    at = np.arange(n) + words.doc
    tokens = np.full(n + docs, END, np.uint64)
    tokens[at] = words.hash
    return tokens, np.repeat(np.arange(docs), words.counts + 1)


def pair_keys(tokens: np.ndarray) -> np.ndarray:
    """A key per token for the pair it forms with the one before it; an end token stands before each text."""
    before = np.r_[np.uint64(END), tokens[:-1]]
    return tc.mix(before * np.uint64(0x9FB21C651E98DF25) + tokens)


@dataclass
class CountFilter:
    """Quantised counts in blocks of 512 bits; all levels of a key lie in one block. `bits` begins with block `first`."""

    bits: np.ndarray
    blocks: int
    first: int = 0

    @staticmethod
    def places(keys: np.ndarray, level: int) -> np.ndarray:
        """Three bits of a key's block for a level, as a row each."""
        h = tc.mix(keys + np.uint64(level * 0xA0761D6478BD642F & 0xFFFFFFFFFFFFFFFF))
        return np.stack([(h >> np.uint64(s)) & np.uint64(BLOCK_BITS - 1) for s in (0, 20, 40)]).astype(np.int64)

    @staticmethod
    def block(keys: np.ndarray, blocks: int) -> np.ndarray:
        return ((keys >> np.uint64(16)) % np.uint64(blocks)).astype(np.int64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The highest level that a key has together with all levels below it; 0 for unseen keys."""
        found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level in range(1, LEVELS):
            at = self.places(keys[left], level) + (self.block(keys[left], self.blocks) - self.first) * BLOCK_BITS
            for i in range(len(at)):
                there = (self.bits[at[i] >> 3] >> (at[i] & 7).astype(np.uint8)) & 1 > 0
                left, at = left[there], at[:, there]
            if not len(left):
                break
            found[left] = level
        return found

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return self.middle(self.levels(keys))

    @staticmethod
    def middle(found: np.ndarray) -> np.ndarray:
        """The middle of the counts that each level stands for."""
        return np.where(found > 1, 1.5 * 2.0 ** (found - 1) - 0.5, found)


class WordCounts:
    """Exact counts of sorted word hashes, found through a table over their leading bits."""

    def __init__(self, word: np.ndarray, c: np.ndarray):
        self.word, self.c = np.r_[word, np.uint64(2**64 - 1)], np.r_[c, 0]
        bits = min(22, max(1, len(word).bit_length() + 1))
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(word, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count of each word; 0 for words that are not in the table."""
        at = self.first[keys >> self.shift].astype(np.int64)
        left = np.flatnonzero(self.word[at] < keys)
        while len(left):
            at[left] += 1
            left = left[self.word[at[left]] < keys[left]]
        return np.where(self.word[at] == keys, self.c[at], 0)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (by hash) and the end token occur: word long, c long. Counts are summed per batch first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tc.chunks(batches, size=4 * tc.CHUNK_BYTES):
            tokens, _ = token_stream(tc.split_words(batch["text"], tc.space_separated(), True))
            word, c = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(c)], ["word", "c"])

    return docs.select("text").mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def filter_blocks(tokens: int, bits_per_token: int = 8) -> int:
    """How many blocks the filter of a corpus has."""
    return max(1, tokens * bits_per_token // BLOCK_BITS)


def filter_parts(docs: DataFrame, blocks: int) -> DataFrame:
    """The filter over all words and word pairs of the texts: chunk, bits. Each part is built where its keys are gathered.

    A batch of texts sends each part one list of keys: a row per key would take half as much disk again in the shuffle.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tc.chunks(batches, size=4 * tc.CHUNK_BYTES):
            stream, _ = token_stream(tc.split_words(batch["text"], tc.space_separated(), True))
            key, c = np.unique(np.concatenate([stream, pair_keys(stream)]), return_counts=True)
            chunk = CountFilter.block(key, blocks) // CHUNK_BLOCKS
            order = np.argsort(chunk, kind="stable")
            part, first = np.unique(chunk[order], return_index=True)
            lists = lambda values: pa.ListArray.from_arrays(pa.array(np.r_[first, len(order)].astype(np.int32)), pa.array(values[order]))
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), lists(key.view(np.int64)), lists(c.astype(np.int32))], ["chunk", "keys", "counts"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for batch in batches:
            keys.append(batch["keys"].flatten().to_numpy().view(np.uint64).copy())
            counts.append(batch["counts"].flatten().to_numpy().astype(np.int64))
        if not keys:
            return
        key, c = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(key)
        key, c = key[order], c[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        key, c = key[first], np.add.reduceat(c, first)
        level, block = np.floor(np.log2(c)).astype(np.int64) + 1, CountFilter.block(key, blocks)
        for chunk in np.unique(block // CHUNK_BLOCKS).tolist():
            own = block // CHUNK_BLOCKS == chunk
            bits = np.zeros(CHUNK_BLOCKS * BLOCK_BITS, np.uint8)
            k, q, base = key[own], level[own], (block[own] - chunk * CHUNK_BLOCKS) * BLOCK_BITS
            for i in range(1, int(q.max()) + 1):
                for place in CountFilter.places(k[q >= i], i):
                    bits[base[q >= i] + place] = 1
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["chunk", "bits"])

    chunks = -(-blocks // CHUNK_BLOCKS)
    return docs.select("text").mapInArrow(gather, "chunk int, keys array<long>, counts array<int>").repartition(chunks, "chunk").mapInArrow(build, "chunk int, bits binary")


def whole_filter(parts: DataFrame, blocks: int) -> CountFilter:
    """The filter with all its parts in memory."""
    chunks = -(-blocks // CHUNK_BLOCKS)
    size = CHUNK_BLOCKS * BLOCK_BITS // 8
    bits = np.zeros(chunks * size, np.uint8)
    for row in parts.toLocalIterator():
        bits[row.chunk * size:(row.chunk + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return CountFilter(bits, blocks)


def runs(values: pa.Array) -> list[tuple[int, int]]:
    """Begin and end of each run of equal values."""
    v = values.to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(v)) + 1).tolist(), len(v)] if len(v) else []
    return list(zip(cuts, cuts[1:]))


def numbered_batches(docs: DataFrame) -> DataFrame:
    """The texts (doc_id, text, training) with the number of the batch that each is scored in, of bounded size."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(tc.chunks(batches)):
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["text"], batch["training"], pa.array(np.full(batch.num_rows, first + i))], ["doc_id", "text", "training", "batch"])

    return docs.mapInArrow(number, "doc_id long, text string, training boolean, batch long")


def probed_keys(texts: DataFrame, parts: DataFrame, blocks: int, frequent: Broadcast) -> DataFrame:
    """The levels of the keys that each batch of texts needs: batch, keys, levels. Unseen keys are left out.

    Every key travels once per batch to the part of the filter that holds it. Parts come before their keys, so a task holds one
    part at a time.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch["batch"]):
                tokens, _ = token_stream(tc.split_words(batch["text"].slice(a, b - a), tc.space_separated(), True))
                keys = np.unique(np.r_[tokens[frequent.value.counts(tokens) == 0], pair_keys(tokens)])
                chunk = CountFilter.block(keys, blocks) // CHUNK_BLOCKS
                order = np.argsort(chunk, kind="stable")
                chunk, first = np.unique(chunk[order], return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(keys)].astype(np.int32)), pa.array(keys[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(chunk.astype(np.int32)), pa.array(np.full(len(chunk), batch["batch"][a].as_py())), lists], ["chunk", "batch", "keys"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = None, None
        for batch in batches:
            for a, b in runs(batch["chunk"]):
                chunk, bits = batch["chunk"][a].as_py(), batch["bits"][a].as_py()
                if chunk != held:
                    held, part = chunk, None if bits is None else CountFilter(np.frombuffer(bits, np.uint8), blocks, chunk * CHUNK_BLOCKS)
                a += bits is not None
                if part is None or a == b:
                    continue
                asked = batch["keys"].slice(a, b - a)
                keys, n = asked.flatten().to_numpy().view(np.uint64), asked.value_lengths().to_numpy()
                level = part.levels(keys)
                seen = level > 0
                ends = np.r_[0, np.cumsum(seen)][np.r_[0, np.cumsum(n)]].astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[seen])) for x in (keys.view(np.int64), level.astype(np.int8))]
                yield pa.RecordBatch.from_arrays([batch["batch"].slice(a, b - a), *lists], ["batch", "keys", "levels"])

    asked = texts.select("text", "batch").mapInArrow(ask, "chunk int, batch long, keys array<long>")
    both = parts.unionByName(asked, allowMissingColumns=True).repartition(-(-blocks // CHUNK_BLOCKS), "chunk")
    return both.sortWithinPartitions("chunk", F.col("bits").isNull()).mapInArrow(probe, "batch long, keys array<long>, levels array<byte>")


def frequent_words(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """At most `most` of the most frequent words with their exact counts, and the count from which they are all there."""
    level, held = 62, 0
    for row in words.groupBy(F.floor(F.log2("c")).cast("int").alias("level")).count().orderBy(F.desc("level")).collect():
        if held + row["count"] > most:
            break
        level, held = row.level, held + row["count"]
    found = words.where(F.col("c") >= F.lit(1 << level)).toArrow()
    word, c = found["word"].to_numpy().view(np.uint64), found["c"].to_numpy()
    order = np.argsort(word)
    return word[order], c[order], 1 << level


def score_texts(docs: DataFrame, training: Column, most_words: int = 1 << 20, max_broadcast_bytes: int = 1 << 28) -> DataFrame:
    """Log10 probabilities of every text under the texts that `training` selects.

    Words end at white space, A to Z are lower-cased, and each text ends with one end token. Returns doc_id, training
    (boolean), n_tokens, n_known (tokens seen in training), train_tokens, base_score (single words, half a count added)
    and score (word pairs falling back on words). The weight of the fallback is the one of PRIORS under which training
    texts, each token taken out of its own counts, are likeliest. Null texts count as empty; without training texts every
    token is unseen. Counts of at most `most_words` frequent words are broadcast, the others are joined. The filter is broadcast
    up to `max_broadcast_bytes`; keys travel to a larger one.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    words = written(count_words(docs.where("training")), "word-counts")
    total = words.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    n, scale = total.tokens, total.tokens + 0.5 * (total.words + 1)
    word, c, least = frequent_words(words, most_words)
    frequent_counts = spark.sparkContext.broadcast(WordCounts(word, c))
    blocks = filter_blocks(n)
    parts = filter_parts(docs.where("training"), blocks)

    def score(batch: pa.RecordBatch, counts: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
        words = frequent_counts.value
        ends = words.counts(np.array([END], np.uint64))
        tokens, doc = token_stream(tc.split_words(batch["text"], tc.space_separated(), True))
        cut, size = np.searchsorted(doc, np.arange(batch.num_rows + 1)), batch.num_rows
        alone = words.counts(tokens).astype(float)
        frequent = alone > 0
        base = np.where(frequent, np.log10((alone + 0.5) / scale), 0.0)
        alone[~frequent] = counts(tokens[~frequent])
        pair, before = counts(pair_keys(tokens)), np.r_[ends, alone[:-1]]
        pair = np.minimum(pair, np.minimum(alone, before))
        sums = lambda x: np.bincount(doc, x, size)
        kept = [sums(np.log10((pair + m * (alone + 0.5) / scale) / (before + m))) for m in PRIORS]
        own, less = np.maximum(pair - 1, 0), (np.maximum(alone - 1, 0) + 0.5) / scale
        out = [sums(np.log10((own + m * less) / (np.maximum(before - 1, 0) + m))) for m in PRIORS]
        rare = np.flatnonzero(~frequent)
        lists = lambda rows: pa.ListArray.from_arrays(pa.array(np.arange(size + 1, dtype=np.int32) * len(PRIORS)), pa.array(np.stack(rows, 1).ravel()))
        return pa.RecordBatch.from_arrays([
            batch["doc_id"].cast(pa.int64()), batch["training"], pa.array(np.diff(cut)), pa.array(np.bincount(doc, frequent, size).astype(np.int64)), pa.array(sums(base)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, cut).astype(np.int32)), pa.array(tokens[rare].view(np.int64))), lists(kept), lists(out),
        ], ["doc_id", "training", "n_tokens", "n_frequent", "base", "rare", "scores", "left_out"])

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tc.chunks(batches):
            yield score(batch, everything.value.counts)

    def score_answered(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, level = (answers[c].combine_chunks().flatten().to_numpy() for c in ("keys", "levels"))
        order = np.argsort(keys.view(np.uint64))
        keys, level = np.r_[keys.view(np.uint64)[order], np.uint64(2**64 - 1)], np.r_[level[order], 0].astype(np.int64)

        def counts(wanted: np.ndarray) -> np.ndarray:
            at = np.searchsorted(keys, wanted)
            return CountFilter.middle(np.where(keys[at] == wanted, level[at], 0))

        return pa.Table.from_batches([score(batch, counts) for batch in texts.combine_chunks().to_batches()])

    schema = "doc_id long, training boolean, n_tokens long, n_frequent long, base double, rare array<long>, scores array<double>, left_out array<double>"
    if blocks * BLOCK_BITS <= max_broadcast_bytes * 8:
        everything = spark.sparkContext.broadcast(whole_filter(parts, blocks))
        scored = docs.mapInArrow(score_all, schema)
    else:
        texts = written(numbered_batches(docs), "text-batches")
        answers = probed_keys(texts, parts, blocks, frequent_counts)
        scored = texts.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(score_answered, schema)
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    likely = scored.where("training").agg(*[F.sum(F.col("left_out")[i]) for i in range(len(PRIORS))]).first()
    best = max(range(len(PRIORS)), key=lambda i: likely[i] or 0.0) if likely[0] is not None else 0
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("n"))
    rare = rare.join(words.where(F.col("c") < F.lit(least)), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 0.5) / F.lit(scale))).alias("rare_base"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), F.col("scores")[best].alias("score"))


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learnt from those outside fold 1 of 5."""
    docs = load(spark, tables_dir, "documents")
    scored = score_texts(docs, fold(F.col("doc_id"), 5) != 1)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
