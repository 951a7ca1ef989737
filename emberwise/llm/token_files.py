"""Token ids of a corpus as one concatenated array with Elias-Fano coded document boundaries.

A token file is a Parquet table of blocks in document order. A block holds the little-endian ids of some consecutive
documents and, in place of a table of 64-bit offsets, their ends as an Elias-Fano sequence: about 2 + log2(ids per
document) bits a document. Parquet carries the blocks so that any store that Spark writes to can hold them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import shared_dir
from . import textcode as tc
from .common import load

BLOCK_IDS = 1 << 20
END_ID = 0
BLOCK_SCHEMA = "part int, block int, before long, n_ids long, id_bytes int, ids binary, doc_ids array<long>, low_bits int, low binary, high binary"
_SAMPLE = 512


class EliasFano:
    """A non-decreasing sequence in near-minimal space: low bits as they are, high parts in unary."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        bits = np.frombuffer(high, np.uint8)
        ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
        self._ones = np.r_[0, ones][::_SAMPLE]  # ones before every 512th byte

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((top >> low_bits) + n + 1, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes())

    def select(self, i: int) -> int:
        """The i-th value (from 0), by one sampled jump and a scan of at most a few hundred bytes between samples."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        s = int(np.searchsorted(self._ones, i, side="right")) - 1
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[s * _SAMPLE:(s + 1) * _SAMPLE], bitorder="little")
        at = s * _SAMPLE * 8 + int(np.flatnonzero(bits)[i - self._ones[s]])
        low = 0
        for k in range(self.low_bits):
            bit = i * self.low_bits + k
            low |= (self.low[bit >> 3] >> (bit & 7) & 1) << k
        return (at - i) << self.low_bits | low

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:self.n]
        out = (ones - np.arange(self.n)) << self.low_bits
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        return out + (low.astype(np.int64) << np.arange(self.low_bits)).sum(1)


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece between spaces once.

    Such a tokenizer never joins a word to the space after it, so a text may be cut before any single space between two
    words and the ids of the pieces put together again. New pieces go through the tokenizer as one long text; the number
    of bytes that each id stands for tells which ids belong to which piece. Up to about `keep` pieces are remembered.
    """

    _TEXT_BYTES = 2048
    _FILLER = np.frombuffer(b" a", np.uint8)

    def __init__(self, tokenizer_file: str, keep: int = 600_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.keep = Tokenizer.from_file(tokenizer_file), keep
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        added = {i: len(t.content.encode()) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.n_bytes = np.zeros(max([*vocabulary.values(), *added]) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]  # such vocabularies write a byte as a character
        self.n_bytes[list(added)] = list(added.values())
        # Remembered pieces by ascending hash: where their ids begin in `ids`, and how many there are.
        self.piece, self.first, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _tokenize(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, alone: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some pieces of `data`, and the number of ids per piece.

        Pieces marked `alone` begin or end a text and cannot stand beside others. Those marked `wide` begin with a character
        beyond ASCII, perhaps a space of another kind, so a plain word goes before each.
        """
        joined, single = np.flatnonzero(~alone), np.flatnonzero(alone)
        size = end - start
        before = np.flatnonzero(wide[joined])
        at = np.cumsum(size[joined]) - size[joined]
        text = np.insert(_gather(data, start[joined], size[joined]), np.repeat(at[before], len(self._FILLER)), np.tile(self._FILLER, len(before)))
        lengths = np.r_[np.insert(size[joined], before, len(self._FILLER)), size[single]]
        real = np.insert(np.ones(len(start), bool), before, False)
        stops = np.cumsum(lengths)
        within = stops[:len(joined) + len(before)]
        cuts = [0, *within[np.flatnonzero(np.diff(within // self._TEXT_BYTES))].tolist(), len(text)]  # short texts fit the processor's caches
        texts = [*(text[a:b].tobytes().decode() for a, b in zip(cuts, cuts[1:])), *(data[a:b].tobytes().decode() for a, b in zip(start[single].tolist(), end[single].tolist()))]
        ids = np.concatenate([np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.cumsum(self.n_bytes[ids])
        upto = np.searchsorted(ends, stops, side="right")
        if len(ids) and not np.array_equal(ends[upto - 1], stops):
            raise ValueError("the tokenizer is not a byte-level one: its ids do not cover the bytes of the text")
        n = np.diff(np.r_[0, upto])
        ids, n = ids[np.repeat(real, n)], n[real]
        back = np.argsort(np.r_[joined, single])
        return _gather(ids, (np.cumsum(n) - n)[back], n[back]), n[back]

    def _remember(self, piece: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        at = np.searchsorted(self.piece, piece)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(size) - size)
        self.piece, self.size, self.ids = np.insert(self.piece, at, piece), np.insert(self.size, at, size), np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids per text."""
        data, offsets = tc.text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        blank, wide = (data == 32) | ((data >= 9) & (data <= 13)) | ((data >= 28) & (data <= 31)), data >= 128
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & ~blank[:-2] & ~blank[2:] & ~(wide[:-2] & wide[2:])
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        cut |= begins[:-1]
        start = np.flatnonzero(cut)
        end = np.r_[start[1:], len(data)]
        up, down = tc.powers(tc._BASE, len(data) + 1)
        total = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])]
        # The lowest bit tells pieces at the edge of a text from the others.
        alone = begins[start] | begins[end]
        piece, at, which = np.unique(tc.mix((total[end] - total[start]) * down[start]) & ~np.uint64(1) | alone, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(piece, self.piece, assume_unique=True))
        if len(new):
            a = start[at[new]]
            self._remember(piece[new], *self._tokenize(data, a, end[at[new]], alone[at[new]], wide[np.minimum(a + 1, len(data) - 1)]))
        found = np.searchsorted(self.piece, piece)
        first, size = self.first[found], self.size[found]
        n = size[which]
        out = _gather(self.ids, first[which], n)
        if len(self.piece) > self.keep:  # the frequent pieces are among those just seen
            self.piece, self.first, self.size, self.ids = piece, np.cumsum(size) - size, size, _gather(self.ids, first, size)
        return out, np.diff(np.r_[0, np.cumsum(n)][np.searchsorted(start, offsets)])


def _gather(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of `size` values from each `first`, one after the other."""
    return values[np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of all texts to `path`, in ascending order of doc_id, each document closed by `end_id`.

    Null texts are empty documents. Documents without an id come first; those that share an id are ordered by text.
    `tokenizer_file` must be readable on every worker.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = PieceEncoder(tokenizer_file), TaskContext.get().partitionId()
        kind = np.uint16 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        block, before, held, ids, sizes, names = 0, 0, 0, [], [], []

        def close() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum(np.concatenate(sizes)))
            row = [part, block, before, held, kind().itemsize, np.concatenate(ids).tobytes(), pa.concat_arrays(names).to_pylist(), ends.low_bits, ends.low, ends.high]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary()))], [x.split()[0] for x in BLOCK_SCHEMA.split(", ")])

        for batch in tc.chunks(batches):
            flat, n = encoder.encode(batch["text"])
            closed = np.insert(flat, np.cumsum(n), end_id).astype(f"<u{kind().itemsize}")
            ids.append(closed)
            sizes.append(n + 1)
            names.append(batch["doc_id"].cast(pa.int64()))
            held += len(closed)
            if held >= BLOCK_IDS:
                yield close()
                block, before, held, ids, sizes, names = block + 1, before + held, 0, [], [], []
        if names:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of token files with `start`, the number of ids in all blocks before."""
    blocks = spark.read.parquet(path)
    total, starts = 0, []
    for row in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():  # a row for each written partition
        starts.append((row.part, total))
        total += row.n
    starts = F.broadcast(spark.createDataFrame(starts, "part int, base long"))
    return blocks.join(starts, "part").withColumn("start", F.col("base") + F.col("before")).drop("base")


def block_documents(row: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Documents of a block, read back as (doc_id, position of its first id in the corpus, ids)."""
    ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
    ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"]).values()
    for name, a, b in zip(row["doc_ids"], np.r_[0, ends[:-1]].tolist(), ends.tolist()):
        yield name, row["start"] + a, ids[a:b]


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of some token files: doc_id, start, n_tokens and the CRC-32 of its ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(name, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for name, start, ids in block_documents(row)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_and_index(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents' token files to the shared folder and return the index read back from them."""
    path = shared_dir(spark, "llm", "token-files", unique=True)
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return document_index(spark, path)


def corpus_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents: where each document's ids start, how many there are, and their checksum."""
    return encode_and_index(spark, load(spark, tables_dir, "documents"))
