"""Exact similarity join of documents on their word shingles, with answers shared among similar sets.

Sets that can have no partner are ruled out first, from a sample of their shingles. The others are indexed by their rarest
shingles. In each index list one set, the one with the fewest shingles of its own, is compared with all others. What links
to it is answered by it: its members need no comparison with each other, only with sets that are still outside. Entries
whose position or size rules a partner out are skipped. So a group of n copies costs about n comparisons, not n squared.

Where every link is asked for, members of one head are compared by what sets each apart from it, which is little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import textcode as tc
from .common import load, written
from .graph import connected_components


def shingle_sets(batch: pa.RecordBatch, k: int) -> list[np.ndarray]:
    """Each text's distinct k-word shingles as sorted hashes; a shorter text is one shingle, an empty one has none."""
    words = tc.split_words(batch["text"], tc.space_separated(), True)
    at, h = words.windows(k)
    cut, whole, n = np.searchsorted(at, words.first), words.whole(), words.counts
    return [np.unique(h[a:b]) if b > a else whole[i:i + 1] if n[i] else h[:0] for i, (a, b) in enumerate(zip(cut, cut[1:]))]


def _lists(sets: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(s) for s in sets])].astype(np.int32)), pa.array(np.concatenate(sets).view(np.int64)))


def sketch(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Per document: doc_id, n (set size), set_key (hash of the set) and a sample of the set by hash."""
    share = min(1.0, 2.2 * (100 - percent) / 100)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tc.chunks(batches):
            sets = shingle_sets(batch, k)
            key = np.array([np.add.reduce(tc.mix(s)) for s in sets], np.uint64)
            sample = [s[:np.searchsorted(s, np.uint64(int(share * (2**64 - 1))))] for s in sets]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(key.view(np.int64)), _lists(sample)], ["doc_id", "n", "set_key", "sample"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n long, set_key long, sample array<long>")


def most_apart(n: Column, percent: int) -> Column:
    """How many of n shingles a partner may lack."""
    return F.floor(n * F.lit(100 - percent) / 100).cast("long")


def possible_sets(sketches: DataFrame, percent: int) -> DataFrame:
    """One document for each distinct set that may have a partner: few enough of its sampled shingles are its own."""
    first = sketches.where("n > 0 and doc_id is not null").groupBy("set_key", "n").agg(F.min("doc_id").alias("doc_id"))
    alone = sketches.select("doc_id", F.explode("sample").alias("h")).groupBy("h").agg(F.count("*").alias("c"), F.max("doc_id").alias("doc_id")).where("c = 1")
    alone = alone.groupBy("doc_id").agg(F.count("*").alias("own"))
    return first.join(alone, "doc_id", "left").where(F.coalesce("own", F.lit(0)) <= most_apart(F.col("n"), percent)).select("doc_id")


def rare_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index lists over the sets (doc_id, n, shingles): h, doc_id, n, own, place.

    Shingles are ordered by frequency, so those that only one set has come first (own of them). Two linked sets share one
    of their first most_apart + 1 shingles; place is its position.
    """
    rows = sets.select("doc_id", "n", F.explode("shingles").alias("h"))
    shared = written(rows.groupBy("h").agg(F.count("*").alias("c")).where("c > 1"), "shared-shingles")
    ranked = rows.join(shared, "h").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("c", "h"))).alias("shared"))
    own = F.col("n") - F.size("shared")
    ranked = ranked.withColumn("own", own).withColumn("left", most_apart(F.col("n"), percent) + 1 - own).where("left > 0")
    return ranked.select("doc_id", "n", "own", F.posexplode(F.slice("shared", F.lit(1), F.col("left").cast("int"))).alias("at", "s")).select("s.h", "doc_id", "n", "own", (F.col("own") + F.col("at")).alias("place"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes, own shingles and positions of two index entries leave room for a link."""
    c = lambda side, name: F.col(f"{side}.{name}")
    most = F.least(*[c(s, "n") - F.greatest(c(s, "own"), c(s, "place")) for s in (a, b)])
    return (100 + percent) * most >= percent * (c(a, "n") + c(b, "n"))


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have 100 * intersection >= percent * union."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.where((100 + percent) * common >= percent * (F.size("a_set") + F.size("b_set"))).select("a", "b")


def head_links(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The index, the head of each of its lists (h, doc_id, ...), and the links (a, b) that the heads have."""
    index = written(rare_index(sets, percent), "shingle-index")
    entry = F.struct((F.col("own") / F.col("n")).alias("apart"), "doc_id", "n", "own", "place")
    heads = written(index.groupBy("h").agg(F.min(entry).alias("head"), F.count("*").alias("c")).where("c > 1").select("h", "head.*"), "shingle-heads")
    tried = index.alias("x").join(heads.alias("y"), "h").where((F.col("x.doc_id") != F.col("y.doc_id")) & _may_link("x", "y", percent))
    links = written(verify(tried.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct(), sets, percent), "shingle-links")
    return index, heads, links


def links_between(groups: DataFrame, index: DataFrame, heads: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) between sets of different groups (node, component). A set without a group is one of its own."""
    group = F.coalesce("component", "doc_id").alias("group")
    grouped = index.join(groups, index["doc_id"] == groups["node"], "left").select("h", "doc_id", "n", "own", "place", group)
    main = heads.join(groups, heads["doc_id"] == groups["node"], "left").select("h", F.coalesce("component", "doc_id").alias("main"))
    grouped = written(written(grouped, "grouped-index").join(written(main, "head-groups"), "h"), "shingle-groups")
    outside = grouped.where("group != main")
    other = (F.col("x.group") != F.col("y.group")) & ((F.col("y.group") == F.col("y.main")) | (F.col("x.doc_id") > F.col("y.doc_id")))
    rest = outside.alias("x").join(grouped.alias("y"), "h").where(other & _may_link("x", "y", percent))
    return verify(rest.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct(), sets, percent)


def link_groups(sets: DataFrame, percent: int) -> DataFrame:
    """The smallest document that each linked set reaches: node, component."""
    index, heads, links = head_links(sets, percent)
    # What a head has not answered is compared with every entry of another group.
    more = links_between(connected_components(links), index, heads, sets, percent)
    return connected_components(links.unionByName(more))


def links_within(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) between sets of one group (node, component), all of which resemble the set `component`.

    Two sets share what neither lacks of that set, and what both have beyond it.
    """
    own = groups.join(sets.select(F.col("doc_id").alias("node"), "n", "shingles"), "node")
    head = sets.select(F.col("doc_id").alias("component"), F.col("n").alias("size"), F.col("shingles").alias("head"))
    apart = written(own.join(head, "component").select("component", "node", "n", "size", F.array_except("head", "shingles").alias("less"), F.array_except("shingles", "head").alias("more")), "head-differences")
    common = F.col("x.size") - F.size(F.array_union("x.less", "y.less")) + F.size(F.array_intersect("x.more", "y.more"))
    both = apart.alias("x").join(apart.alias("y"), "component").where((F.col("x.node") > F.col("y.node")) & ((100 + percent) * common >= percent * (F.col("x.n") + F.col("y.n"))))
    return both.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def all_links(sets: DataFrame, percent: int) -> DataFrame:
    """Every pair (a, b) of linked sets, a > b."""
    index, heads, links = head_links(sets, percent)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).join(heads.select(F.col("doc_id").alias("b")).distinct(), "b")
    degree = written(both.groupBy("b").agg(F.count("*").alias("links")), "head-sizes")
    # Each set goes to the head with the most links among those that it resembles, itself included.
    choice = both.join(degree, "b").select("a", "links", "b").unionByName(degree.select(F.col("b").alias("a"), "links", "b"))
    groups = written(choice.groupBy("a").agg(F.max(F.struct("links", "b")).alias("head")).select(F.col("a").alias("node"), F.col("head.b").alias("component")), "nearest-heads")
    return links_within(groups, sets, percent).unionByName(links_between(groups, index, heads, sets, percent)).distinct()


def linkable_sets(docs: DataFrame, k: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sketches of all documents, and the distinct sets that may have a partner: doc_id, n, shingles."""
    sketches = written(sketch(docs, k, percent), "shingle-sketches")
    chosen = written(possible_sets(sketches, percent), "shingle-candidates")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tc.chunks(batches):
            sets = shingle_sets(batch, k)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), _lists(sets)], ["doc_id", "n", "shingles"])

    return sketches, written(docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi").mapInArrow(collect, "doc_id long, n long, shingles array<long>"), "shingle-sets")


def near_copy_groups(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest document that it reaches through links.

    Two documents link when their sets of k-word shingles (A to Z lower-cased) share at least `percent` percent of their
    union. Every link between different sets counts, none is sampled. Documents without words link with nothing and are
    components of their own; so are those without an id, whose component_id is null.
    """
    sketches, sets = linkable_sets(docs, k, percent)
    groups = link_groups(sets, percent)
    slim = sketches.select("doc_id", "n", "set_key")
    equal = slim.where("n > 0 and doc_id is not null").groupBy("set_key", "n").agg(F.min("doc_id").alias("first"), F.count("*").alias("c"))
    equal = equal.join(groups, equal["first"] == groups["node"], "left").where("c > 1 or component is not null").select("set_key", "n", F.coalesce("component", "first").alias("component"))
    return slim.join(written(equal, "equal-sets"), ["set_key", "n"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_copy_links(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """All links between documents: a, b, same.

    Where `same`, document a has just the shingles of b, the smallest document with that set. The other rows link two different
    sets, a > b, each named by its smallest document; they hold for all documents with these sets. The rules for links are those
    of `near_copy_groups`.
    """
    sketches, sets = linkable_sets(docs, k, percent)
    slim = sketches.where("n > 0 and doc_id is not null").select("doc_id", "n", "set_key")
    first = written(slim.groupBy("set_key", "n").agg(F.min("doc_id").alias("b"), F.count("*").alias("c")).where("c > 1"), "equal-sets")
    copies = slim.join(first, ["set_key", "n"]).where("doc_id != b").select(F.col("doc_id").alias("a"), "b", F.lit(True).alias("same"))
    return all_links(sets, percent).withColumn("same", F.lit(False)).unionByName(copies)


def one_of_each_group(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays, with all its columns.

    Rows without an id stay; rows that share an id stay or go together.
    """
    groups = near_copy_groups(docs, k, percent)
    gone = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def corpus_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that share at least 85 percent of their 4-word shingles."""
    return near_copy_groups(load(spark, tables_dir, "documents"), k=4, percent=85)


def corpus_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of all documents that share at least 85 percent of their 4-word shingles."""
    return near_copy_links(load(spark, tables_dir, "documents"), k=4, percent=85)
