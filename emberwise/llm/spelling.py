"""Spelling variants of a corpus's words: rare words one edit away from a much more frequent one.

The vocabulary is searched in blocks, each with a bidirectional index of its own. With one edit, either the first or the
second half of a word stays as it is, so a word only needs the blocks of words that begin, or end, like it does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .common import written
from .word_index import LEFT, RIGHT, WordIndex

SHORTEST = 6  # letters of a word, at least; half of them must be enough to look words up by
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id and word for every run of at least `shortest` Latin letters, A to Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, CAPITALS.lower()), F.lit(f"([a-zÀ-ÿ]{{{shortest},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame, rarest: int = 1) -> DataFrame:
    """word and n, its number of rows, for words with `rarest` rows or more."""
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)


def _search_cells(words: DataFrame, side: int, block: int, groups: int) -> DataFrame:
    """Rows (group, side, row, column, query, word, n): the cells where each word is indexed, and those where it is searched for.

    Words that share their first (or last) letters meet in one cell of a group. Where more than `block` words do, they are
    dealt out over several rows and columns of cells: indexed along a row, searched for along a column.
    """
    letters = SHORTEST // 2
    keyed = words.select("word", "n", (F.substring("word", 1, letters) if side == LEFT else F.substring("word", -letters, letters)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = keyed.join(sizes, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    places = F.array(*[F.struct(F.lit(query).alias("query"), F.col(row).alias("row"), F.col(column).alias("column"))
                       for query, row, column in ((False, "own", "other"), (True, "other", "own"))])
    return dealt.select(F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group"), F.lit(side).alias("side"), "word", "n", F.inline(places))


def _search(cell: pa.Table) -> pa.Table:
    """For each query of a cell with words one edit away: their number and the most frequent of them, the first by code points on ties."""
    is_query, names, n = (cell[c].to_numpy() if c != "word" else cell[c].to_pylist() for c in ("query", "word", "n"))
    side = cell["side"][0].as_py()
    entries = sorted((-int(n[i]), names[i]) for i in np.flatnonzero(~is_query))
    queries, words = [names[i] for i in np.flatnonzero(is_query)], [w for _, w in entries]
    query, word = WordIndex(words).one_edit_away(queries, side) if words and queries else (np.zeros(0, np.int64),) * 2
    if side == RIGHT:  # words that share the first half as well were found on the other side
        fresh = np.array([words[w][:len(queries[q]) // 2] != queries[q][:len(queries[q]) // 2] for q, w in zip(query.tolist(), word.tolist())], bool)
        query, word = query[fresh], word[fresh]
    near = np.bincount(query, minlength=len(queries))
    best = np.full(len(queries), len(words))
    np.minimum.at(best, query, word)
    some = np.flatnonzero(near)
    return pa.table({"word": pa.array([queries[q] for q in some], pa.string()), "n_near": pa.array(near[some], pa.int64()),
                     "best_n": pa.array([-entries[b][0] for b in best[some]], pa.int64()), "best": pa.array([entries[b][1] for b in best[some]], pa.string())})


def words_one_edit_away(words: DataFrame, block: int = 5_000) -> DataFrame:
    """word, n_near, best and best_n for each of the distinct words (word, n) that differs from another by one code point.

    Words have at least SHORTEST code points. `block` bounds the words that one key sends to a cell; a cell holds few such keys.
    """
    groups = max(1, words.count() // (2 * block))
    dealt = _search_cells(words, LEFT, block, groups).unionByName(_search_cells(words, RIGHT, block, groups))
    found = dealt.groupBy("group", "side", "row", "column").applyInArrow(_search, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select("word", "n_near", F.col("b.word").alias("best"), (-F.col("b.rank")).alias("best_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where following (word, form) from word to word ends. Every step doubles the distance covered."""
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return reached


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word of (word, n) with its number of near words, its form and the root that the forms lead to.

    A word's form is the most frequent word one edit away (the first by code points on ties) if it occurs at least `times`
    as often, else null; the root of a word without a form is the word. An empty table gives an empty result. The n of
    repeated words are added up. Left out are null words, words of fewer than SHORTEST code points and words with U+0000.
    """
    usable = (F.length("word") >= SHORTEST) & ~F.contains(F.col("word"), F.lit("\0")) & F.col("n").isNotNull()
    words = written(words.where(usable).groupBy("word").agg(F.sum("n").cast("long").alias("n")), "vocabulary")
    near = words_one_edit_away(words)
    clear = F.col("best_n") >= times * F.col("n")
    known = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best")).alias("form"), F.when(clear, F.col("best_n")).alias("form_n")), "spellings")
    roots = last_forms(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
