"""Near words by the index and spelling groups, against plain edits and counts."""

import random

import pytest

from emberwise.llm import spelling
from emberwise.llm.word_index import LEFT, RIGHT, WordIndex


def edits(word, letters):
    cut = [word[:i] + word[i + 1:] for i in range(len(word))]
    put = [word[:i] + c + word[i + d:] for d in (0, 1) for i in range(len(word) + 1 - d) for c in letters]
    return {*cut, *put} - {word}


@pytest.mark.parametrize("letters", ["ab", "abcéÿ"])
def test_index_finds_every_word_one_edit_away_once(letters):
    rng = random.Random(3)
    for _ in range(25):
        words = list({"".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(rng.randint(1, 120))})
        queries, index = [*words, "zzab", "abzb", "a" * 30], WordIndex(words)
        found = [(queries[q], words[w]) for q, w in zip(*index.one_edit_away(queries, LEFT))]
        found += [(queries[q], words[w]) for q, w in zip(*index.one_edit_away(queries, RIGHT)) if not words[w].startswith(queries[q][:len(queries[q]) // 2])]
        assert sorted(found) == sorted((q, w) for q in queries for w in edits(q, letters + "z") & set(words))


def expected(counts, times=5):
    near = {w: edits(w, "abcéehin") & set(counts) for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= times * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return out


def test_groups_equal_brute_force_also_where_many_words_begin_alike(spark, monkeypatch):
    rng = random.Random(8)
    counts = {rng.choice(["aaa", "abc"]) + "".join(rng.choices("abcé", k=rng.randint(3, 5))): rng.choice([1, 2, 9, 60, 400]) for _ in range(700)}
    counts |= {"chainé": 1, "chaine": 1, "chain" + "é" * 2: 7, "chainéa": 40}  # ties, and forms of forms
    words = spark.createDataFrame([*counts.items()], "word string, n long")
    assert {tuple(r) for r in spelling.group_spellings(words).collect()} == expected(counts)
    blocks = {tuple(r) for r in spelling.words_one_edit_away(words, block=40).collect()}
    assert blocks == {tuple(r) for r in spelling.words_one_edit_away(words).collect()} and len(blocks) > 300


def test_odd_words(spark):
    rows = [(None, 3, "x"), ("short", 9, "x"), ("letter", None, "x"), ("letters", 2, "x"), ("letters", 3, "x"), ("lettters", 1, "x"), ("a\0bcdef", 1, "x")]
    found = spelling.group_spellings(spark.createDataFrame(rows, "word string, n long, best string")).collect()
    assert sorted(map(tuple, found)) == [("letters", None, "letters", 5, 1, None), ("lettters", "letters", "letters", 1, 1, 5)]
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, NAÏVEte! abc abcdef2ghijkl", 1), (2, None, 1), (None, "ABCDEF abcdef", 1)], "doc_id long, text string, word long")
    counted = spelling.count_words(spelling.letter_runs(docs)).collect()
    assert sorted(map(tuple, counted)) == [("abcdef", 3), ("ghijkl", 1), ("naÏvete", 1), ("straße", 1)]
