"""Each operator against a plain restatement of its rule, on small made-up rows that include odd ones."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberwise.llm import decontaminate, jaccard_join, language_model, mixing, quality_model, quality_rules, substring_dedup, suffix_dedup, token_files, url_filter

WORD = r"[^\x20\x09-\x0D]+"
COLUMNS = "doc_id long, text string, source string, h long, seed string"  # the last two clash with names used inside


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: passages shared by many, near copies, exact copies, repeated words, empty, null and very long ones."""
    rng = random.Random(5)
    passage, base = sentence(rng, 70), sentence(rng, 200).split()
    out = [None, "", "  \n\t ", "one", "two words", "x " * 300, sentence(rng, 20_000)]
    out += [f"{sentence(rng, rng.randint(0, 60))} {passage} {sentence(rng, rng.randint(0, 60))}" for _ in range(12)]
    for i in range(15):
        copy = list(base)
        for at in rng.sample(range(200), i % 8):
            copy[at] = sentence(rng, 1)
        out.append(" ".join(copy))
    out += [out[-1], out[-1].upper(), passage, passage + "  " + passage]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", i, "x") for i, t in texts.items()], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def repeated(texts, length=50):
    first, out = {}, {}
    for i, t in sorted(texts.items()):
        w = re.findall(WORD, t or "")
        windows = [tuple(w[k:k + length]) for k in range(len(w) - length + 1)]
        out[i] = {k + j for k, g in enumerate(windows) if first.get(g, i) < i for j in range(length)}
        for g in windows:
            first.setdefault(g, i)
    return out


def test_repeated_passages(docs, nothing, texts):
    want = repeated(texts)
    rows = {r.doc_id: r for r in substring_dedup.deduplicated_texts(docs).collect()}
    for i, t in texts.items():
        assert rows[i].text == " ".join(w for k, w in enumerate(re.findall(WORD, t or "")) if k not in want[i])
        assert rows[i].n_removed == len(want[i])
    got = {i: set() for i in texts}
    for r in suffix_dedup.repeated_passages(docs).collect():
        got[r.doc_id].update(range(r.start_word, r.start_word + r.n_words))
        assert r.first_doc_id < r.doc_id
    assert got == want
    assert not suffix_dedup.repeated_passages(nothing).collect() and not substring_dedup.deduplicated_texts(nothing).collect()


def shingles(texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    return sets


def test_near_copy_links(spark, docs, nothing, texts):
    """Also a made-up chain of texts, each with some words of the last one replaced, so that links pass from head to head."""
    rng = random.Random(8)
    chain = [sentence(rng, 400).split()]
    for _ in range(40):
        copy = list(rng.choice(chain[-4:]))
        for at in rng.sample(range(400), rng.randint(1, 6)):
            copy[at] = sentence(rng, 1)
        chain.append(copy)
    more = dict(enumerate([" ".join(c) for c in chain], 1000))
    docs = docs.unionByName(spark.createDataFrame([(i, t, None, 0, "") for i, t in more.items()], COLUMNS))
    sets = shingles({**texts, **more})
    first = {i: min(j for j in sets if sets[j] == s) for i, s in sets.items() if s}
    want = {(i, j, True) for i, j in first.items() if i != j}
    names = set(first.values())
    want |= {(a, b, False) for a in names for b in names if a > b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    got = [tuple(r) for r in jaccard_join.near_copy_links(docs).collect()]
    assert len(want) > 100 and len(got) == len(want) and set(got) == want
    assert not jaccard_join.near_copy_links(nothing).collect()


def test_near_copy_groups(docs, nothing, texts):
    sets, group = shingles(texts), {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copy_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in texts if group[i] == i}
    assert not jaccard_join.near_copy_groups(nothing).collect()


def test_decontamination(spark, docs, nothing, texts):
    items = [(1, " ".join(texts[8].split()[:14])), (2, "Two, WORDS!"), (3, None), (4, ""), (None, texts[30])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for name, t in items:
        w = plain(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add("" if name is None else str(name))
    for block in (10**6, 5):  # one automaton, and one for each item
        for r in decontaminate.find_contamination(docs, bench, block_words=block).collect():
            w, hit, found = plain(texts[r.doc_id]), set(), set()
            for g, names in windows.items():
                for k in range(len(w) - len(g) + 1):
                    if tuple(w[k:k + len(g)]) == g:
                        hit.update(range(k, k + len(g)))
                        found |= names
            assert {k for s in r.spans for k in range(s.start, s.end)} == hit and r["items"] == sorted(found)
    clean = {r.doc_id: r.text for r in decontaminate.remove_contamination(docs, bench).collect()}
    assert clean[6] == texts[6] and 4 not in clean and clean[0] is None
    assert decontaminate.find_contamination(docs, nothing.selectExpr("doc_id item_id", "text")).where("size(items) > 0").count() == 0


def test_decontamination_does_not_depend_on_blocks(spark):
    """Made-up texts: two items that together cover most of a document, overlap, or meet where a third one is cut out."""
    w = [f"w{i}" for i in range(200)]
    join = lambda *parts: " ".join(x for p in parts for x in p)
    items = [(1, join(w[0:15])), (2, join(w[20:35])), (3, join(w[10:25])), (4, join(w[100:105], w[110:115]))]
    rows = [(1, join(w[0:15], w[50:60], w[20:35], w[60:70])), (2, join(w[0:25], w[120:180])), (3, join(w[100:105], w[0:15], w[110:115], w[120:180])), (None, join(w[40:60])), (None, join(w[0:15], w[120:180]))]
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = {(2, join(w[120:180])), (3, join(w[100:105], w[110:115], w[120:180])), (None, join(w[40:60])), (None, join(w[120:180]))}
    for block in (10**6, 5):
        got = decontaminate.remove_contamination(docs, bench, block_words=block).collect()
        assert len(got) == len(want) and {(r.doc_id, r.text) for r in got} == want


def test_token_files(spark, docs, nothing, texts, tmp_path):
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = {100: "a  b  c\n d 's it's <|endoftext|> e", 101: " x", 102: "é é  é "}
    more = spark.createDataFrame([(i, t, None, 0, "") for i, t in odd.items()], COLUMNS)
    got = {r.doc_id: r for r in token_files.encode_and_index(spark, docs.unionByName(more), name).collect()}
    start, t = 0, Tokenizer.from_file(name)
    for i, text in sorted({**texts, **odd}.items()):
        ids = t.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), i
        start += len(ids)


def test_elias_fano():
    for values in ([], [0], [0, 0, 5], np.cumsum(np.random.default_rng(1).integers(0, 900, 9000))):
        v = np.array(values, np.int64)
        coded = token_files.EliasFano.encode(v)
        assert coded.values().tolist() == v.tolist()
        assert all(coded.select(i) == v[i] for i in range(0, len(v), 37))
    assert len(coded.low) + len(coded.high) < 9000 * 12 / 8


def test_language_model(docs, nothing, texts):
    tokens = {i: re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in texts.items()}
    c = Counter(w for i, t in tokens.items() if i % 2 for w in t)
    n, v = sum(c.values()), len(c)
    for most in (1 << 20, 50):  # all words broadcast, and most of them joined
        for r in language_model.score_texts(docs, docs["doc_id"] % 2 == 1, most_words=most).collect():
            own = tokens[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c[w] > 0 for w in own), n)
            assert r.base_score == pytest.approx(sum(np.log10((c[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
            assert r.score < 0
    assert not language_model.score_texts(nothing, nothing["doc_id"] > 0).collect()


def test_language_model_filter_grows_and_travels(docs, nothing):
    """A filter too large to broadcast holds the same counts, so all scores stay the same."""
    score = lambda d, **more: {r.doc_id: (r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in language_model.score_texts(d, d["doc_id"] % 2 == 1, most_words=50, **more).collect()}
    assert score(docs, max_broadcast_bytes=1) == score(docs)
    assert not score(nothing, max_broadcast_bytes=1)
    assert language_model.filter_blocks(4 * 10**9) * language_model.BLOCK_BITS >= 8 * 4 * 10**9 - language_model.BLOCK_BITS


def test_quality_model_and_rules(spark, nothing):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 80) if i % 3 else (sentence(rng, 6) + " # | * ") * 12, "s", 0, "") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None), (901, "", "s", 0, "")], COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, labels, F.col("doc_id") < 200).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == (i % 3 > 0) for i in range(200, 400)]) > 0.97
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 3}
    assert not quality_rules.keep_good(nothing, labels).collect()


def test_text_statistics(docs, texts):
    for r in docs.select("doc_id", quality_rules.text_statistics(docs["text"]).alias("s")).collect():
        t = texts[r.doc_id] or ""
        w = re.findall(WORD, t)
        c = Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i, g in enumerate(zip(w, w[1:], w[2:])) if c[g] > 1 for j in range(3)}
        assert (r.s.n_words, r.s.word_chars, r.s.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))


def test_mixing(docs, nothing, texts):
    plan = {r.source: r for r in mixing.plan_mix(docs, max_repeats=3.0).collect()}
    dealt = mixing.deal_blocks(docs, mixing.plan_mix(docs, max_repeats=3.0)).collect()
    assert {r.doc_id for r in dealt} == set(texts)
    assert max(p.repeats for p in plan.values()) <= 3.0 + 1e-6 and min(p.repeats for p in plan.values()) == 1
    for source, p in plan.items():
        words = sum(len(re.findall(WORD, r.text or "")) for r in dealt if r.source == source)
        assert words <= p.budget
    assert not mixing.mixed_documents(nothing).collect()


def test_url_filter(spark):
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "http://Bad.com/x", ""), (2, "https://mirror.io/a?utm_source=b", link.format("http://bad.com/x")), (3, "https://other.io/c", link.format("//mirror.io/a")),
        (4, "https://good.bad.com/ok/1", ""), (5, None, "x"), (6, "no address", None), (7, "https://free.io/", None), (8, "https://mirror.io/a#top", None),
        (9, "http://bad.com/y", link.format("https://good.bad.com/ok/1")), (10, "https://alias.io/z", link.format("http://bad.com/y")),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame([("block", "bad.com/"), ("allow", "good.bad.com/ok")], "verdict string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {1: ("bad.com/", "block"), 2: (None, "block"), 3: (None, "block"), 4: ("good.bad.com/ok", "allow"), 5: (None, "allow"), 6: (None, "allow"),
                   7: (None, "allow"), 8: (None, "block"), 9: ("bad.com/", "block"), 10: (None, "allow")}


def test_url_filter_follows_relative_links_and_keeps_queries(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    bad = canonical.format("http://bad.com/x")
    pages = spark.createDataFrame([
        (1, "http://bad.com/x", ""),
        (2, "http://a.io/de/start.html", bad), (3, "http://a.io/home", refresh.format("de/start.html")), (4, "http://a.io/fr/b/c", canonical.format("../../de/./start")),
        (5, "http://b.io/view?id=1&gclid=7", bad), (6, "http://b.io/view?id=2", None), (7, "http://b.io/view", None), (8, "http://b.io/view?p=3", refresh.format("?utm_medium=x&amp;id=1")),
        (9, "http://c.io", canonical.format("start")), (10, "http://c.io/start", bad), (11, "http://d.io/x", canonical.format("mailto:x")), (12, "http://a.io/y", canonical.format("login?to=http://bad.com/x")),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame([("block", "bad.com/")], "verdict string, rule string")
    got = {r.page_id for r in url_filter.judge_urls(pages, rules).where("verdict = 'block'").collect()}
    assert got == {1, 2, 3, 4, 5, 8, 9, 10}


def test_pieces_encode_like_whole_texts():
    """Texts made up for the test: blanks of several kinds, joined scripts and special tokens at random places."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(5)
    parts = ["a", "b", "'s", " ", " ", " ", "\n", " ", "　", "ж", "سلام", "1", "!", "\t", "é", "中", "<|endoftext|>", "\x1c", "\x85"]
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=500)
    for _ in range(6):
        texts = [None, "", " ", *("".join(draw.choices(parts, k=draw.randrange(1, 30))) for _ in range(500))]
        ids, n = encoder.encode(pa.array(texts, pa.string()))
        expected = [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert n.tolist() == [len(x) for x in expected]
        assert ids.tolist() == [i for x in expected for i in x]
