"""Toxicity scores on made-up texts: invented syllables, with a few invented insults in some of them."""

import random

import pytest
from pyspark.sql import functions as F

from emberwise.llm import toxicity

INSULTS = ["blortface", "zugwump", "kravnik", "dripsnoot"]  # made up for the test


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    syllables = ["".join(rng.choices("aeioulnrst", k=3)) for _ in range(60)]
    texts = []
    for i in range(1200):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(30, 250))]
        toxic = i % 4 == 0
        if toxic:
            for _ in range(2 + len(words) // 30):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append((i, " ".join(words), int(toxic)))
    return texts


def test_held_out_texts_are_told_apart(spark, corpus):
    odd = [(5000, None, None), (5001, "", None), (5001, "", None), (None, "no id", None), (5002, "a " * 200_000, None), (5003, ("la lo " * 30 + "zugwump kravnik ") * 300, None)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t, _ in [*corpus, *odd]], "doc_id long, text string, gains string, y int").repartition(4)
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in corpus] + [(1, None, "x"), (None, 1, "x")], "doc_id long, toxic int, text string")
    scored = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 5 != 0).collect()
    assert len(scored) == len(corpus) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    score = {r.doc_id: r.score for r in scored}
    held_out = [(score[i] >= 0.5, y) for i, _, y in corpus if i % 5 == 0]
    assert sum(s == bool(y) for s, y in held_out) >= 0.93 * len(held_out)
    assert max(score[i] for i in (5000, 5001, 5002, None)) < 0.5 < score[5003]


def test_without_two_classes_the_score_is_their_share(spark, corpus):
    docs = spark.createDataFrame([(i, t) for i, t, _ in corpus[:20]], "doc_id long, text string")
    for y, score in ((1, 1.0), (None, 0.5)):
        labels = spark.createDataFrame([(i, y) for i in range(20)], "doc_id long, toxic int")
        assert {r.score for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()} == {score}
    assert toxicity.score_toxicity(docs.limit(0), labels, F.lit(True)).count() == 0
