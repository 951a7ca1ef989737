"""Mixing sources towards even weights by a temperature, without losing a document.

Each source's share of all words is raised to an exponent between 0 (all sources alike) and 1 (as they are). The exponent
is bisected to the smallest that keeps within a repetition limit, or to a target entropy. Each source is then dealt out in
blocks: whole permutations of its documents, and one more that ends where the source's word budget does.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .common import load, written

EXPONENTS = 16
PLACE_BITS, DIGITS = 60, 3


def _place(docs: DataFrame, seed: int) -> Column:
    """A document's place, from 0 up to 2^60, in the order in which a partial block takes documents."""
    return F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), docs["doc_id"]), F.lit(64 - PLACE_BITS))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^ \t\n\x0b\x0c\r]+")), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, max_repeats: float, entropy: float | None = None) -> float:
    """The smallest exponent within the limits for shares (p double, all above 0).

    No source repeats more than `max_repeats` times as often as another; with `entropy` (in nats), the weights' entropy
    is at most that. Each pass over the sources tests several exponents at once, so a few passes settle it.
    """
    span = shares.agg(F.min("p").alias("low"), F.max("p").alias("high")).first()
    if span.low is None:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(8):
        tested = [low + (high - low) * i / EXPONENTS for i in range(EXPONENTS + 1)]
        fits = [(span.high / span.low) ** (1 - a) <= max_repeats for a in tested]
        if entropy is not None:
            powers = [F.pow("p", F.lit(a)) for a in tested]
            sums = shares.agg(*[F.sum(w) for w in powers], *[F.sum(w * F.log("p")) for w in powers]).first()
            # Entropy of weights p^a / Z is log Z - a * sum(p^a log p) / Z.
            spread = [log(z) - a * s / z for a, z, s in zip(tested, sums, sums[len(tested):])]
            fits = [ok and h <= entropy for ok, h in zip(fits, spread)]
        first = next((i for i, ok in enumerate(fits) if ok), EXPONENTS)
        if first == 0:
            return tested[0]
        low, high = tested[first - 1], tested[first]
    return high


def plan_mix(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, seed: int = 1) -> DataFrame:
    """Per source: its words, weight, word budget, whole blocks, and the hash at which its last, partial block ends.

    The total budget is the least that holds every source at least once. Sources without words get one block. Documents
    without a source form a source of their own.
    """
    sized = written(docs.select("source", _place(docs, seed).alias("place"), count_words(F.col("text")).alias("words")), "source-words")
    sources = written(sized.groupBy("source").agg(F.sum("words").alias("words")), "sources")
    total = sources.agg(F.sum("words")).first()[0] or 0
    share = F.col("words") / F.lit(float(max(total, 1)))
    exponent = find_exponent(sources.where("words > 0").select(share.alias("p")), max_repeats, entropy)
    norm = sources.where("words > 0").agg(F.sum(F.pow(share, F.lit(exponent))).alias("w"), F.max(F.pow(share, F.lit(1 - exponent))).alias("most")).first()
    weight = F.when(F.col("words") > 0, F.pow(share, F.lit(exponent)) / F.lit(norm.w or 1.0)).otherwise(0.0)
    repeats = F.when(F.col("words") > 0, F.lit(norm.most or 1.0) / F.pow(share, F.lit(1 - exponent))).otherwise(1.0)
    plan = sources.withColumn("weight", weight).withColumn("repeats", F.round(repeats, 9)).withColumn("budget", F.floor(F.col("words") * F.col("repeats")))
    plan = plan.withColumn("blocks", F.floor("repeats").cast("int")).withColumn("left", F.greatest(F.lit(0).cast("long"), F.col("budget") - F.col("blocks") * F.col("words")))

    # The partial block takes documents by rising place. Its end is found digit by digit, 12 bits at a time.
    plan = plan.withColumn("end", F.lit(0).cast("long"))
    for step in range(DIGITS):
        shift = PLACE_BITS - 12 * (step + 1)
        ends = plan.select(F.col("source").alias("of"), "left", "end")
        inside = sized.join(ends, F.col("source").eqNullSafe(F.col("of"))).where(F.shiftright("place", shift + 12) == F.col("end"))
        digits = inside.groupBy("of", "left", F.shiftright("place", shift).bitwiseAND(4095).alias("digit")).agg(F.sum("words").alias("words"))
        upto = digits.withColumn("upto", F.sum("words").over(Window.partitionBy("of").orderBy("digit")))
        found = upto.groupBy("of").agg(F.min(F.when(F.col("upto") > F.col("left"), F.col("digit"))).alias("digit"), F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))).alias("used"))
        plan = written(plan.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "words", "weight", "repeats", "budget", "blocks", (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
            (F.col("end") * 4096 + F.coalesce("digit", F.lit(0))).alias("end")), "mix-plan")
    return plan.drop("left").withColumn("end", F.shiftleft("end", PLACE_BITS - 12 * DIGITS))


def deal_blocks(docs: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """Every document once per block that holds it: the columns of `docs`, then block (from 0) and position.

    Sorted by block and position, the rows are the training order: in each block every source is in a new random order.
    """
    keys = plan.select(F.col("source").alias("_of"), F.col("blocks").alias("_blocks"), F.col("end").alias("_end"))
    last = F.when(_place(docs, seed) < F.col("_end"), F.col("_blocks")).otherwise(F.col("_blocks") - 1)
    dealt = docs.join(keys, docs["source"].eqNullSafe(F.col("_of"))).select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(0), last)).alias("block"))
    return dealt.withColumn("position", F.xxhash64(F.lit(seed), F.col("block"), docs["doc_id"]))


def mixed_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents in the planned mix, some of them repeated, with the columns that they had."""
    return deal_blocks(docs, plan_mix(docs, **limits)).select(*[docs[c] for c in docs.columns])


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of all documents: no source is repeated more than twice as often as another."""
    docs = load(spark, tables_dir, "documents")
    plan = plan_mix(docs)
    dealt = deal_blocks(docs.select("doc_id", "source", "text"), plan)
    return dealt.select("doc_id", "source", "block", "position")
