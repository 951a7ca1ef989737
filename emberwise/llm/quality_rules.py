"""Quality rules: fixed base limits, then a decision list learnt from labelled text statistics.

Everything is a Spark expression. Sequential covering grows one conjunction of thresholds at a time towards low-quality
texts, prunes it on rows kept apart, and takes what it covers out before it grows the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import load, written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
FEATURES = ["n_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "mark_share"]
THRESHOLDS = 40


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the list.

    Each window becomes one long: its hash above, its position in the lowest bits. Sorted, equal windows are neighbours.
    """
    long = lambda x: F.lit(x).cast("long")
    n = F.size(words)

    def covered(bits: Column, packed: Column) -> Column:
        same = lambda x, i: F.coalesce(F.call_function("shiftrightunsigned", x.bitwiseXOR(F.get(packed, i)), bits) == 0, F.lit(False))
        twice = F.filter(packed, lambda x, i: same(x, i - 1) | same(x, i + 1))
        mask = F.call_function("shiftleft", long(1), bits) - 1
        return let(F.transform(twice, lambda x: x.bitwiseAND(mask)), lambda at: F.size(F.array_union(F.array_union(at, F.transform(at, lambda x: x + 1)), F.transform(at, lambda x: x + 2))))

    def packed(bits: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.call_function("shiftleft", window(i), bits).bitwiseOR(i.cast("long"))))

    return F.when(n < 3, 0).otherwise(let(F.length(F.bin(n.cast("long"))), lambda bits: let(packed(bits), lambda p: covered(bits, p))))


def text_statistics(text: Column) -> Column:
    """Counts over a whole text as one struct of longs; a null text has no words.

    Words are what white space separates. n_dup_lines counts lines with a word that equal an earlier line, n_repeat_words
    the words in 3-word windows that the text holds at least twice.
    """
    without = lambda t, marks: F.length(t) - F.length(F.translate(t, marks, ""))

    def measure(t: Column) -> Column:
        trimmed = F.btrim(t, F.lit(SPACES))
        lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
        counts = let(F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeat_words(w).cast("long").alias("n_repeat_words")))
        return let(counts, lambda c: let(lines, lambda ls: F.struct(
            c["n_words"].alias("n_words"), (F.length(t) - without(t, SPACES)).cast("long").alias("word_chars"), without(t, SYMBOLS).cast("long").alias("n_symbols"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"), c["n_repeat_words"].alias("n_repeat_words"),
            F.size(ls).cast("long").alias("n_lines"), without(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_upper"), without(t, "!?").cast("long").alias("n_marks"))))

    return let(F.coalesce(text, F.lit("")), measure)


def base_failed(s: Column) -> Column:
    """Under 50 words, or more than half of the words in repeated windows."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def features(s: Column) -> dict[str, Column]:
    share = lambda a, b: s[a] / F.greatest(s[b], F.lit(1).cast("long"))
    return dict(zip(FEATURES, [s["n_words"].cast("double"), share("word_chars", "n_words"), share("n_symbols", "n_words"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"), share("n_upper", "word_chars"), share("n_marks", "n_words")]))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def on(self, values: dict[str, Column]) -> Column:
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold


def all_of(rule: list[Condition], values: dict[str, Column]) -> Column:
    found = F.lit(True)
    for c in rule:
        found &= c.on(values)
    return found


@dataclass
class DecisionList:
    """Ordered rules; a text is rejected by the first that holds and kept where none does."""

    rules: list[list[Condition]]

    def rejects(self, s: Column) -> Column:
        values, verdict = features(s), F.when(F.lit(False), F.lit(0))
        for i, rule in enumerate(self.rules):
            verdict = verdict.when(all_of(rule, values), F.lit(i + 1))
        return verdict.isNotNull()


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, precision: float = 0.9, support: int = 5) -> DecisionList:
    """Learn from rows of FEATURES, bad (boolean) and prune (boolean: kept apart for pruning).

    A rule grows by the condition with the highest information gain, is cut back to the length that is best on the pruning
    rows, and is taken if at least `precision` of the rows that it covers there and in growing are bad. Ends at the first
    rule that is not taken. No rows, or rows of one class only, give an empty list.
    """
    values = {f: F.col(f) for f in FEATURES}
    cuts = labelled.agg(*[F.percentile_approx(f, [(i + 1) / (THRESHOLDS + 1) for i in range(THRESHOLDS)], 10_000).alias(f) for f in FEATURES]).first()
    cuts = {f: sorted({*(cuts[f] or []), 0.0}) for f in FEATURES}
    place = lambda f: F.size(F.filter(F.array(*map(F.lit, cuts[f])), lambda c: c < F.col(f)))  # thresholds below the value
    labelled = labelled.withColumn("places", F.array(*[F.struct(F.lit(f).alias("feature"), place(f).alias("place")) for f in FEATURES]))
    binned, rules = written(labelled, "rule-learning"), []

    def grow(rows: DataFrame) -> list[Condition]:
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            counts = {(r.feature, r.place): (r.bad, r.all - r.bad) for r in rows.where(all_of(rule, values)).select("bad", F.inline("places")).groupBy("feature", "place").agg(F.count_if("bad").alias("bad"), F.count("*").alias("all")).collect()}
            bad, good = (sum(v[k] for (f, _), v in counts.items() if f == FEATURES[0]) for k in (0, 1))
            if not bad or not good:
                break
            best = (0.0, None)
            for f in FEATURES:
                low = [0, 0]
                for i, cut in enumerate(cuts[f]):
                    low = [a + b for a, b in zip(low, counts.get((f, i), (0, 0)))]
                    for above, (p, q) in ((False, low), (True, (bad - low[0], good - low[1]))):
                        if p >= support:
                            best = max(best, (p * (log2(p / (p + q)) - log2(bad / (bad + good))), Condition(f, above, cut)), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
        return rule

    while len(rules) < max_rules:
        rule = grow(binned.where(~F.col("prune")))
        if not rule:
            break
        held = [all_of(rule[:k + 1], values) for k in range(len(rule))]
        counts = binned.agg(*[F.count_if(h & (F.col("prune") == side) & (F.col("bad") == bad)) for h in held for side in (True, False) for bad in (True, False)]).first()
        worth = lambda k: (counts[4 * k] - counts[4 * k + 1]) / max(counts[4 * k] + counts[4 * k + 1], 1)
        best = max(range(len(rule)), key=lambda k: (round(worth(k), 3), counts[4 * k]))
        bad, good = (counts[4 * best + i] + counts[4 * best + 2 + i] for i in (0, 1))
        if bad < support or bad < precision * (bad + good) or counts[4 * best] < precision * (counts[4 * best] + counts[4 * best + 1]):
            break
        rules.append(rule[:best + 1])
        binned = binned.where(~held[best])
    return DecisionList(rules)


def fit_rules(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> DecisionList:
    """A decision list from at most `max_labels` labelled documents, chosen by a hash of their ids."""
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).select(F.col("doc_id"), (F.col("quality") == 0).alias("bad"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(max_labels))
    stats = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "bad", text_statistics(F.col("text")).alias("s"))
    stats = written(stats, "labelled-rule-statistics").where(~base_failed(F.col("s")))
    return learn_rules(stats.select("bad", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("prune"), *[v.alias(f) for f, v in features(F.col("s")).items()]))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base limits and the learnt rules, with all their columns."""
    rules = fit_rules(docs, labels)
    return docs.where(let(text_statistics(docs["text"]), lambda s: ~base_failed(s) & ~rules.rejects(s)))


def corpus_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of all documents, whether the base limits fail them, and the verdict."""
    docs = load(spark, tables_dir, "documents")
    rules = fit_rules(docs, load(spark, tables_dir, "labels"))
    judged = docs.select("doc_id", let(text_statistics(F.col("text")), lambda s: F.struct(s.alias("s"), base_failed(s).alias("base_failed"), (~base_failed(s) & ~rules.rejects(s)).alias("kept"))).alias("v"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"v.s.{n}").alias(n) for n in names], "v.base_failed", "v.kept")
