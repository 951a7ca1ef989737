"""Exact, reproducible samples and stratified splits.

Rows are ordered by the md5 digest of a seeded key, which does not depend on
partitioning. Exact ranks are computed without a global window: rows are
bucketed by a digest prefix, bucket counts per stratum (a small table) give
cumulative offsets, and rows are numbered inside their (stratum, bucket)
only. Splits do not number rows at all: they find the few digests at which a
part ends, and each row is compared with those of its class. Quotas come from
class counts, which are bounded by the number of classes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from .cleaning import q

PREFIX_HEX_DIGITS = 3  # 4096 buckets per stratum


def seeded_digest(seed: int | str, *parts: Column) -> Column:
    """md5 hex of 'seed:' followed by the parts joined with ':'."""
    pieces = [F.lit(f"{seed}:")]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(p.cast("string"))
    return F.md5(F.concat(*pieces))


def policy_digest(seed: int = 42) -> Column:
    """Order key of policy rows: md5 of 'seed:policy_id:received_at micros'."""
    return seeded_digest(seed, F.col("policy_id"), F.unix_micros(F.col("received_at")))


def rank_by_digest(df: DataFrame, digest: Column, tiebreak: list[str], strata: list[str] | None = None,
                   rank_col: str = "_rank", prefix_digits: int = PREFIX_HEX_DIGITS) -> DataFrame:
    """Add the exact 0-based rank of each row within its stratum, ordered by digest then tiebreak.

    Ties beyond the tiebreak columns are rows equal in every ordering column,
    so which of them gets which rank does not change any result.
    """
    strata = strata or []
    d = df.withColumn("_digest", digest).withColumn("_bucket", F.substring("_digest", 1, prefix_digits))
    counts = d.groupBy(*strata, "_bucket").agg(F.count("*").alias("_n"))
    w_off = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    # At most (number of strata) x 16^prefix_digits rows: a bounded table.
    order = [F.col("_digest")] + [q(c).asc_nulls_first() for c in tiebreak]
    w_local = Window.partitionBy(*strata, "_bucket").orderBy(*order)
    ranked = d.withColumn("_local", F.row_number().over(w_local) - 1)
    joined = ranked.join(offsets, [*strata, "_bucket"] if strata else ["_bucket"], "left")
    return joined.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_digest", "_bucket", "_local", "_offset")


def largest_remainder_quotas(counts: dict, take: int) -> dict:
    """Class quotas summing to ``take``: floor shares plus one seat for the largest
    remainders, ties to the smaller class. Exact integer arithmetic."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: take * nc // n for c, nc in counts.items()}
    rem = {c: take * nc % n for c, nc in counts.items()}
    left = take - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def ceil_div(a: int, b: int) -> int:
    return -(-a // b)


def parts_by_rank(df: DataFrame, stratum: str, digest: Column, tiebreak: list[str], limits_of: Callable[[dict], dict[object, tuple[int, ...]]],
                  part_col: str = "_part") -> DataFrame:
    """Add how many of its stratum's ascending limits each row's 0-based rank (by digest, then tiebreak) has reached.

    ``limits_of`` gives the limits of each stratum from the rows per stratum. Only the digests standing at a limit are looked up, so no row is sorted or moved. Rows that share such a digest, with the
    limit among them, are numbered by the tiebreak columns.
    """
    spark, kind = df.sparkSession, dict(df.dtypes)[stratum]
    keys = df.select(stratum, digest.alias("_digest")).withColumn("_bucket", F.substring("_digest", 1, PREFIX_HEX_DIGITS))
    # At most (number of strata) x 16^PREFIX_HEX_DIGITS rows, counted in one pass for both the strata and the places of their limits.
    sizes = keys.groupBy(stratum, "_bucket").agg(F.count("*").alias("_n")).collect()
    counts = Counter()
    for r in sizes:
        counts[r[stratum]] += r["_n"]
    limits = limits_of(dict(counts))
    wanted = spark.createDataFrame([(c, i, n) for c, ns in limits.items() for i, n in enumerate(ns)], f"{stratum} {kind}, _i int, _limit long")

    def at_limit(counts: DataFrame, place: str, *within: str) -> DataFrame:
        """The one of the ordered places, given with their sizes _n, in which each limit falls, and the rows _before it."""
        before = F.coalesce(F.sum("_n").over(Window.partitionBy(*within).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return counts.withColumn("_before", F.col("_start") + before).where(F.col("_limit").between(F.col("_before"), F.col("_before") + F.col("_n") - 1))

    buckets = spark.createDataFrame(sizes, f"{stratum} {kind}, _bucket string, _n long").join(F.broadcast(wanted), stratum).withColumn("_start", F.lit(0))
    buckets = at_limit(buckets, "_bucket", stratum, "_i").select(stratum, "_bucket", "_i", "_limit", F.col("_before").alias("_start"))
    digests = keys.join(F.broadcast(buckets), [stratum, "_bucket"]).groupBy(stratum, "_i", "_limit", "_start", "_digest").agg(F.count("*").alias("_n"))
    ends = {(r[stratum], r["_i"]): r for r in at_limit(digests, "_digest", stratum, "_i").collect()}  # one row per limit

    most = max(map(len, limits.values()), default=0)
    after_all = "~"  # sorts behind every digest: a limit that no row reaches
    cuts = [(c, *(ends[c, i]["_digest"] if (c, i) in ends else after_all for i in range(most))) for c in limits]
    names = [f"_cut{i}" for i in range(most)]
    cut = spark.createDataFrame(cuts, ", ".join([f"{stratum} {kind}", *(f"{n} string" for n in names)]))
    placed = df.withColumn("_digest", digest).join(F.broadcast(cut), stratum, "left")
    reached = [F.coalesce((F.col("_digest") >= F.col(n)).cast("int"), F.lit(1)) for n in names]
    result = placed.withColumn(part_col, sum(reached, F.lit(0)))
    shared = {(c, r["_digest"], r["_before"]) for (c, _), r in ends.items() if r["_before"] < r["_limit"]}
    if shared:
        tied = F.broadcast(spark.createDataFrame(sorted(shared, key=str), f"{stratum} {kind}, _digest string, _before long"))
        order = [q(c).asc_nulls_first() for c in tiebreak] or [F.lit(0)]
        rank = F.col("_before") + F.row_number().over(Window.partitionBy(stratum, "_digest").orderBy(*order)) - 1
        bounds = F.broadcast(wanted.groupBy(stratum).agg(F.sort_array(F.collect_list("_limit")).alias("_limits")))
        numbered = placed.join(tied, [stratum, "_digest"]).withColumn("_rank", rank).join(bounds, stratum)
        numbered = numbered.withColumn(part_col, F.size(F.filter("_limits", lambda n: n <= F.col("_rank"))))
        result = result.join(tied, [stratum, "_digest"], "left_anti").unionByName(numbered.select(*result.columns))
    return result.drop("_digest", *names)


def stratified_split(df: DataFrame, label: str, digest: Column, tiebreak: list[str],
                     test_num: int = 15, test_den: int = 100, val_num: int = 3, val_den: int = 17) -> DataFrame:
    """Add ``split`` (train/val/test) with exact class-proportional sizes.

    test takes ceil(test_num/test_den * n) rows; val takes ceil(val_num/val_den * m)
    of the m remaining rows; quotas per class by largest remainder; each class
    gives its first rows in digest order to test, the next ones to val.
    Pass ``val_num=0`` for a two-way split.
    """
    def ends(counts: dict) -> dict:
        n = sum(counts.values())
        t = ceil_div(test_num * n, test_den)
        tq = largest_remainder_quotas(counts, t)
        rest = {c: counts[c] - tq[c] for c in counts}
        m = n - t
        v = ceil_div(val_num * m, val_den) if val_num else 0
        vq = largest_remainder_quotas(rest, v)
        return {c: (tq[c], tq[c] + vq[c]) for c in counts}

    parts = parts_by_rank(df, label, digest, tiebreak, ends)
    return parts.withColumn("split", F.element_at(F.array(*map(F.lit, ("test", "val", "train"))), F.col("_part") + 1)).drop("_part")


def stratified_take(df: DataFrame, label: str, digest: Column, tiebreak: list[str], fraction_num: int, fraction_den: int) -> DataFrame:
    """The first floor(fraction * n) rows in digest order, by class quotas."""
    def ends(counts: dict) -> dict:
        return {c: (n,) for c, n in largest_remainder_quotas(counts, fraction_num * sum(counts.values()) // fraction_den).items()}

    return parts_by_rank(df, label, digest, tiebreak, ends).where("_part = 0").drop("_part")


def round_half_even(x_num: int, x_den: int) -> int:
    """round(x_num / x_den) with ties to even, in exact integer arithmetic."""
    qt, r = divmod(x_num, x_den)
    if 2 * r > x_den or (2 * r == x_den and qt % 2 == 1):
        qt += 1
    return qt


def exact_sample(df: DataFrame, digest: Column, tiebreak: list[str], fraction_num: int = 1,
                 fraction_den: int = 10) -> DataFrame:
    """The first round_half_even(fraction * n) rows in digest order."""
    n = df.count()
    k = round_half_even(fraction_num * n, fraction_den)
    ranked = rank_by_digest(df, digest, tiebreak, None, "_rank")
    return ranked.where(F.col("_rank") < k).drop("_rank")


def class_weights(counts: dict) -> dict:
    """Balanced weights: n / (classes present x class count)."""
    n = sum(counts.values())
    k = len(counts)
    return {c: n / (k * nc) for c, nc in counts.items()}


def global_positions(df: DataFrame, order_cols: list[str], position_col: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """1-based position of every row in ascending ``order_cols`` order (keys must be unique).

    Rows are range-partitioned and sorted within partitions; the in-partition
    index comes from ``monotonically_increasing_id`` right after the sort,
    and per-partition counts (one row per partition) give the offsets. No
    step puts all rows in one task.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *[q(c) for c in order_cols]).sortWithinPartitions(*[q(c) for c in order_cols])
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    tagged = tagged.persist()
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(position_col, (F.col("_off") + F.col("_idx") + 1).cast("long"))
    return out.drop("_mid", "_pid", "_idx", "_off")
