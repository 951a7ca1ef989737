"""URL filters whose block decisions follow redirects and canonical links.

Explicit rules judge the hosts and paths that they name. All addresses of one page (its redirect targets, its declared
canonical address, and its own address without scheme, fragment, tracking parameters, trailing slash or page ending) are
joined to one component, and a block of any of them blocks the others, unless the component also holds an explicitly allowed address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import load
from .graph import connected_components

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_QUERY = r"^[^?#]*\?([^#]*)"
_TRACKING = r"(?i)^(utm_[^=]*|gclid|dclid|gbraid|wbraid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)?(=|$)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A to Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def without_dots(path: Column) -> Column:
    """A path whose '.' and '..' steps are taken."""
    step = lambda taken, name: F.when(name == "..", F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1)))).when(name == ".", taken).otherwise(F.concat(taken, F.array(name)))
    steps = F.split(path, "/")
    return F.when(path.contains("/."), F.array_join(F.aggregate(F.slice(steps, F.lit(2), F.size(steps)), F.array(F.lit("")), step), "/")).otherwise(path)


def address(url: Column) -> Column:
    """The form that all spellings of one page's address share. Its query stays, apart from known tracking parameters."""
    query = F.array_join(F.filter(F.split(F.regexp_extract(url, _QUERY, 1), "&"), lambda p: ~p.rlike(_TRACKING)), "&")
    return F.concat(host_of(url), F.regexp_replace(without_dots(path_of(url)), r"(/index)?(\.html?)?/*$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def target_of(link: Column, url: Column) -> Column:
    """The full URL that a link on the page `url` leads to; null for links that lead to no page, such as mailto:."""
    link = F.regexp_replace(link, "(?i)&(amp|#38|#x26);", "&")
    site, path = F.concat(F.lit("http://"), host_of(url)), path_of(url)
    folder = F.when(path == "", "/").otherwise(F.regexp_replace(path, "[^/]*$", ""))
    return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link).when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
            .when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link)).when(F.startswith(link, F.lit("/")), F.concat(site, link))
            .when(F.startswith(link, F.lit("#")), url).when(F.startswith(link, F.lit("?")), F.concat(site, path, link)).otherwise(F.concat(site, folder, link)))


def matching_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host of `pages` (host) the rules (verdict, rule) that fit it or a domain above it: host, fitting array.

    Only distinct hosts are expanded, so a host with very many pages costs as much as any other.
    """
    hosts = pages.select("host").where(F.col("host") != "").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.where(F.col("rule").isNotNull()).select("verdict", "rule", F.translate(F.substring_index("rule", "/", 1), CAPITALS, SMALL).alias("domain"), F.expr("substr(rule, instr(rule, '/'))").alias("under"))
    return hosts.select("host", F.explode(above).alias("domain")).join(rules, "domain").groupBy("host").agg(F.collect_set(F.struct(F.length("rule").alias("n"), "rule", "verdict", "under")).alias("fitting"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict ('allow' or 'block') of every row of `pages` (page_id, url, html).

    `rules` has verdict and rule (host/path prefix). The longest rule that fits decides; of two equal ones with different
    verdicts, allow. Pages without a rule take the verdict of their component. A null url, or one without ://, has neither
    host nor path nor rule, belongs to no component and is allowed.
    """
    known = address(F.col("url"))
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.when(host_of(F.col("url")) != "", known).alias("address"))
    fits = F.filter("fitting", lambda r: F.startswith(F.col("path"), r["under"]))
    # Structs compare by length first; of equal rules 'block' sorts last, so the order is turned for the verdict.
    best = F.array_max(F.transform(fits, lambda r: F.struct(r["n"], r["rule"], (r["verdict"] == "allow").alias("allow"))))
    judged = judged.join(matching_rules(judged, rules), "host", "left").withColumn("best", best).select("page_id", "host", "path", "address", F.col("best.rule").alias("rule"), F.col("best.allow").alias("allowed"))

    targets = F.array(*[F.regexp_extract(F.coalesce("html", F.lit("")), p, 1) for p in (_CANONICAL, _REFRESH)])
    linked = pages.where(host_of(F.col("url")) != "").select(known.alias("a"), "url", F.explode(targets).alias("to")).where(F.col("to") != "")
    components = connected_components(linked.select("a", address(target_of(F.col("to"), F.col("url"))).alias("b")).where(F.col("b") != ""))

    group = F.coalesce("component", "address").alias("group")
    decided = judged.where(F.col("rule").isNotNull() & F.col("address").isNotNull()).groupBy("address").agg(F.bool_or("allowed").alias("allowed"))
    decided = decided.join(components, decided["address"] == components["node"], "left").select(group, "allowed").groupBy("group").agg(F.bool_or("allowed").alias("spared"))
    judged = judged.join(components, judged["address"] == components["node"], "left").select("page_id", "host", "path", "rule", "allowed", group)
    return judged.join(decided, "group", "left").select("page_id", "host", "path", "rule", F.when(F.coalesce("allowed", "spared", F.lit(True)), "allow").otherwise("block").alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all pages under the standing rules."""
    return judge_urls(load(spark, tables_dir, "pages"), spark.createDataFrame(RULES, "verdict string, rule string"))
