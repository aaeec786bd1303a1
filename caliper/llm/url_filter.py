"""URL block lists that see through redirects.

Rules name a host with its subdomains and a path prefix; the longest fitting rule decides. URLs
that redirect or name a canonical address are aliases of one page: a URL that no rule fits is
blocked if a rule blocks any of its aliases. An explicit allow rule always holds for its own URLs.

Null URLs, and URLs without ``://``, have an empty host and path and are allowed. Result columns
replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caliper.llm.components import connected_components
from caliper.llm.storage import stored

BROADCAST_RULES = 100_000
"""A rule table with at most so many rows is sent to every task."""

_PARTS = r"(?s)^(.*?://)([^/?#]*)([^?#]*)([^#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 2), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit(""))


def address(url: Column) -> Column:
    """The URL without fragment and with its host in lower case; null where there is no ``://``."""
    found = F.concat(F.regexp_extract(url, _PARTS, 1), host(url), path(url), F.regexp_extract(url, _PARTS, 4))
    return F.when(url.contains("://"), found)


def _without_dots(url_path: Column) -> Column:
    """A path with its steps ``.`` and ``..`` carried out."""
    steps = F.split(F.regexp_replace(url_path, "^/", ""), "/")
    step = lambda done, s: (F.when(s == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
                            .when(s == ".", done).otherwise(F.concat(done, F.array(s))))
    found = F.aggregate(steps, F.array().cast("array<string>"), step)
    found = F.when(F.element_at(steps, -1).isin(".", ".."), F.concat(found, F.array(F.lit("")))).otherwise(found)
    return F.concat(F.lit("/"), F.array_join(found, "/"))


def resolved(link: Column, url: Column) -> Column:
    """The address that a link on the page ``url`` leads to, whether it is absolute or relative."""
    scheme = F.regexp_extract(url, _PARTS, 1)
    root, query = F.concat(scheme, host(url)), F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    target = F.regexp_extract(link, r"(?s)^([^?#]*)", 1)
    folder = F.regexp_replace(path(url), r"[^/]*$", "")
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(F.regexp_replace(scheme, "//$", ""), link))
            .when(target.startswith("/"), F.concat(root, _without_dots(target), query))
            .when(target != "", F.concat(root, _without_dots(F.concat(folder, target)), query))
            .when(link.startswith("?"), F.concat(root, path(url), link)).otherwise(url))


def canonical_links(pages: DataFrame) -> DataFrame:
    """Rows (from_url, to_url) for pages whose HTML names a canonical address."""
    tag = F.regexp_extract("html", r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    link = F.regexp_extract(tag, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    return (pages.where(F.lower("html").contains("canonical"))
            .select(F.col("url").alias("from_url"), F.replace(link, F.lit("&amp;"), F.lit("&")).alias("link")).where("link <> ''")
            .select("from_url", resolved(F.col("link"), F.col("from_url")).alias("to_url")))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows (address, rule, verdict): the longest rule that fits each address, if any.

    urls: address; rules: rule, written as host/path, and verdict.
    """
    table = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("suffix"),
                         F.expr("substring(rule, instr(rule, '/'))").alias("prefix"))
    if rules.count() <= BROADCAST_RULES:
        table = F.broadcast(table)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (urls.select("address", host(F.col("address")).alias("host"), path(F.col("address")).alias("path"))
               .select("address", "path", F.explode(suffixes).alias("suffix")).join(table, "suffix")
               .where(F.expr("startswith(path, prefix)")))
    longest = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    return fitting.groupBy("address").agg(longest).select("address", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, redirects: DataFrame) -> DataFrame:
    """``pages`` with host, path, the fitting rule or null, and the verdict, allow or block.

    redirects: from_url, to_url. Canonical links are read from the pages' own HTML.
    """
    links = (redirects.select("from_url", "to_url").unionByName(canonical_links(pages))
             .select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")).dropna())
    links = stored(links)
    known = (pages.select(address(F.col("url")).alias("address")).union(links.select("a")).union(links.select("b"))
             .dropna().distinct())
    ruled = stored(matching_rules(known, rules))
    aliases = connected_components(links)
    aliases = stored(aliases.unionByName(aliases.select(F.col("component").alias("node"), "component").distinct()))
    blocked = stored(aliases.join(ruled.where("verdict = 'block'"), aliases["node"] == ruled["address"]).select("component").distinct())
    by_alias = aliases.join(blocked, "component").select(F.col("node").alias("address"), F.lit("block").alias("alias_verdict"))
    verdicts = stored(ruled.join(by_alias, "address", "full").select(
        "address", "rule", F.coalesce("verdict", "alias_verdict").alias("verdict")))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*kept).withColumn("__address", address(F.col("url")))
            .join(verdicts.withColumnRenamed("address", "__address"), "__address", "left")
            .select(*kept, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", F.lit("allow")).alias("verdict")))
