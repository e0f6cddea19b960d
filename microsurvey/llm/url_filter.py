"""URL filters that follow redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import table
from microsurvey.llm.components import connected_components

#: (host, path, verdict) of the crawl's standing rules.
CRAWL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
_CANONICAL = r"(?i)<link\s[^>]*rel=[\"']?canonical\b[^>]*>"
_REFRESH = r"(?i)<meta\s[^>]*http-equiv=[\"']?refresh\b[^>]*>"
_BASE = r"(?i)<base\s[^>]*?href=[\"']?([^\"'\s>]+)"
#: Character references that occur in links, with the ampersand last.
_REFERENCES = [(r"(?i)&(quot|#34|#x22);?", '"'), (r"(?i)&(apos|#39|#x27);", "'"), (r"(?i)&(#47|#x2f);", "/"), (r"(?i)&(amp|#38|#x26);", "&")]
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; empty for null and for a url without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def resolved(target: Column, page: Column) -> Column:
    """``target`` as an absolute url, as a browser reads it on ``page``: other
    hosts, absolute paths, paths from the page's folder (with ``.`` and ``..``),
    queries and fragments."""
    origin = F.regexp_extract(page, r"(?s)^[^/?#]*://[^/?#]*", 0)
    named, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*$", 0)
    folder = F.regexp_extract(url_path(page), r"(?s)^.*/", 0)
    path = F.when(named.startswith("/"), named).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), named))
    query = F.when(rest.startswith("?"), "").otherwise(F.regexp_extract(page, r"(?s)^[^?#]*(\?[^#]*)", 1))
    return (
        F.when(target.rlike(_SCHEME), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(origin, "^[^:]*:", 0), target))
        .when(named == "", F.concat(origin, url_path(page), query, rest))
        .otherwise(F.concat(origin, F.when(path.contains("/."), _without_dots(path)).otherwise(path), rest))
    )


def _without_dots(path: Column) -> Column:
    """The path that is left when each ``..`` has taken back a folder."""
    step = lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(part == ".", done).otherwise(F.concat(done, F.array(part)))
    )
    kept = F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")
    return F.concat(kept, F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def _plain(link: Column) -> Column:
    """A link without the character references of its page."""
    for reference, character in _REFERENCES:
        link = F.regexp_replace(link, reference, character)
    return link


def page_links(pages: DataFrame) -> DataFrame:
    """Rows (url, target) for each canonical link and meta refresh in the
    ``html`` of a page; relative ones start from the page or its base element."""
    html = F.col("html")
    canonical = F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), r"(?i)href=[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), r"(?i)url=[\"']?([^\"'\s>]+)", 1)
    hinted = F.lower(html).contains("canonical") | F.lower(html).contains("http-equiv")
    links = pages.where(F.col("url").isNotNull() & hinted).select("url", _plain(F.regexp_extract(html, _BASE, 1)).alias("base"), F.explode(F.array(_plain(canonical), _plain(refresh))).alias("target"))
    start = F.when(F.col("base") == "", F.col("url")).otherwise(resolved(F.col("base"), F.col("url")))
    found = links.where("target != ''").select("url", "target", start.alias("start")).select("url", resolved(F.col("target"), F.col("start")).alias("target"))
    return found.where(F.col("target").rlike(f"{_SCHEME}//"))


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Rows (url, host, path, rule, verdict), one for each distinct url.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host
    and all subdomains where the url's path starts with the rule's; the longest
    host and path win. A url without a rule takes the verdict of its aliases,
    the urls that ``links`` (url, target) join it to through any chain: allow if
    a rule allows one of them, else block if a rule blocks one, else allow.
    Null urls get no row. Rules and links may be empty and may repeat rows.
    """
    own = urls.where("url is not null").select("url").distinct()
    ends = links.select("url", "target")
    known = own.union(ends.select("url")).union(ends.select("target")).distinct()
    ruled = _ruled(known, rules)
    groups = connected_components(ends, "url", "target").withColumnRenamed("node", "url")
    members = groups.join(ruled, "url")
    passed_on = members.groupBy("component").agg(F.min("verdict").alias("alias_verdict"))  # allow sorts before block
    aliases = groups.join(passed_on, "component").select("url", "alias_verdict")
    out = own.join(ruled, "url", "left").join(aliases, "url", "left")
    verdict = F.coalesce("verdict", "alias_verdict", F.lit("allow"))
    return out.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule", verdict.alias("verdict"))


def _ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The urls that a rule fits, with the longest such rule. Hosts meet rules
    in an equality join on each of their domain suffixes."""
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    hosts = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rules = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), F.col("verdict").alias("says")).distinct()
    fits = hosts.select("url", "path", F.explode(suffixes).alias("suffix")).join(rules, "suffix").where(F.expr("startswith(path, start)"))
    rule = F.concat("suffix", "start")
    best = fits.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), F.col("says"))).alias("best"))
    return best.select("url", F.col("best.rule").alias("rule"), F.col("best.says").alias("verdict"))


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every crawled page by the crawl's rules and by the
    redirects and canonical links that the pages themselves declare."""
    pages = table(spark, folder, "pages")
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    judged = judge_urls(pages, rules, page_links(pages)).select("url", "rule", "verdict")
    host, path = url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    verdict = F.coalesce("verdict", F.lit("allow")).alias("verdict")
    return pages.select("page_id", "url").join(judged, "url", "left").select("page_id", host, path, "rule", verdict)
