"""URL filters: block and allow rules on host and path, carried over to a page's aliases.

A rule fits its host with all subdomains, and the paths that start with its own. The longest
fitting rule judges a URL. URLs that no rule fits take the decision of their aliases: pages
that redirects and canonical links join, directly or through others. Among aliases, an allow
rule outranks a block rule; without either a URL is allowed.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.common import materialized, read_table, text_or_empty
from starflow.llm.graph import connected_components


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host, its subdomains, and paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
# Query parameters that only say where a visitor came from.
TRACKING = r"(?:utm_\w+|ref|fbclid|gclid)=[^&]*"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(text_or_empty(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def page_key(url: Column) -> Column:
    """A URL without what doesn't change the page: scheme, fragment, tracking and a last slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), TRACKING, "")
    query = F.regexp_replace(F.regexp_replace(query, "&+", "&"), "^&|&$", "")
    key = F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(url.contains("://"), key)


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; NULL if none does."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.text), r.verdict == "allow")):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        best = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(best)
    return best


def resolve(url: str | None, base: str | None, target: str) -> str | None:
    """The address a link target names on the page ``url``, whose base element says ``base``; NULL if it names none."""
    try:
        return urljoin(urljoin(url or "", html.unescape(base or "")), html.unescape(target))
    except ValueError:
        return None


@F.pandas_udf(T.StringType())
def _resolved(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for urls, bases, targets in parts:
        yield pd.Series([resolve(*p) for p in zip(urls, bases, targets, strict=True)], dtype=object)


def declared_links(pages: DataFrame) -> DataFrame:
    """The redirects and canonical links that pages (url, html) declare: columns url, target.

    Relative targets are resolved against the page's url, or its base element if it has one.
    """
    page = F.col("html")
    found = F.array(
        F.when(F.lower(page).contains("canonical"), F.regexp_extract(page, _CANONICAL, 1)),
        F.when(F.lower(page).contains("refresh"), F.regexp_extract(page, _REFRESH, 1)),
    )
    targets = F.filter(found, lambda t: t != "")
    declared = pages.select("url", "html", targets.alias("targets")).where(F.size("targets") > 0)
    links = declared.select("url", F.regexp_extract("html", _BASE, 1).alias("base"), F.explode("targets").alias("target"))
    return links.select("url", _resolved("url", "base", "target").alias("target")).where("target like '%://%'")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    ``links`` (url, target) are redirects and canonical links; URLs in them need not be
    pages. URLs that differ only in scheme, fragment, tracking or a last slash are the same
    page. A NULL url or one without ``://`` has an empty host and path and no alias.
    """
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), page_key(url).alias("key")).withColumn(
        "best", best_rule(F.col("host"), F.col("path"), rules)
    )
    ends = links.select(url.alias("from"), F.col("target").alias("to"), page_key(url).alias("a"), page_key(F.col("target")).alias("b"))
    ends = materialized(ends.where("a is not null and b is not null").distinct())
    edges = ends.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    linked = connected_components(edges)
    urls = ends.select(F.col("from").alias("url"), "a").union(ends.select("to", "b"))
    member = urls.select(F.xxhash64("a").alias("node"), best_rule(host_of(url), path_of(url), rules)["verdict"].alias("v"))
    # A page linked only to another form of its own URL is in no edge, and a component of its own.
    placed = member.distinct().join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = placed.where("v is not null").groupBy("component").agg(F.min("v").alias("alias_verdict"))
    aliases = placed.select("node", "component").distinct().join(known, "component").select("node", "alias_verdict")
    return judged.join(aliases, F.xxhash64("key") == F.col("node"), "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every crawled page's URL by ``RULES`` and by the links that the pages declare."""
    pages = read_table(spark, source_dir, "pages")
    return judge_urls(pages.select("page_id", "url"), declared_links(pages.select("url", "html")), RULES)
