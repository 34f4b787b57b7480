"""Judging page addresses by site rules, words and filter lists.

Every rule is a regular expression with the literal tokens that any match contains.  Rules are
filed under their rarest token, by the frequency of tokens in the addresses at hand; an
address fetches the rules filed under its own tokens, and only those are run against it.
Rules that promise no token are run against every address.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import checkpointed

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """``pattern`` is searched in host + path; of the rules that fit, the one of highest rank wins.

    ``name`` is reported for site rules and null for others.  ``tokens`` are whole words of any address that fits.
    """

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    name: str | None
    rank: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains and a path prefix, written like ``example.org/news/``."""
    host, slash, path = site.partition("/")
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"
    return Rule(pattern, tuple(tokens_of(host)), verdict, site, 1000 + len(site))


def word_rule(words: str) -> Rule:
    """Blocks hosts that contain these words, joined by hyphens, as a part of their own."""
    return Rule(rf"^(?:[^/]*[.-])?{re.escape(words)}(?:[.-]|/|$)", tuple(tokens_of(words)), BLOCK, None, len(words))


def tokens_of(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def filter_rule(line: str) -> Rule | None:
    """A rule from a line of a filter list in the syntax of ad blockers.

    ``||`` stands for the start of a host or subdomain, ``|`` for the start or end of the address, ``*`` for
    any text, ``^`` for a separator or the end; ``@@`` starts an exception, which wins over all blocking
    lines, and ``/.../`` holds a regular expression.  Host and path are matched, whatever their case.
    Comments, lines for parts of pages and lines with options other than ``document`` or ``all`` say
    nothing about whole pages: None.
    """
    body = line.strip()
    if not body or body[0] in "![" or re.search("#[@?$]*#", body):
        return None
    exception = body.startswith("@@")
    body = body.removeprefix("@@")
    verdict, rank = (ALLOW, 900) if exception else (BLOCK, 0)
    if re.fullmatch("/.+/", body):
        return Rule("(?i)" + body[1:-1], (), verdict, None, rank)
    body, _, options = body.partition("$")
    if options and not set(options.split(",")) <= {"document", "doc", "all"}:
        return None
    subdomain = body.startswith("||")
    scheme = re.match(r"\|?[a-z*]*://", body)
    start = subdomain or scheme is not None or body.startswith("|")
    end = body.endswith("|")
    body = (body[scheme.end():] if scheme else body.lstrip("|")).removesuffix("|").lower()
    if not body.strip("*"):
        return None
    signs = {"*": ".*", "^": "(?:[^a-z0-9_.%-]|$)"}
    pattern = "".join(signs.get(sign) or re.escape(sign) for sign in body)
    before = r"^(?:[^/]*\.)?" if subdomain else "^" if start else ""
    # A word at an open end, or beside a star, may be part of a longer one.
    closed = ("^" if start else "*") + body + ("^" if end else "*")
    tokens = re.findall("(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", closed)
    return Rule("(?i)" + before + pattern + ("$" if end else ""), tuple(tokens), verdict, None, rank)


def filter_rules(lines: Iterable[str]) -> list[Rule]:
    """The rules of a filter list that are about whole pages."""
    return [rule for rule in map(filter_rule, lines) if rule]


SITE_RULES = [
    site_rule(ALLOW, "org/"), site_rule(BLOCK, "example.org/es/"), site_rule(BLOCK, "example.org/en/1"),
    site_rule(ALLOW, "com/fr/"), site_rule(BLOCK, "com/de/"),
]
# Words in the names of advertising, gambling, adult, pill-selling and link-farm hosts.
WORD_RULES = [word_rule(words) for words in (
    "ads", "adult", "casino", "cheap-pills", "free-bets", "porn", "spam-farm", "viagra", "xxx")]
# Pages of any site that hold forms, accounts or lists instead of text, and hosts that serve adverts and counters.
FILTERS = """
/cgi-bin/*
/wp-admin/*
/wp-login.php
/xmlrpc.php
/login^
/logout^
/signin^
/signup^
/register^
/lost-password^
/my-account^
/cart^
/basket^
/checkout^
/wishlist^
/unsubscribe^
||adserver.*^
||doubleclick.net^
||google-analytics.com^
||googlesyndication.com^
||googletagmanager.com^
||scorecardresearch.com^
||taboola.com^
||outbrain.com^
"""


def host_of(url: Column) -> Column:
    """The host after the first ``://``, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(urls: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``urls`` with the columns host, path, rule and verdict.

    An address that no rule fits is allowed; so is a null one.  A column of one of these names
    is replaced.  Equal host and path are judged once.  ``rules`` is a list the caller holds
    in memory, so its table is small enough to broadcast.
    """
    spark = urls.sparkSession
    kept = [name for name in urls.columns if name not in ("host", "path", "rule", "verdict")]
    parsed = urls.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    pages = parsed.select("host", "path").distinct()
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat_ws(" ", "host", "path")), F.lit("([a-z0-9]+)"), 1))
    if not all(rule.tokens for rule in rules):
        words = F.concat(words, F.array(F.lit("")))  # the token of rules that have none
    found = pages.select("host", "path", F.explode(words).alias("token"))

    table = spark.createDataFrame(
        [(k, *rule._replace(tokens=rule.tokens or ("",))) for k, rule in enumerate(rules)],
        "id int, pattern string, tokens array<string>, verdict string, name string, rank int")
    listed = table.select("id", F.explode("tokens").alias("token"))
    frequency = found.join(F.broadcast(listed.select("token").distinct()), "token", "left_semi").groupBy("token").count()
    rarest = (
        listed.join(frequency, "token", "left")
        .groupBy("id").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("rarest"))
        .select("id", F.col("rarest.token").alias("token")))
    index = checkpointed(table.join(rarest, "id").drop("tokens"))

    best = (
        found.join(F.broadcast(index), "token")
        .where(F.expr("concat(host, path) rlike pattern"))
        .groupBy("host", "path").agg(F.max(F.struct("rank", "id", "name", "verdict")).alias("best")))
    return parsed.join(best, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict; site rules come before filters and words."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge(pages, SITE_RULES + WORD_RULES + filter_rules(FILTERS.splitlines())).select("page_id", "host", "path", "rule", "verdict")
