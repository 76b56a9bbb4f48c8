"""URL filters: rules on host and path, found by the rarest of the words that they need.

A rule can only fit a URL that has all of the rule's literal words. Each rule is
filed under the one that is rarest among the URLs; a URL's own words
fetch the rules filed under them, and only those run as regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A regular expression on host and path, the whole words it needs (one at least), and what it decides.

    Among the rules that fit a URL the one with the highest rank decides; `name` breaks ties.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains, and for paths that start like the rule's. Longer rules win."""
    host, slash, path = site.partition("/")
    words = re.findall("[a-z0-9]+", host.lower()) + re.findall("[a-z0-9]+(?![a-z0-9]*$)", path.lower())
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(words), len(site))


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)
#: Hosts and paths of pages that are no prose: link farms, shops' baskets, sign-in forms, gambling and adult sites.
#: Rules of one name are alternatives that need different words.
PATTERN_RULES = (
    Rule("link farm", "block", r"(?i)^[^/]*\b(spam|link)-farm\b", ("farm",)),
    *(Rule("link farm", "block", rf"(?i)^[^/]*\b{word}\b", (word,)) for word in ("spamfarm", "linkfarm")),
    Rule("gambling", "block", r"(?i)^[^/]*\bcasino\b", ("casino",)),
    Rule("adult", "block", r"(?i)^[^/]*\bporn\b", ("porn",)),
    *(Rule("basket", "block", rf"(?i)/{shop}/(cart|basket)(/|$)", (shop,)) for shop in ("shop", "store")),
    Rule("sign-in", "block", r"(?i)/(account|user)/login(/|$)", ("login",)),
)
DEFAULT_VERDICT = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path as it is; both empty for a null or a text without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def words_of(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit("[a-z0-9]+"), F.lit(0)))


def _table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    rows = [F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
                     F.lit(r.rank).alias("rank"), F.array(*map(F.lit, r.words)).cast("array<string>").alias("words")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge(spark: SparkSession, pages: DataFrame, rules: tuple[Rule, ...], url: str = "url") -> DataFrame:
    """Per row of `pages`: `page` (all its columns), host, path, and `rule`, a struct of the deciding rule or null.

    Equal addresses are judged once, so a very frequent one costs no more than any other.
    """
    host, path = host_and_path(F.col(url))
    named = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    addresses = named.select(F.concat("host", "path").alias("address")).distinct()
    words = addresses.select("address", F.explode(words_of(F.col("address"))).alias("word"))
    needed = _table(spark, rules).select("*", F.explode("words").alias("word"))
    frequency = words.join(needed.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("n"))
    index = (needed.join(frequency, "word", "left").groupBy("name", "verdict", "pattern", "rank")
             .agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word")))
    fetched = words.join(index, "word")
    best = fetched.where(F.regexp_like("address", F.col("pattern"))).groupBy("address").agg(
        F.max(F.struct("rank", "name", "verdict")).alias("rule"))
    return named.join(best, F.concat("host", "path") == best["address"], "left").select("page", "host", "path", "rule")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, path, the site rule that decides, and the verdict: the site rule's, else the patterns'."""
    judged = judge(spark, read_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES + PATTERN_RULES)
    return judged.select("page.page_id", "host", "path", F.when(F.col("rule.rank") > 0, F.col("rule.name")).alias("rule"),
                         F.coalesce("rule.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
                         F.when(F.col("rule.rank") == 0, F.col("rule.name")).alias("pattern_rule"))
