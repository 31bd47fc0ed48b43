"""Allow or block URLs using rule lists of any size. No Python code runs on the executors.

Each rule is converted to a regular expression and indexed by a token that every matching URL must contain, choosing the
least frequent such token among the URLs. URLs are joined to candidate rules on token, so only the candidates'
expressions are evaluated.

There are two kinds of rule.

- A `site` rule, such as `example.net/en/`, matches its host and all subdomains if the path starts with the rule's path.
- A `pattern` rule, such as `^casino^`, matches anywhere in the host, path and query, ignoring ASCII case.
  `*` matches any text, and `^` matches one character other than a-z and 0-9, or the start or end.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions import ColumnOrName
from kickstand.llm.corpus import materialize
from kickstand.operators.frames import create_small_df
from kickstand.operators.salting import bloom_prefilter, lookup_join

Verdict = Literal["allow", "block"]

# Keywords that indicate gambling, pharmacy spam, adult and advertising sites.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "ads",
    "adserver",
)
SPAM_PATTERNS: dict[str, Verdict] = {f"^{word}^": "block" for word in SPAM_WORDS}

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN = "[a-z0-9]++"
# Fallback index key for rules without a complete token. It is appended to every URL's tokens.
_ANY_TOKEN = ""


def build_rule_table(
    spark: SparkSession, sites: Mapping[str, Verdict], patterns: Mapping[str, Verdict]
) -> DataFrame:
    """Build a rules DataFrame for `classify_urls` from mappings. Large rule lists can be read from files instead."""
    rows = [("site", *rule) for rule in sites.items()] + [
        ("pattern", *rule) for rule in patterns.items()
    ]
    return create_small_df(spark, rows, "kind string, rule string, verdict string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: Verdict = "allow"
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, the site `rule` and `pattern` matching its `url`, and `verdict`.

    `rules` has the columns `kind`, `rule` and `verdict`. The longest match of each kind is used; ties prefer `block`,
    then the lexicographically greater rule. The verdict comes from the site rule, then the pattern, then `default`.

    The host follows the first `://`, up to `/`, `?` or `#`, with ASCII letters lowercased. A null URL or one without
    `://` has an empty host and path. Duplicate rows and rows with a null id are each classified. Rules that are empty,
    contain a null or have an unknown kind or verdict are ignored. Empty `pages` returns no rows. Other columns are not
    read.
    """
    host, path, query = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL, group)
        for group in (1, 2, 3)
    )
    parsed = pages.select(
        "page_id", _lower(host).alias("host"), path.alias("path"), query.alias("query")
    )
    page_addresses = materialize(
        parsed.withColumn("address", F.concat("host", "path", "query")).drop("query")
    )

    address_tokens = F.array_distinct(
        F.regexp_extract_all(_lower("address"), F.lit(_TOKEN), 0)
    )
    addresses = page_addresses.select("address").distinct()
    tokens = addresses.withColumn(
        "token", F.explode(F.array_append(address_tokens, _ANY_TOKEN))
    )
    rule_index = materialize(index_rules(rules, tokens))
    candidates = lookup_join(
        bloom_prefilter(tokens, rule_index, "token"), rule_index, "token"
    )

    is_site = F.col("kind") == "site"
    match_target = F.when(is_site, F.substring_index("address", "?", 1)).otherwise(
        _lower("address")
    )
    priority = F.struct(F.length("rule"), "verdict", "rule")
    matches = candidates.filter(F.regexp_like(match_target, F.col("regex"))).groupBy(
        "address"
    )
    best_matches = matches.agg(
        F.max(F.when(is_site, priority)).alias("site"),
        F.max(F.when(~is_site, priority)).alias("pattern"),
    )
    return lookup_join(
        page_addresses, materialize(best_matches), "address", "left"
    ).select(
        "page_id",
        "host",
        "path",
        F.col("site.rule").alias("rule"),
        F.coalesce("site.verdict", "pattern.verdict", F.lit(default)).alias("verdict"),
        F.col("pattern.rule").alias("pattern"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct valid rule with its `regex`, indexed by its least frequent `token` in `url_tokens`."""
    valid_rules = rules.select("kind", "rule", "verdict").filter(
        F.col("kind").isin("site", "pattern")
        & F.col("verdict").isin("allow", "block")
        & (F.col("rule") != "")
    )
    is_site = F.col("kind") == "site"
    # Skip tokens at an unanchored end of a rule or next to a wildcard, since they may match only part of a URL token.
    token_regex = F.when(is_site, f"{_TOKEN}(?!\\z)").otherwise(
        f"(?<=[^a-z0-9*]){_TOKEN}(?=[^*])"
    )
    rule_tokens = valid_rules.withColumn(
        "token", F.explode_outer(F.regexp_extract_all(_lower("rule"), token_regex, 0))
    )
    rule_tokens = rule_tokens.fillna({"token": _ANY_TOKEN})

    counts = materialize(
        bloom_prefilter(url_tokens.select("token"), rule_tokens, "token")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    tokens_by_rule = lookup_join(rule_tokens, counts, "token", "left").groupBy(
        "kind", "rule", "verdict"
    )
    regex = F.when(is_site, _site_regex("rule")).otherwise(_pattern_regex("rule"))
    return tokens_by_rule.agg(F.min_by("token", sort_key).alias("token")).withColumn(
        "regex", regex
    )


def _site_regex(rule_col: str) -> Column:
    host, path = (
        F.regexp_extract(rule_col, "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    return F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(_lower(host)),
        F.lit("(?![^/])"),
        _escape_regex(path),
    )


def _pattern_regex(rule_col: str) -> Column:
    regex = F.replace(_escape_regex(_lower(rule_col)), F.lit(r"\*"), F.lit(".*"))
    return F.concat(
        F.lit("(?s)"), F.replace(regex, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9]|\A|\z)"))
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _lower(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
