"""Classify URLs with curated site rules, falling back to association rules mined from labelled URLs.

FP-growth generates candidate itemsets of tokens that are frequent among bad URLs. Each candidate is counted over all
labelled URLs and becomes a rule if it meets the support and confidence thresholds and no proper subset is already a
rule. Rules are indexed by their rarest token, so a URL is checked only against rules that it could match.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playmart.llm.rule_search import find_candidate_rules
from playmart.llm.tables import ascii_lower
from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.numbering import with_row_number
from playmart.session import materialize

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class SiteRule(NamedTuple):
    """An allow or block rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Return the host (ASCII-lowercased), path and query string. All are empty if the URL is null or has no `://`."""
    host, path, query = (
        regexp_extract(coalesce(url.cast("string"), lit("")), URL_PARTS_PATTERN, i)
        for i in (1, 2, 3)
    )
    return ascii_lower(host), path, query


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct tokens, prefixed by component, such as `host:casino`. Numbers are normalized to 0."""

    def tokenize_part(name: str, part: Column) -> Column:
        words = regexp_extract_all(
            regexp_replace(lower(part), "[0-9]+", "0"), lit(r"[\p{L}0]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(
        concat(*map(tokenize_part, ("host", "path", "query"), split_url(url)))
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_examples: int = 10,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine blocking rules from rows of `url` and `bad`.

    Each rule has sorted `tokens`, the rarest of them as `anchor`, `support` and `confidence`. It must hold for at least
    a `min_support` fraction of the labelled rows and for at least `min_examples` rows.

    A URL with n tokens has 2 ** n itemsets, so three optimizations prune the search without losing any rule. A token
    that is a rule by itself is excluded from larger itemsets. Tokens that occur in exactly the same URLs are
    equivalent, so they are mined as one item. Where long URLs are common, an itemset is pruned as soon as no extension
    can reach `min_confidence`.

    Rows with a null label are ignored, duplicate rows are each counted, and empty input produces no rules.
    """
    tokenized = labelled_urls.filter(col("bad").isNotNull()).select(
        tokenize_url(col("url")).alias("tokens"), "bad"
    )
    grouped = tokenized.groupBy("tokens").agg(
        count("*").alias("seen"), count_if("bad").alias("bad")
    )
    baskets = materialize(grouped.withColumn("basket", monotonically_increasing_id()))
    min_count = max(
        min_examples, min_support * (baskets.agg(F.sum("seen")).first()[0] or 0), 1
    )
    support = F.sum("bad").alias("support")
    confidence = (F.sum("bad") / F.sum("seen")).alias("confidence")

    postings = baskets.select("basket", "seen", "bad", explode("tokens").alias("token"))
    postings_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "basket")) for seed in (0, 1))
    ).alias("places")
    token_stats = postings.groupBy("token").agg(
        F.sum("seen").alias("holders"), support, confidence, postings_hash
    )
    frequent_tokens = materialize(token_stats.filter(col("support") >= min_count))
    is_confident = col("confidence") >= min_confidence
    equivalent_tokens = collect_list(struct("holders", "token")).alias("alike")
    token_groups = (
        frequent_tokens.filter(~is_confident)
        .groupBy("holders", "places")
        .agg(F.min("token").alias("token"), equivalent_tokens)
    )
    items = materialize(
        with_row_number(
            materialize(token_groups.drop("places")), "item", ["holders", "token"]
        )
    )

    item_postings = lookup_join(postings, items.select("token", "item"), ["token"])
    encoded_baskets = item_postings.groupBy("basket", "seen", "bad").agg(
        collect_list("item").alias("items")
    )
    candidate_items = find_candidate_rules(
        encoded_baskets, min_count, min_confidence
    ).withColumn("item", explode("items"))
    decoded_candidates = (
        lookup_join(candidate_items, items.drop("alike"), ["item"])
        .groupBy("items")
        .agg(
            sort_array(collect_list("token")).alias("rule"),
            min_by("token", "item").alias("anchor"),
        )
    )
    candidates = materialize(decoded_candidates.drop("items"))

    candidate_stats = (
        _match_rules(baskets, candidates)
        .groupBy("rule", "anchor")
        .agg(support, confidence)
    )
    rules = materialize(
        candidate_stats.filter((col("support") >= min_count) & is_confident)
    )
    itemsets = rules.withColumnRenamed("rule", "tokens")
    redundant_rules = _match_rules(
        itemsets.select("tokens"), rules.select("rule", "anchor")
    ).filter("size(rule) < size(tokens)")
    single_token_rules = frequent_tokens.filter(is_confident).selectExpr(
        "array(token) AS tokens", "token AS anchor", "support", "confidence"
    )
    return materialize(
        single_token_rules.unionByName(
            _expand_rules(itemsets.join(redundant_rules, "tokens", "left_anti"), items)
        )
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, site `rule`, `verdict` and best matching `mined_rule`.

    The longest matching site rule takes precedence, and block wins ties. If no site rule matches, a page is blocked
    when it matches any of `mined_rules`. A null or malformed `url` has an empty host and path and is allowed. Long URLs
    are not truncated. Duplicate rows and rows with a null id each get a result, and empty input produces empty output.
    """
    urls = pages.select(
        "page_id", coalesce(col("url").cast("string"), lit("")).alias("url")
    )
    rules = mined_rules.select(
        col("tokens").alias("rule"), "anchor", "confidence", "support"
    )
    matches = _match_rules(
        urls.select("url", tokenize_url(col("url")).alias("tokens")), rules
    )
    best_matches = materialize(
        matches.groupBy("url").agg(
            F.max(struct("confidence", "support", "rule")).alias("best")
        )
    )

    host, path, _ = split_url(col("url"))
    parsed = skew_join(urls, best_matches, ["url"], "left").select(
        "page_id", host.alias("host"), path.alias("path"), "best"
    )
    site_match = _match_longest_site_rule(col("host"), col("path"), site_rules)
    return parsed.select(
        "page_id",
        "host",
        "path",
        site_match["rule"].alias("rule"),
        coalesce(
            site_match["verdict"],
            when(col("best").isNull(), "allow").otherwise("block"),
        ).alias("verdict"),
        array_join("best.rule", " ").alias("mined_rule"),
        col("best.confidence").alias("confidence"),
    )


def _expand_rules(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its items' equivalent tokens (the `alike` column)."""

    def extend_combinations(acc: Column, equivalent_tokens: Column) -> Column:
        return flatten(
            transform(
                acc,
                lambda prefix: transform(
                    equivalent_tokens, lambda token: array_append(prefix, token)
                ),
            )
        )

    rule_items = lookup_join(
        rules.withColumn("token", explode("tokens")), items, ["token"]
    )
    rule_options = rule_items.groupBy("tokens", "support", "confidence").agg(
        collect_list("alike").alias("options")
    )
    initial_value = array(array()).cast(
        "array<array<struct<holders: long, token: string>>>"
    )
    combinations = rule_options.withColumn(
        "choice", explode(aggregate("options", initial_value, extend_combinations))
    )
    return combinations.selectExpr(
        "sort_array(choice.token) AS tokens",
        "array_min(choice).token AS anchor",
        "support",
        "confidence",
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of `df` to every `rule` that is a subset of its `tokens`."""
    candidates = lookup_join(
        df.withColumn("anchor", explode("tokens")), rules, ["anchor"]
    )
    return candidates.filter(size(array_except("rule", "tokens")) == 0)


def _match_longest_site_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    def match_rule(rule: SiteRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
