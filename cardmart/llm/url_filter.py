"""Filter URLs with curated site rules and mined association rules, using only built-in Spark functions.

FP-growth finds frequent token itemsets in blocked URLs. Itemsets with enough support and confidence over all labelled
URLs become rules, as in Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining" (1998). An inverted
index keys each rule by its rarest token, so a URL is only compared with rules it could match.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.columns import text_or_empty
from cardmart.workspace import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MAX_BROADCAST_ROWS = 500_000

# Host keywords that indicate advertising, gambling, pornography, drug sales or spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


class SiteRule(NamedTuple):
    """Rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: str | Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase its ASCII letters.

    Returns an empty string if the URL is null or has no `://`.
    """
    return F.translate(
        F.regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 1),
        UPPER_CASE,
        UPPER_CASE.lower(),
    )


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 2)


def url_tokens(host: Column, path: Column) -> Column:
    """Return the distinct host and path tokens, such as `host:casino` and `path:en`. Numbers are excluded."""

    def tokenize(component: Column, prefix: str) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_union(tokenize(host, "host"), tokenize(path, "path"))


def label_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    *,
    url: str = "url",
    host_words: Collection[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Generate heuristic labels (`url`, `blocked`) for rule mining when no manual labels are available.

    A URL is labelled blocked if a site rule blocks it or its host tokens include one of `host_words`.
    """
    parsed = _parse_urls(pages.select(F.col(url).alias("url")), site_rules)
    has_blocked_word = F.arrays_overlap(
        "tokens", F.lit([f"host:{word}" for word in host_words]).cast("array<string>")
    )
    return parsed.select(
        "url",
        (F.col("site.verdict").eqNullSafe(BLOCK) | has_blocked_word).alias("blocked"),
    )


def mine_rules(
    labelled_urls: DataFrame,
    *,
    url: str = "url",
    blocked: str = "blocked",
    min_support: float = 0.002,
    min_count: int = 3,
    min_confidence: float = 0.95,
    basket_size: int = 8,
) -> DataFrame:
    """Mine blocking rules: `tokens`, `support` (matching blocked URLs) and `confidence` (support / all matching URLs).

    A rule must match at least `min_count` blocked URLs and a `min_support` fraction of them, and must not contain a
    shorter rule. It must also have the highest confidence for at least one blocked URL, which prunes tokens that only
    co-occur with a predictive one. Rows with a null label are ignored, and duplicate rows are all counted. If there
    are no blocked URLs, the result is empty.

    FP-growth enumerates every subset of a frequent basket, which is intractable for a repeated URL with many tokens.
    Baskets with more than `basket_size` frequent tokens use a level-wise search instead. This threshold does not
    affect the resulting rules.
    """
    urls = labelled_urls.select(
        F.col(url).alias("url"), F.col(blocked).cast("boolean").alias("blocked")
    )
    count_aggs = F.count_if("blocked").alias("support"), F.count("*").alias("urls")
    token_sets = (
        _parse_urls(urls.dropna(subset="blocked"), ())
        .groupBy("tokens")
        .agg(*count_aggs)
    )
    token_sets = materialize(
        token_sets.withColumn("basket", F.xxhash64("tokens")), "url-tokens"
    )
    blocked_sets = token_sets.where("support > 0")
    min_support_count = max(
        min_support * (blocked_sets.agg(F.sum("support")).first()[0] or 0), min_count
    )
    confidence = F.col("support") / F.col("urls")
    is_frequent = F.col("support") >= min_support_count
    is_confident = confidence >= min_confidence

    frequent_tokens = (
        _explode_tokens(token_sets)
        .groupBy("token")
        .agg(*_support_aggregates(), F.bit_xor("basket").alias("cover"))
    )
    frequent_tokens = materialize(
        frequent_tokens.where(is_frequent), "frequent-url-tokens"
    )
    baskets = materialize(
        _restrict_token_sets(blocked_sets, frequent_tokens), "url-baskets"
    )
    is_short = F.size("tokens") <= basket_size
    long_basket_tokens = frequent_tokens.join(
        _explode_tokens(baskets.where(~is_short)).select("token").distinct(), "token"
    )
    levelwise_itemsets = _grow_confident_itemsets(
        token_sets,
        materialize(long_basket_tokens, "long-url-tokens"),
        is_frequent,
        is_confident,
    )
    itemsets = reduce(
        DataFrame.union,
        levelwise_itemsets,
        _mine_frequent_itemsets(baskets.where(is_short), min_support_count),
    )
    candidates = materialize(
        _sort_tokens_by_frequency(itemsets, frequent_tokens), "url-combinations"
    )

    rule_counts = (
        _join_matching_rules(token_sets, candidates)
        .groupBy(F.col("rule.tokens").alias("tokens"))
        .agg(*_support_aggregates())
    )
    confident_rules = rule_counts.where(is_frequent & is_confident).select(
        "tokens", "support", confidence.alias("confidence")
    )
    return materialize(
        _prune_rules(materialize(confident_rules, "confident-url-rules"), blocked_sets),
        "url-rules",
    )


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    mined_rules: DataFrame,
    *,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Classify each page, returning `key`, `host`, `path`, `rule`, `verdict`, `mined_rule` and its `confidence`.

    `rule` is the longest matching site rule (the first listed on a tie) and determines the verdict. If no site rule
    matches, the page is blocked when a mined rule does. `mined_rule` is the highest-confidence match, with ties broken
    by support and then by tokens, both descending.

    Null, empty and malformed URLs get an empty host and path and are allowed. All tokens are matched regardless of URL
    length. Rows are deduplicated on key, host and path, null keys are retained, and empty input returns an empty
    result. Other input columns are ignored and cannot cause name collisions.
    """
    parsed = _parse_urls(
        pages.select(F.col(key).alias("key"), F.col(url).alias("url")), site_rules
    )
    rule_priority = F.when(
        F.col("rule").isNotNull(),
        F.struct("rule.confidence", "rule.support", "rule.tokens"),
    )
    # Always keep a URL's first token and attach the URL fields only to it, to avoid copying them for every rule match.
    is_first_token = F.coalesce("place", F.lit(0)) == 0
    page = F.when(is_first_token, F.struct("host", "path", "site"))
    best_matches = (
        _join_matching_rules(
            parsed.withColumn("address", F.xxhash64("host", "path")),
            mined_rules,
            "left",
        )
        .where(is_first_token | F.col("rule").isNotNull())
        .select("key", "address", page.alias("page"), rule_priority.alias("strength"))
        .groupBy("key", "address")
        .agg(
            F.first("page", ignorenulls=True).alias("page"),
            F.max("strength").alias("best"),
        )
        .select("key", "page.*", "best")
    )
    return best_matches.select(
        F.col("key").alias(key),
        "host",
        "path",
        "site.rule",
        F.coalesce(
            "site.verdict", F.when(F.col("best").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        F.array_join("best.tokens", " & ").alias("mined_rule"),
        "best.confidence",
    )


def _parse_urls(urls: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Add `host`, `path`, `tokens` and `site` (the name and verdict of the longest matching site rule)."""
    host, path = F.col("host"), F.col("path")
    rule_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    site = F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed = urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed.withColumns({"tokens": url_tokens(host, path), "site": site})


def _support_aggregates() -> tuple[Column, Column]:
    return F.sum("support").alias("support"), F.sum("urls").alias("urls")


def _explode_tokens(token_sets: DataFrame) -> DataFrame:
    return token_sets.withColumn("token", F.explode("tokens")).drop("tokens")


def _restrict_token_sets(token_sets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Drop tokens that are not in `vocabulary`, then merge identical token sets and sum their counts."""
    return (
        _explode_tokens(token_sets)
        .join(_broadcast_if_small(vocabulary.select("token")), "token")
        .groupBy("basket", "support", "urls")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .groupBy("tokens")
        .agg(*_support_aggregates())
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_support_count: float) -> DataFrame:
    """Return the itemsets (`items`) in `baskets` that occur in at least `min_support_count` blocked URLs."""
    baskets = materialize(
        _replicate_baskets(baskets.withColumnRenamed("tokens", "items")),
        "repeated-url-baskets",
    )
    # Subtract 0.5 so that rounding cannot raise the threshold.
    min_support = min((min_support_count - 0.5) / max(baskets.count(), 1), 1.0)
    return FPGrowth(minSupport=min_support).fit(baskets).freqItemsets.select("items")


def _grow_confident_itemsets(
    token_sets: DataFrame, tokens: DataFrame, is_frequent: Column, is_confident: Column
) -> Iterator[DataFrame]:
    """Yield confident itemsets (`items`) of `tokens` by increasing length, including all minimal ones.

    An itemset is extended only until it meets the confidence threshold, and only by tokens that reduce its false
    positives. Equivalent tokens, which occur in exactly the same URLs, are searched as one and expanded afterwards.
    """
    yield tokens.where(is_confident).select(F.array("token").alias("items"))
    low_confidence = tokens.where(~is_confident)
    if low_confidence.isEmpty():
        return
    seeds = low_confidence.groupBy("cover", "support", "urls").agg(
        F.min("token").alias("token")
    )
    equivalent_tokens = (
        low_confidence.selectExpr("cover", "token AS twin")
        .join(seeds, "cover")
        .select("token", "twin")
    )
    baskets = materialize(
        _restrict_token_sets(token_sets, seeds), "undecided-url-baskets"
    )
    frontier = seeds.select(F.array("token").alias("tokens"), "support", "urls")
    length = 1
    while not frontier.isEmpty():
        candidates = (
            _explode_tokens(_join_matching_rules(baskets, frontier))
            .where("token > element_at(rule.tokens, -1)")
            .groupBy("rule", "token")
            .agg(*_support_aggregates())
            .where(is_frequent & F.expr("urls - support < rule.urls - rule.support"))
            .selectExpr("array_append(rule.tokens, token) AS tokens", "support", "urls")
        )
        candidates = materialize(candidates, "grown-url-combinations")
        length = length + 1
        itemsets = candidates.where(is_confident).selectExpr("tokens AS items")
        for _ in range(length):
            itemsets = itemsets.join(equivalent_tokens, F.expr("items[0] = token"))
            itemsets = itemsets.selectExpr(
                f"array_append(slice(items, 2, {length}), twin) AS items"
            )
        yield itemsets
        frontier = candidates.where(~is_confident)


def _sort_tokens_by_frequency(
    itemsets: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Deduplicate itemsets and return their `tokens` sorted by ascending frequency."""
    return (
        itemsets.select(
            F.sort_array("items").alias("items"), F.explode("items").alias("token")
        )
        .join(_broadcast_if_small(frequent_tokens), "token")
        .groupBy("items")
        .agg(
            F.sort_array(F.collect_set(F.struct("urls", "token"))).token.alias("tokens")
        )
        .select("tokens")
    )


def _prune_rules(rules: DataFrame, blocked_sets: DataFrame) -> DataFrame:
    """Drop rules that contain a shorter rule, then keep the highest-confidence matches for each blocked token set."""
    redundant = _join_matching_rules(rules, rules).where(
        "size(rule.tokens) < size(tokens)"
    )
    minimal_rules = materialize(
        rules.join(redundant.select("tokens"), "tokens", "left_anti"),
        "shortest-url-rules",
    )
    matches = _join_matching_rules(blocked_sets, minimal_rules).select(
        "basket", "rule.*"
    )
    max_confidence = matches.groupBy("basket").agg(
        F.max("confidence").alias("confidence")
    )
    return (
        matches.join(max_confidence, ["basket", "confidence"], "left_semi")
        .select(*rules.columns)
        .distinct()
    )


def _replicate_baskets(baskets: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Repeat each basket `support` times, since FP-growth does not accept weights.

    High-support baskets are chunked and repartitioned first to avoid skew.
    """
    chunks = baskets.selectExpr(
        "items", f"explode(sequence(support, 1L, -{chunk_size}L)) AS remaining"
    )
    repartitioned = chunks.repartition("items", "remaining")
    return repartitioned.selectExpr(
        f"explode(array_repeat(items, int(least(remaining, {chunk_size})))) AS items"
    )


def _join_matching_rules(
    df: DataFrame, rules: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to every `rule` its `tokens` match. `place` is the position of the token used as the join key."""
    rule_index = rules.select(
        F.col("tokens")[0].alias("listed_under"), F.struct("*").alias("rule")
    )
    is_subset = "size(rule.tokens) = 1 OR size(array_intersect(tokens, rule.tokens)) = size(rule.tokens)"
    exploded = df.select("*", F.posexplode_outer("tokens").alias("place", "token"))
    joined = exploded.join(
        _broadcast_if_small(rule_index),
        F.expr(f"token = listed_under AND ({is_subset})"),
        how,
    )
    return joined.select(*df.columns, "place", "rule")


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
