"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import random
import re
from itertools import combinations, product

import pytest

from cardmart.llm.queries import SITE_RULES, classify_page_urls
from cardmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    label_urls,
    mine_rules,
)
from tests.llm.support import collect_by_id
from tests.support import make_dataframe, get_executed_plan

PAGE_SCHEMA = "page_id long, url string"
LABEL_SCHEMA = "url string, blocked boolean"
URL_RULE_SCHEMA = "tokens array<string>, support long, confidence double"

URL_CASES = [
    ("http://a.net/x", "a.net", "/x", "net/", BLOCK),
    ("http://net/", "net", "/", "net/", BLOCK),
    (
        "HTTP://WWW.Example.NET/en/Page?q=/de/#top",
        "www.example.net",
        "/en/Page",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    ("http://m.example.com/de/1", "m.example.com", "/de/1", "example.com/de/", BLOCK),
    ("http://example.com/de", "example.com", "/de", None, ALLOW),
    ("x://É.org/fr/\nline", "É.org", "/fr/\nline", "org/fr/", ALLOW),
    ("http://internet/", "internet", "/", None, ALLOW),
    ("http://a.net", "a.net", "", None, ALLOW),
    ("http://a.net:80/", "a.net:80", "/", None, ALLOW),
    ("http://a.com?next=http://b.net/", "a.com", "", None, ALLOW),
    ("a.net/no-scheme", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_longest_matching_site_rule_takes_precedence(spark):
    pages_df = make_dataframe(
        spark, PAGE_SCHEMA, *enumerate(url for url, *_ in URL_CASES)
    )
    actual = collect_by_id(
        classify_urls(pages_df, SITE_RULES, make_dataframe(spark, URL_RULE_SCHEMA)),
        "page_id",
    )
    assert [actual[page_id][1:5] for page_id in range(len(URL_CASES))] == [
        row[1:] for row in URL_CASES
    ]


def test_mined_rules_match_brute_force_search(spark):
    rng = random.Random(1)
    baskets = [
        rng.sample("free win casino news shop daily".split(), 3) for _ in range(300)
    ]
    labelled = [
        (
            words,
            "casino" in words or {"free", "win"} <= set(words) or rng.random() < 0.1,
        )
        for words in baskets
    ]
    urls = [
        (f"http://{'-'.join(words)}/{rng.randrange(99)}", blocked)
        for words, blocked in labelled
    ]
    rules_df = mine_rules(
        make_dataframe(
            spark, LABEL_SCHEMA, *urls, ("http://news/", None), (None, True)
        ),
        min_support=0.05,
    )

    min_support_count = 0.05 * (sum(blocked for _, blocked in labelled) + 1)
    candidates = {}
    for itemset in {
        frozenset(subset)
        for basket in baskets
        for size in (1, 2, 3)
        for subset in combinations(basket, size)
    }:
        labels = [blocked for basket, blocked in labelled if itemset <= set(basket)]
        if sum(labels) >= max(min_support_count, 0.95 * len(labels)):
            candidates[itemset] = (sum(labels), sum(labels) / len(labels))
    expected = {
        itemset: metrics
        for itemset, metrics in candidates.items()
        if not any(other < itemset for other in candidates)
    }
    assert {
        frozenset(t.removeprefix("host:") for t in row.tokens): row[1:]
        for row in rules_df.collect()
    } == expected
    assert frozenset({"free", "win"}) in expected


@pytest.mark.parametrize("basket_size", [1, 5, 9])
def test_mined_rules_are_independent_of_url_length(spark, basket_size):
    baskets = [
        set(words) for size in range(1, 8) for words in combinations("abcdefg", size)
    ]
    # Add two tokens that always co-occur with "a".
    baskets = [words | {"x", "y"} if "a" in words else words for words in baskets]
    rules = [set(rule) for rule in ("abc", "xbc", "ybc", "de", "g")]
    urls = [
        (f"http://{'-'.join(sorted(words))}/", any(rule <= words for rule in rules))
        for words in baskets
    ]
    mined_rules = mine_rules(
        make_dataframe(spark, LABEL_SCHEMA, *urls),
        min_confidence=1.0,
        basket_size=basket_size,
    ).collect()
    assert sorted((sorted(row.tokens), row.support) for row in mined_rules) == sorted(
        (
            sorted(f"host:{word}" for word in rule),
            sum(rule <= words for words in baskets),
        )
        for rule in rules
    )


def test_prunes_rule_fully_covered_by_higher_confidence_rules(spark):
    urls = [("http://casino.shop/", True), ("http://bargains/", True)] * 30
    urls += [("http://books.shop/", False), ("http://bargains/", False)]
    rules_df = mine_rules(make_dataframe(spark, LABEL_SCHEMA, *urls))
    assert sorted(rules_df.collect()) == [
        (["host:bargains"], 30, 30 / 31),
        (["host:casino"], 30, 1.0),
    ]


def test_mined_rule_requires_all_tokens_and_is_overridden_by_site_rule(spark):
    rules_df = make_dataframe(
        spark,
        URL_RULE_SCHEMA,
        (["host:win", "host:free"], 9, 0.96),
        (["path:bonus"], 5, 1.0),
        (["path:a"], 5, 1.0),
    )
    urls = [
        "http://free-win.com/",
        "http://free.com/win",
        "http://win.free.com/bonus/a",
        "http://free-win.org/",
    ]
    actual = collect_by_id(
        classify_urls(
            make_dataframe(spark, PAGE_SCHEMA, *enumerate(urls)),
            [SiteRule(ALLOW, "org")],
            rules_df,
        ),
        "page_id",
    )
    assert [(actual[n].verdict, actual[n].mined_rule) for n in range(4)] == [
        (BLOCK, "host:win & host:free"),
        (ALLOW, None),
        (BLOCK, "path:bonus"),
        (ALLOW, "host:win & host:free"),
    ]


def test_handles_duplicate_long_urls_and_column_name_collisions(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    long_url = "http://casino.com/" + "/".join(map("".join, product(letters, repeat=3)))
    rows = [(1, long_url)] * 50 + [
        (None, "http://news.com/aab"),
        (2, "http://news.com/"),
    ]
    pages_df = make_dataframe(spark, PAGE_SCHEMA, *rows).selectExpr(
        "*", "1 AS host", "2 AS tokens", "3 AS rule", "4 AS key"
    )
    classified_df = classify_urls(pages_df, (), mine_rules(label_urls(pages_df, ())))
    assert {row.page_id: row.verdict for row in classified_df.collect()} == {
        1: BLOCK,
        None: ALLOW,
        2: ALLOW,
    }
    assert classified_df.count() == 3


@pytest.mark.parametrize("rows", [[], [(1, "http://news.com/")]])
def test_allows_all_urls_without_blocked_examples(spark, rows):
    pages_df = make_dataframe(spark, PAGE_SCHEMA, *rows)
    classified_df = classify_urls(
        pages_df, SITE_RULES, mine_rules(label_urls(pages_df, SITE_RULES))
    )
    assert [row.verdict for row in classified_df.collect()] == [ALLOW] * len(rows)


def test_classifies_crawl_without_python_udfs_or_cross_joins(spark, medium_dir):
    classified_df = classify_page_urls(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(classified_df)
    )
    rows = classified_df.collect()
    assert len(rows) == spark.read.parquet(f"{medium_dir}/pages.parquet").count()
    assert {row.verdict for row in rows if row.rule is None} == {ALLOW, BLOCK}
