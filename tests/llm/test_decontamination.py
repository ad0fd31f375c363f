import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm.decontamination import find_contamination, remove_contamination
from cardmart.llm.fm_index import NO_SYMBOL, FMIndex, suffix_array
from cardmart.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_large_vocab_text,
)
from tests.support import assert_matches_sql, make_dataframe, get_executed_plan

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(text, items):
    """Return the word count, matched word positions and matching benchmark item IDs, using brute-force search."""
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return len(words), matched_positions, sorted(map(str, item_ids - {None}))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=4)),
)
def test_fm_index_finds_all_occurrences(symbols, patterns):
    text = [*symbols, 3, 2, 1, 0]
    assert suffix_array(np.array(text), 20).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    padded = np.array(
        [pattern + [NO_SYMBOL] * (4 - len(pattern)) for pattern in patterns], int
    ).reshape(-1, 4)
    matches = zip(*FMIndex(np.array(text), sample_rate=5).find(padded))
    assert sorted(matches) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 500, "block_chars": 300}])
def test_contamination_matches_brute_force_search(spark, options):
    rng = random.Random(3)
    long_items = [make_large_vocab_text(seed, 25) for seed in range(4)]
    items = [
        *zip((9, 10, 10, None), long_items),
        (2, long_items[0][30:]),
        (3, "Two, WORDS"),
        (4, "ÉCOLE"),
        (5, "..."),
        (6, None),
    ]

    def sample_excerpt():
        start = rng.randrange(15)
        return rng.choice([" ", ",\n"]).join(
            rng.choice(long_items).split()[start : start + rng.randint(8, 14)]
        )

    ngram_halves = long_items[1].split()[:5], long_items[1].split()[5:10]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, ngram_halves),
        "école",
        " ".join(long_items).upper(),
        f"{long_items[2]} gap " * 300,
    ]
    texts += [
        rng.choice([" ", " between "]).join(sample_excerpt() for _ in range(3))
        for _ in range(40)
    ] * 2
    rows_by_id = collect_by_id(
        find_contamination(
            make_documents(spark, texts).coalesce(2),
            make_dataframe(spark, ITEM_SCHEMA, *items),
            **options,
        )
    )
    for doc_id, text in enumerate(texts):
        row, (n_words, matched_positions, item_ids) = rows_by_id[
            doc_id
        ], reference_search(text, items)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_positions),
            item_ids,
        )
        assert [span.first_word for span in row.spans] == sorted(
            pos for pos in matched_positions if pos - 1 not in matched_positions
        )
        words = split_words(text)
        assert all(
            split_words(text[s.start : s.end]) == words[s.first_word : s.end_word]
            for s in row.spans
        )


def test_ngrams_for_all_blocks_are_built_on_executors(spark, monkeypatch):
    # The patch only affects the driver because tasks run in separate worker processes.
    monkeypatch.setattr(
        "cardmart.llm.decontamination._split",
        lambda _: pytest.fail("split outside a task"),
    )
    items = [make_large_vocab_text(seed, 12) for seed in range(6)]
    result_df = find_contamination(
        make_documents(spark, items),
        make_dataframe(spark, ITEM_SCHEMA, *enumerate(items)),
        block_chars=200,
    )
    assert sorted(result_df.select("doc_id", "n_hit", "item_ids").collect()) == [
        (n, 12, [str(n)]) for n in range(6)
    ]


def test_removes_contaminated_spans_and_preserves_other_data(spark):
    item = make_large_vocab_text(1, 12)
    rows = [
        (1, f"Café 🙂: {item.upper()}! And {item}", 0),
        (2, f" {item}.", 0),
        (3, "clean", 99),
        (None, None, None),
    ]
    docs_df = make_dataframe(
        spark, "doc_id long, text string, n_chars long", *rows, rows[2]
    )
    benchmark_df = make_dataframe(spark, ITEM_SCHEMA, (1, item))
    cleaned_df = remove_contamination(
        docs_df.selectExpr("*", "1 AS spans", "2 AS doc"),
        benchmark_df,
        length="n_chars",
    )
    assert cleaned_df.collect() == [
        (*row, 1, 2) for row in [(1, "Café 🙂: \n! And \n", 16), *rows[2:], rows[2]]
    ]


@pytest.mark.parametrize(
    "options", [{}, {"block_chars": 100}], ids=["one block", "two blocks"]
)
def test_removes_matches_created_by_earlier_removals(spark, options):
    items = [make_large_vocab_text(seed, 10) for seed in range(3)]

    def nest_text(outer, inner):
        return " ".join([*outer.split()[:4], inner, *outer.split()[4:]])

    nested = nest_text(items[0], nest_text(items[2], items[1]))
    texts = [
        f"Café {nested}, and {items[1]} end",
        nested,
        nest_text(items[0], "apart"),
        *EDGE_CASE_TEXTS,
    ]
    cleaned_df = remove_contamination(
        make_documents(spark, texts),
        make_dataframe(spark, ITEM_SCHEMA, *enumerate(items)),
        **options,
    )
    assert sorted(cleaned_df.collect()) == [
        (0, "Café \n, and \n end"),
        *list(enumerate(texts))[2:],
    ]


def test_long_text_with_many_removed_spans_chains_into_downstream_operator(spark):
    item = make_large_vocab_text(1, 10)
    benchmark_df = make_dataframe(spark, ITEM_SCHEMA, (1, item))
    cleaned_df = remove_contamination(
        make_documents(spark, [f"é {item} " * 30_000, "clean", None]), benchmark_df
    )
    assert find_contamination(cleaned_df, benchmark_df).select(
        "n_words", "n_hit"
    ).collect() == [(30_000, 0), (1, 0), (0, 0)]


def test_handles_empty_inputs_and_column_name_collisions(spark):
    docs_df = make_documents(spark, ["some text"]).selectExpr("*", "'old' AS n_hit")
    result_df = find_contamination(docs_df, make_dataframe(spark, ITEM_SCHEMA))
    assert result_df.select("n_words", "n_hit", "spans", "item_ids").collect() == [
        (2, 0, [], [])
    ]
    assert (
        find_contamination(
            make_documents(spark, []), make_dataframe(spark, ITEM_SCHEMA, (1, "text"))
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_reference_without_shuffle(spark, small_dir):
    overlap_df = benchmark_overlap(spark, small_dir)
    assert "Exchange" not in get_executed_plan(overlap_df)
    assert_matches_sql(overlap_df, benchmark_overlap, small_dir)
    rows_by_id = collect_by_id(overlap_df)
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        n_words, matched_positions, item_ids = reference_search(doc.text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows_by_id[doc.doc_id][1:] == (
            n_words,
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        )
