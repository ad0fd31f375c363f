import math
import re
from collections import Counter

import pytest
import xxhash

from cardmart.llm.imatch import (
    MIN_TERMS,
    SUBSETS,
    build_lexicon,
    fingerprint_documents,
    format_fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_large_vocab_text,
)
from tests.support import make_dataframe, get_executed_plan

TEXTS = [
    f"the {make_large_vocab_text(seed, 120, vocabulary=3000)} only{seed}"
    for seed in range(100)
]
IDF_RANGE = (math.log(10), math.log(50))


def term_hash(term):
    return int.from_bytes(xxhash.xxh64_digest(term.encode(), 42), signed=True)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_documents(spark, TEXTS), idf_band=IDF_RANGE)


def collect_fingerprints(spark, lexicon, texts):
    rows_by_id = collect_by_id(
        fingerprint_documents(make_documents(spark, texts), lexicon)
    )
    return [rows_by_id[doc_id].fingerprint for doc_id in range(len(texts))]


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_frequencies = Counter(term for text in TEXTS for term in set(text.split()))
    subset_masks = dict(lexicon.collect())
    assert set(subset_masks) == {
        term_hash(term) for term, count in doc_frequencies.items() if 2 <= count <= 10
    }
    subset_fractions = [
        sum(mask >> subset & 1 for mask in subset_masks.values()) / len(subset_masks)
        for subset in (0, 4, 8)
    ]
    assert subset_fractions == pytest.approx([1, 1 / 2, 1 / 4], abs=0.04)


def test_signatures_match_iff_subset_terms_match(spark, lexicon):
    texts = [
        *TEXTS,
        *(
            " ".join(reversed(text.split()[:-n_dropped]))
            for text in TEXTS
            for n_dropped in (1, 3, 60)
        ),
    ]
    subset_masks = dict(lexicon.collect())
    fingerprints = collect_fingerprints(spark, lexicon, texts)
    assert all(
        len({term_hash(term) for term in text.split()} & set(subset_masks)) >= MIN_TERMS
        for text in texts
    )
    for subset in range(SUBSETS):
        term_sets = [
            frozenset(
                t
                for t in text.split()
                if subset_masks.get(term_hash(t), 0) >> subset & 1
            )
            for text in texts
        ]
        signatures = [fingerprint[subset] for fingerprint in fingerprints]
        assert (
            len(set(term_sets))
            == len(set(signatures))
            == len(set(zip(term_sets, signatures)))
        )
        assert [signature is None for signature in signatures] == [
            not terms for terms in term_sets
        ]


def test_similarity_decreases_as_more_text_changes(spark, lexicon):
    words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    variants = [
        TEXTS[0].upper() + ", THE unheard-of",
        " ".join(words[:-3]),
        " ".join(words[:80] + other_words[:40]),
        TEXTS[1],
    ]
    original, *edited = collect_fingerprints(spark, lexicon, [TEXTS[0], *variants])
    pairs_df = make_dataframe(
        spark,
        "a array<long>, b array<long>",
        *((original, fingerprint) for fingerprint in edited),
    )
    identical, near_duplicate, related, unrelated = (
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    )
    assert 1 == identical > near_duplicate > related > unrelated == 0


def test_texts_without_lexicon_terms_fall_back_to_all_terms(spark, lexicon):
    fingerprints = collect_fingerprints(spark, lexicon, EDGE_CASE_TEXTS)
    assert all(fingerprint[0] is not None for fingerprint in fingerprints)
    assert [any(fingerprint[1:]) for fingerprint in fingerprints] == [
        bool(text and text.strip()) for text in EDGE_CASE_TEXTS
    ]
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] == fingerprints[3]
    assert (
        len({fingerprint[0] for fingerprint in fingerprints})
        == len(EDGE_CASE_TEXTS) - 3
    )


def test_near_duplicates_of_heavily_duplicated_text_are_similar(spark):
    frequent_text = make_large_vocab_text(1000, 200)
    words = frequent_text.split()
    variants = [
        f"{frequent_text} new",
        " ".join(["new", *words[1:]]),
        " ".join(words[:-30]),
        make_large_vocab_text(1001, 200),
    ]
    lexicon = build_lexicon(make_documents(spark, [*TEXTS, *[frequent_text] * 50]))
    original, *edited = collect_fingerprints(spark, lexicon, [frequent_text, *variants])
    pairs_df = make_dataframe(
        spark,
        "a array<long>, b array<long>",
        *((original, fingerprint) for fingerprint in edited),
    )
    added, replaced, related, unrelated = (
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    )
    assert 1 > added >= replaced > related > unrelated == 0
    assert replaced > 0.5

    single_copy_lexicon = build_lexicon(make_documents(spark, [*TEXTS, frequent_text]))
    assert (
        collect_fingerprints(spark, single_copy_lexicon, [frequent_text])[0][1:]
        == original[1:]
    )


def test_handles_duplicate_rows_null_keys_and_column_name_collisions(spark, lexicon):
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (1, TEXTS[1]), (None, TEXTS[0])]
    docs_df = make_dataframe(spark, "doc_id long, text string", *rows).selectExpr(
        "*", "7 AS term", "8 AS fingerprint", "9 `a.b`"
    )
    result_df = fingerprint_documents(docs_df, lexicon)
    assert result_df.columns == ["doc_id", "term", "a.b", "fingerprint"]
    assert Counter(row[:3] for row in result_df.collect()) == {
        (1, 7, 9): 2,
        (None, 7, 9): 1,
    }


def test_handles_empty_input(spark):
    assert (
        fingerprint_documents(
            make_documents(spark, []), build_lexicon(make_documents(spark, []))
        ).collect()
        == []
    )


def test_documents_partitioned_by_key_are_not_reshuffled(spark, lexicon):
    plan = get_executed_plan(
        fingerprint_documents(
            make_documents(spark, TEXTS).repartition("doc_id"), lexicon
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_formats_fingerprint_as_hex_string(spark):
    fingerprint_df = make_dataframe(spark, "f array<long>", ([255, None, -1],))
    assert (
        fingerprint_df.select(format_fingerprint("f")).first()[0]
        == "00000000000000ff::ffffffffffffffff"
    )
