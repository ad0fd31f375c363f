import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cardmart.llm.queries import near_duplicates
from cardmart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
    find_spanning_edges,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_large_vocab_text
from tests.support import make_dataframe


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, fingerprint_a in fingerprints.items()
        for b, fingerprint_b in fingerprints.items()
        if ((fingerprint_a ^ fingerprint_b) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_matches_reference_implementation():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "A tie of four",
        "again " * 70_000,
        make_large_vocab_text(1, 70_000),
    ]:
        assert simhash(text) == reference_simhash(text)


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (5, 4), (0, 2)])
def test_spanning_edges_preserve_connected_components(spark, distance, segments):
    rng, values = random.Random(distance), {0, 1, 2**63, 2**64 - 1}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            values.add(value)
    # These fingerprints share their high-order segments, creating a skewed bucket that needs many tiles.
    values |= {
        7 << 50 | sum(1 << bit for bit in rng.sample(range(32), 4)) for _ in range(300)
    }
    nodes = {to_signed_int64(value): value for value in values}
    fingerprints_df = make_dataframe(spark, "fingerprint long", *zip(nodes))
    edges = find_spanning_edges(
        fingerprints_df, distance, segments=segments, tile_size=32
    ).collect()
    assert reference_components(nodes, edges) == reference_components(
        nodes, brute_force_pairs(nodes, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints_df = spark.range(1024).selectExpr("id AS fingerprint")
    edges = find_spanning_edges(fingerprints_df).collect()
    assert set(reference_components(range(1024), edges).values()) == {0}
    assert len(edges) < 10 * 1024


def test_near_duplicate_groups_match_brute_force_search(spark, as_on_a_cluster):
    base_words = make_large_vocab_text(0, 400).split()
    suffix_texts = [" ".join(base_words[start:]) for start in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *suffix_texts,
        *[make_large_vocab_text(1, 30)] * 100,
        *(make_large_vocab_text(seed, 30) for seed in range(2, 40)),
    ]
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)
    }
    expected = reference_components(fingerprints, brute_force_pairs(fingerprints))
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts).selectExpr("*", "'old' AS fingerprint", "1 AS key")
    )
    assert sorted(groups_df.collect()) == [
        (doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in fingerprints
    ]
    assert len(set(expected.values())) < len(set(fingerprints.values()))


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (make_large_vocab_text(seed, 20) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (6, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
        (8, None),
        (9, ""),
    ]
    docs_df = make_dataframe(spark, "doc_id long, text string", *rows).selectExpr(
        "*", "0 AS fingerprint"
    )
    deduplicated_rows = Counter(drop_near_duplicates(docs_df).collect())
    assert deduplicated_rows == Counter(
        [(5, a, 0), (None, b, 0), (5, c, 0), (8, None, 0)]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) % 2**64 for doc in docs}
    expected = reference_components(fingerprints, brute_force_pairs(fingerprints))
    actual = sorted(near_duplicates(spark, small_dir).collect())
    assert actual == sorted(
        (doc_id, f"{fingerprint:016x}", expected[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
