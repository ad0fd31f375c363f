"""Near-duplicate detection using SimHash, with multi-index hashing for candidate generation.

See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012). If two fingerprints
differ in at most `d` bits, one of their `m` segments differs in at most `d // m`. Each segment is therefore indexed
separately. A fingerprint probes a small Hamming ball around each segment, and candidates are verified by full distance.

Exact duplicates share a fingerprint, and only distinct fingerprints are searched. Skewed buckets are split into tiles
of bounded size, and each task reduces its edges to a spanning forest before they are shuffled.

Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle forms a single shingle.
Null, empty and blank texts have fingerprint 0, which is matched like any other. Texts are never truncated: every
shingle counts toward the per-bit majority vote, and a tie produces a 0 bit. Empty input produces empty output. Other
columns do not affect matching, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.batches import with_text_features, prepare_workers
from cardmart.llm.columns import temp_column_name
from cardmart.llm.words import to_strings
from cardmart.operators.components import find_connected_components
from cardmart.operators.joins import join_lookups
from cardmart.workspace import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# The largest batch that cannot overflow a 16-bit counter.
SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed 64-bit integer."""
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def with_simhash(
    docs: DataFrame, *, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a `fingerprint` column of type long, replacing any existing column with that name."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[simhash(doc_text, shingle_words) for doc_text in to_strings(texts)]]

    return with_text_features(docs, text, "fingerprint long", compute_fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id`, the smallest key in its connected component.

    Duplicate rows are preserved, and rows with null keys are matched normally. `component_id` is null only if every
    key in the group is null.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    grouped = _with_smallest_key(
        with_simhash(texts, shingle_words=shingle_words), max_distance
    )
    return grouped.select(
        F.col("key").alias(key), "fingerprint", F.col("smallest").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the smallest key, nulls last.

    Ties on the key are broken by the text hash. If both are equal, an arbitrary row is kept.
    """
    row_id = F.concat_ws(":", F.xxhash64(text), F.col(key).cast("string"))
    sort_key = F.struct(
        F.col(key).isNull().alias("keyless"),
        F.col(key).alias("key"),
        row_id.alias("identity"),
    )
    texts = docs.select(sort_key.alias("key"), F.col(text).alias("text"))
    grouped = _with_smallest_key(
        with_simhash(texts, shingle_words=shingle_words), max_distance
    )

    id_col = temp_column_name()
    keep_ids = (
        grouped.where("key.identity = smallest.identity")
        .select(F.col("key.identity").alias(id_col))
        .distinct()
    )
    return (
        docs.withColumn(id_col, row_id)
        .dropDuplicates([id_col])
        .join(keep_ids, id_col, "left_semi")
        .drop(id_col)
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    *,
    segments: int = 2,
    tile_size: int = 256,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values that span each near-duplicate group.

    The edges form the same connected components as all pairs within `max_distance` would. A segment should have at
    least about log2(fingerprint count) bits, so the default suits billions of fingerprints.
    """
    if segments not in (2, 4, 8):
        raise ValueError("A fingerprint is cut into 2, 4 or 8 segments.")
    prepare_workers(fingerprints.sparkSession)
    width = BITS // segments
    segment_buckets = [
        F.shiftrightunsigned("fingerprint", width * segment).bitwiseAND(2**width - 1)
        + (segment << width)
        for segment in range(segments)
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*segment_buckets)).alias("bucket")
    )
    # Each pair only needs to be found once, so skip buckets greater than the fingerprint's own.
    probes = (
        entries.select(
            "*",
            F.explode(F.lit(_hamming_ball(width, max_distance // segments))).alias(
                "flips"
            ),
        )
        .where("bucket ^ flips <= bucket")
        .selectExpr("fingerprint", "bucket ^ flips AS bucket")
    )

    # Salt each skewed bucket into a square grid. Replicate entries down one column and probes across one row.
    grid_sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("side")
    )
    skew_lookup = {
        "bucket": materialize(grid_sizes.where("side > 1"), "crowded-buckets")
    }
    tiles = _assign_tiles(join_lookups(entries, skew_lookup), "column", "row")
    tiles = tiles.groupBy("tile").agg(F.collect_list("fingerprint").alias("members"))
    matches = _assign_tiles(join_lookups(probes, skew_lookup), "row", "column").join(
        tiles.hint("shuffle_hash"), "tile"
    )

    def is_near(member: Column) -> Column:
        return F.bit_count(member.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        )

    verified = matches.select(
        "fingerprint", F.filter("members", is_near).alias("near")
    ).where("size(near) > 0")
    return verified.mapInArrow(_build_spanning_forests, "a long, b long")


def _with_smallest_key(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the `smallest` key in its connected component."""
    rows = materialize(fingerprints.select("key", "fingerprint"), "simhashes")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct-simhashes"
    )
    roots = find_connected_components(
        find_spanning_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = materialize(components, "simhash-roots")
    min_keys = join_lookups(
        components,
        {"root": components.groupBy("root").agg(F.min("key").alias("smallest"))},
    )
    return join_lookups(
        rows, {"fingerprint": min_keys.select("fingerprint", "smallest")}
    )


def _hamming_ball(width: int, radius: int) -> np.ndarray:
    bit_flips = (
        bits
        for distance in range(radius + 1)
        for bits in combinations(range(width), distance)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_flips], np.int64)


def _assign_tiles(df: DataFrame, salt_axis: str, copy_axis: str) -> DataFrame:
    """Assign fingerprints to tiles by hashing on `salt_axis` and replicating along `copy_axis`.

    A tile hash collision is harmless: it only adds candidates to verify.
    """
    side = F.coalesce("side", F.lit(1))
    replicated = df.select(
        "*",
        F.pmod(F.xxhash64("fingerprint"), side).alias(salt_axis),
        F.explode(F.sequence(F.lit(0), side - 1)).alias(copy_axis),
    )
    return replicated.select(
        F.xxhash64("bucket", "row", "column").alias("tile"), "fingerprint"
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one edge from each fingerprint to the smallest in its batch-local connected component."""
    for batch in batches:
        sources = batch["fingerprint"].take(pc.list_parent_indices(batch["near"]))
        nodes, edges = np.unique(
            np.stack([sources, batch["near"].flatten()]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(roots[roots], roots):
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        non_root = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[non_root], "b": nodes[roots][non_root]})
