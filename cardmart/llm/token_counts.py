"""Exact token counts using a two-tier map-side cache. Neither documents nor pre-tokens are shuffled.

The first tier is a fixed-size broadcast hash table of token counts for frequent pre-tokens. Cache misses are encoded
through the worker-local cache.

Frequent pre-tokens are found in one pass over all documents. Each task builds a fixed-size Misra-Gries summary, and
the materialized summaries are merged by tree reduction; see Agarwal et al., "Mergeable Summaries" (PODS 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cardmart.llm.batches import (
    with_text_features,
    iter_bounded_batches,
    prepare_workers,
)
from cardmart.llm.columns import text_or_empty
from cardmart.llm.tokenizer import TOKEN_ID_DTYPE, Encoder, BroadcastTokenizer
from cardmart.llm.words import offsets
from cardmart.workspace import materialize

SUMMARY_SCHEMA = pa.schema({"pretoken": pa.string(), "count": pa.int64()})
SUMMARIES_PER_MERGE = 64
SLOTS_PER_PRETOKEN = 4

KEY_BYTES = 15
LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# Odd multipliers that mix well, from the SplitMix64 generator.
HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class TokenCountCache:
    """A direct-mapped cache of token counts for short pre-tokens, with 2 ** `bits` slots of 17 bytes.

    Each slot stores the full pre-token, so there are no false hits. On a collision, the first pre-token is kept.
    """

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray, bits: int):
        self._bits = bits
        low, high, slots = self._keys(pretokens)
        cacheable = np.flatnonzero(
            (pc.binary_length(pretokens).to_numpy() <= KEY_BYTES) & (lengths <= 0xFF)
        )
        occupied, first_indices = np.unique(slots[cacheable], return_index=True)
        cached = cacheable[first_indices]
        self._low = np.zeros(2**bits, np.uint64)
        self._high = np.zeros(2**bits, np.uint64)
        self._lengths = np.zeros(2**bits, np.uint8)
        self._low[occupied], self._high[occupied], self._lengths[occupied] = (
            low[cached],
            high[cached],
            lengths[cached],
        )

    def get(self, pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count, or -1 on a cache miss."""
        low, high, slots = self._keys(pretokens)
        is_hit = (self._low[slots] == low) & (self._high[slots] == high)
        return np.where(is_hit, self._lengths[slots].astype(np.int64), -1)

    def _keys(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pack each pre-token's leading bytes and byte length into two integers, and return them with the hash slot."""
        _, bounds, content = pretokens.buffers()
        bounds = np.frombuffer(bounds, np.int64)[pretokens.offset :][
            : len(pretokens) + 1
        ]
        starts = bounds[:-1]
        sizes = np.minimum(np.diff(bounds), KEY_BYTES + 1)
        padded = content.to_pybytes() + bytes(16)
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        low = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        high = (
            uint64_view[starts + 8] & LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
            | sizes.astype(np.uint64) << 56
        )
        slots = (low ^ high * HASH_MULTIPLIERS[0]) * HASH_MULTIPLIERS[1] >> (
            64 - self._bits
        )
        return low, high, slots.astype(np.int64)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text: str = "text",
    frequent: TokenCountCache | None = None,
) -> DataFrame:
    """Add or replace `n_tokens`, which matches the tokenizer library's token count for the full text.

    No special tokens are added, and texts are never truncated. A null or empty text has 0 tokens. Row order and
    duplicates are preserved, and empty input produces empty output.

    To skip one pass over the data, set `frequent` to the result of `build_token_count_cache` for an earlier corpus
    with the same tokenizer. This does not affect the counts.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    cache_bc = docs.sparkSession.sparkContext.broadcast(
        frequent or build_token_count_cache(docs, tokenizer_file, text=text)
    )

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        encoder = tokenizer.encoder()
        pretokens, bounds = encoder.split(texts)
        lengths = cache_bc.value.get(pretokens)
        is_miss = lengths < 0
        misses = pc.dictionary_encode(pretokens.filter(is_miss))
        lengths[is_miss] = _lengths(encoder, misses.dictionary)[
            misses.indices.to_numpy()
        ]
        return [np.diff(offsets(lengths)[bounds])]

    return with_text_features(docs, text, "n_tokens long", count_batch_tokens)


def build_token_count_cache(
    docs: DataFrame, tokenizer_file: str, *, text: str = "text", bits: int = 19
) -> TokenCountCache:
    """Build a cache for the documents' frequent pre-tokens. On a collision, the more frequent pre-token is kept."""
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    pretokens = find_frequent_pretokens(
        docs, tokenizer, 2**bits // SLOTS_PER_PRETOKEN, text=text
    )
    return TokenCountCache(pretokens, _lengths(tokenizer.encoder(), pretokens), bits)


def find_frequent_pretokens(
    docs: DataFrame, tokenizer: BroadcastTokenizer, size: int, *, text: str = "text"
) -> pa.Array:
    """Return up to `size` pre-tokens of at most KEY_BYTES bytes, most frequent first.

    Any such pre-token with a relative frequency above 1 / `size` is guaranteed to be included.
    """
    prepare_workers(docs.sparkSession)
    summarize = partial(_summarize_counts, size=size)
    schema = from_arrow_schema(SUMMARY_SCHEMA)

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in batches:
            for _, texts in iter_bounded_batches(batch["text"]):
                pretokens, counts = pc.value_counts(encoder.split(texts)[0]).flatten()
                fits_key = pc.less_equal(pc.binary_length(pretokens), KEY_BYTES)
                yield pa.record_batch([pretokens, counts], SUMMARY_SCHEMA.names).filter(
                    fits_key
                )

    texts = docs.select(text_or_empty(text).alias("text"))
    summaries = materialize(
        texts.mapInArrow(lambda batches: summarize(count_pretokens(batches)), schema),
        "pretoken-summaries",
    )
    while (n_files := len(summaries.inputFiles())) > 1:
        merged = summaries.coalesce(
            math.ceil(n_files / SUMMARIES_PER_MERGE)
        ).mapInArrow(summarize, schema)
        summaries = materialize(merged, "pretoken-summaries")
    ranked = summaries.toArrow().sort_by(
        [("count", "descending"), ("pretoken", "ascending")]
    )
    return ranked["pretoken"].combine_chunks().cast(pa.large_string())


def _lengths(encoder: Encoder, pretokens: pa.Array) -> np.ndarray:
    return (
        np.fromiter(map(len, encoder.lookup(pretokens)), np.int64, len(pretokens))
        // TOKEN_ID_DTYPE.itemsize
    )


def _summarize_counts(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    summary = SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        summary = pa.concat_tables([summary, pa.table(batch).cast(SUMMARY_SCHEMA)])
        if len(summary) > 3 * size:
            summary = _prune_counts(summary, size)
    yield from _prune_counts(summary, size).to_batches()


def _prune_counts(counts: pa.Table, size: int) -> pa.Table:
    """Sum the counts per pre-token, then subtract a common threshold so that at most `size` remain positive."""
    summed = counts.group_by("pretoken", use_threads=False).aggregate(
        [("count", "sum")]
    )
    totals = summed["count_sum"].to_numpy()
    threshold = np.partition(totals, -size - 1)[-size - 1] if len(totals) > size else 0
    return pa.table(
        [summed["pretoken"], totals - threshold], schema=SUMMARY_SCHEMA
    ).filter(totals > threshold)
