"""I-Match fingerprints for near-duplicate detection, using only built-in Spark functions.

See Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection" (2002), and Kołcz et al., "Improved
Robustness of Signature-Based Near-Replica Detection via Lexicon Randomization" (2004).

The lexicon contains mid-frequency terms. A signature is the hash of a document's sorted, distinct terms within one
random subset of the lexicon, so edits outside that subset do not change it. A fingerprint is a list of signatures for
progressively smaller subsets: the first match only near-duplicates, while the last also match loosely related documents.

Documents with low lexicon coverage fall back to their own terms. This applies to short documents, and to those with
so many duplicates that all of their terms are common.

A term is a lowercased run of letters and digits, stored as its 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.columns import temp_column_name, text_or_empty
from cardmart.workspace import materialize

# IDF range, ln(documents / documents with the term), for document frequencies from 1 in 10 to 1 in 2,000.
IDF_BAND = (math.log(10), math.log(2000))
SUBSETS = 32
# Subset k includes each term with probability 2 ** (-k / SUBSETS_PER_HALVING). Subset 0 is the whole lexicon.
SUBSETS_PER_HALVING = 4
# Minimum number of lexicon terms needed to distinguish a document from others.
MIN_TERMS = 5
MAX_BROADCAST_TERMS = 2_000_000


def build_lexicon(
    docs: DataFrame, *, text: str = "text", idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return each `term` whose inverse document frequency across all rows is within `idf_band` (inclusive).

    Bit k of `subsets` is set if the term is in subset k. The lexicon size is bounded regardless of corpus size: at most
    exp(idf_band[1]) times the average number of terms per document.
    """
    n_docs = docs.count()
    frequencies_df = (
        docs.select(F.explode(_terms(text)).alias("term")).groupBy("term").count()
    )
    in_band_df = frequencies_df.where(
        F.log(n_docs / F.col("count")).between(idf_band[0] - 1e-9, idf_band[1] + 1e-9)
    )
    return materialize(
        in_band_df.select("term", F.expr(_subset_mask_sql("term")).alias("subsets")),
        "lexicon",
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    *,
    key: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Add or replace the `fingerprint` column and drop the text column.

    The fingerprint has one signature per subset, null if the document has no terms in that subset. Documents with fewer
    than MIN_TERMS lexicon terms fall back to all of their own terms. The first signature is never null, and null and
    empty texts share a fingerprint. Texts are never truncated. Rows are deduplicated by key and term set, null keys are
    treated like any other value, and empty input yields no rows.

    No shuffle is needed if `docs` is already partitioned by a subset of the `key` columns and the lexicon is broadcast.
    """
    (
        terms_col,
        terms_hash_col,
        payload_col,
        pos_col,
        term_col,
        entry_col,
        entries_col,
    ) = (temp_column_name() for _ in range(7))
    passthrough_cols = [
        name for name in docs.columns if name not in (*key, text, "fingerprint")
    ]
    # Pack half of the term hash (high bits) with its subset mask (low bits). Longs collect and sort far faster than structs.
    lookup_df = lexicon.selectExpr(
        f"term AS {term_col}", f"shiftleft(term, {SUBSETS}) | subsets AS {entry_col}"
    )
    if lexicon.count() <= MAX_BROADCAST_TERMS:
        lookup_df = F.broadcast(lookup_df)

    tokenized_df = docs.select(
        *key,
        F.struct(*(f"`{name}`" for name in passthrough_cols)).alias(payload_col),
        _terms(text).alias(terms_col),
    )
    tokenized_df = tokenized_df.withColumn(
        terms_hash_col, F.xxhash64(F.sort_array(terms_col))
    )
    # Always keep a document's first exploded row. Only that row carries the term array and passthrough columns.
    is_first = F.coalesce(pos_col, F.lit(0)) == 0
    aggregated_df = (
        tokenized_df.select(
            *key,
            terms_hash_col,
            payload_col,
            terms_col,
            F.posexplode_outer(terms_col).alias(pos_col, term_col),
        )
        .withColumns(
            {name: F.when(is_first, F.col(name)) for name in (payload_col, terms_col)}
        )
        .join(lookup_df, term_col, "left")
        .where(is_first | F.col(entry_col).isNotNull())
        .groupBy(*key, terms_hash_col)
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in (payload_col, terms_col)
            ),
            F.array_distinct(F.collect_list(entry_col)).alias(entry_col),
        )
    )
    has_min_terms = F.size(entry_col) >= MIN_TERMS
    fallback_entries = F.expr(
        f"transform({terms_col}, own -> shiftleft(own, {SUBSETS}) | {_subset_mask_sql('own')})"
    )
    aggregated_df = aggregated_df.withColumn(
        entries_col,
        F.sort_array(
            F.when(has_min_terms, F.col(entry_col)).otherwise(fallback_entries)
        ),
    )

    def compute_signature(subset: Column) -> Column:
        return F.xxhash64(
            F.filter(entries_col, lambda entry: F.bit_get(entry, subset) == 1)
        )

    # If referenced only inside the lambda, `entries_col` would be inlined and recomputed for every subset.
    full_signature = F.when(has_min_terms, F.xxhash64(entries_col)).otherwise(
        F.col(terms_hash_col)
    )
    empty_signature = F.xxhash64(F.array().cast("array<long>"))
    signatures = F.transform(
        F.sequence(F.lit(1), F.lit(SUBSETS - 1)), compute_signature
    )
    fingerprint = F.array_prepend(
        F.transform(
            signatures, lambda digest: F.when(digest != empty_signature, digest)
        ),
        full_signature,
    )
    return aggregated_df.select(
        *key, f"{payload_col}.*", fingerprint.alias("fingerprint")
    )


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the fraction of matching signatures, ignoring subsets where both are null."""
    comparisons = F.zip_with(
        left, right, lambda a, b: F.when(F.coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    match_flags = F.array_compact(comparisons)
    return F.size(F.array_remove(match_flags, False)) / F.size(match_flags)


def format_fingerprint(fingerprint: str | Column) -> Column:
    """Format the signatures as colon-separated hexadecimal, with nulls as empty strings."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda digest: F.lpad(F.hex(digest), 16, "0")),
            ":",
            "",
        )
    )


def _subset_mask_sql(term_expr: str) -> str:
    """Build the SQL expression for a term's subset membership bitmask, which depends only on the term's hash."""
    probabilities = (2 ** (-subset / SUBSETS_PER_HALVING) for subset in range(SUBSETS))
    bit_exprs = [
        f"if(xxhash64({term_expr}, {k}) / {2.0**64} + 0.5 <= {p}D, {2**k}L, 0L)"
        for k, p in enumerate(probabilities)
    ]
    return " | ".join(bit_exprs)


def _terms(text: str) -> Column:
    words = F.array_remove(
        F.split(F.lower(text_or_empty(text)), r"[^\p{L}\p{M}\p{N}]+"), ""
    )
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
