"""SQL expressions for approximate aggregates (sketches) that use bounded memory."""

from __future__ import annotations

# 2^15 registers give a standard error of 0.6% and use at most 32 KB.
REGISTER_BITS = 15

# This many counters keep the error of each frequency estimate below 0.03% of the row count.
COUNTERS = 16384


def hll_sketch(column: str) -> str:
    """Return SQL for a HyperLogLog sketch of the non-null values. Sketches can be stored and merged."""
    return f"hll_sketch_agg({column}, {REGISTER_BITS})"


def frequent_items_sketch(column: str, min_share: float) -> str:
    """Return SQL for approximate top-k counts, sized to include all values in at least `min_share` of the rows."""
    return f"approx_top_k({column}, {int(1 / min_share)}, {COUNTERS})"
