"""Pack documents into training sequences of several lengths.

The method follows Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the shortest tier
whose context window fits it. Starting from the longest tier, documents are bin-packed by best fit, and the remaining
space is filled from the shorter tiers. Sequences in the same tier with similar attention cost are then grouped into
training steps, which balances the load across the ranks of a data-parallel job.

Each task packs its own partition, one bounded pool of documents at a time. There is no shuffle, and every text is
encoded once. The output therefore depends on the input partitioning; shuffle the input first to mix its sources.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmart.llm.batches import iter_bounded_batches, prepare_workers
from cardmart.llm.columns import text_or_empty
from cardmart.llm.token_store import append_end_ids
from cardmart.llm.tokenizer import Encoder, BroadcastTokenizer

TIERS = (512, 1024, 2048)

SEQUENCE_SCHEMA = """
    sequence_id long, window int, step_id long, rank int, n_tokens int, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
# Sequence and step ids hold a per-task counter in the low bits and the partition id in the high bits.
COUNTER_BITS = 33
ROWS_PER_BATCH = 512


class Piece(NamedTuple):
    """A span of `length` tokens at offset `start` in the document at pool index `doc`. Pieces sort by length."""

    length: int
    doc: int
    start: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return Piece(length, self.doc, self.start), Piece(
            self.length - length, self.doc, self.start + length
        )


class Document(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    tiers: Sequence[int] = TIERS,
    ranks: int = 8,
    pool_tokens: int = 4 * 2**20,
) -> DataFrame:
    """Return one row per packed sequence, with its `window`, `ids` (little-endian 32-bit, unpadded) and `pieces`.

    Every token of every document, including `end_id`, appears in exactly one piece. At most one sequence per pool is
    shorter than its window. `step_id` and `rank` assign the sequence to a training step and a data-parallel rank.

    A null or empty text encodes to just `end_id`. Documents longer than the longest window are split. Rows with null or
    duplicate keys are packed normally, and empty input produces empty output. Ties in length are broken by row order.
    Other columns are ignored, regardless of their names.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << COUNTER_BITS
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        rows = []
        for pool in _iter_document_pools(
            batches, tokenizer.encoder(), end_id, pool_tokens
        ):
            for window, sequences in pack_tiers(
                [len(doc.ids) for doc in pool], tiers
            ).items():
                for step, step_id in zip(
                    iter_balanced_steps(sequences, ranks, max(tiers) // window),
                    step_ids,
                ):
                    for rank, pieces in step:
                        meta = {
                            "sequence_id": next(sequence_ids),
                            "window": window,
                            "step_id": step_id,
                            "rank": rank,
                        }
                        rows.append(meta | _content(pieces, pool))
                    if len(rows) >= ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    texts = docs.select(
        F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    return texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into sequences by tier. Leftover pieces go to the longest tier."""
    windows = sorted(set(tiers), reverse=True)
    pending = [Piece(length, doc, 0) for doc, length in enumerate(lengths)]
    packed = {}
    for window, next_window in zip(windows, [*windows[1:], 0]):
        pending = sorted(
            part for piece in pending for part in _split_piece(piece, window)
        )
        tier_start = bisect_left(pending, (next_window + 1,))
        tier_pieces, pending = pending[tier_start:], pending[:tier_start]
        packed[window] = _fill_gaps(
            _pack_best_fit(reversed(tier_pieces), window), pending, window
        )
    if pending:
        packed[windows[0]].append(pending)
    return packed


def iter_balanced_steps(
    sequences: list[list[Piece]], ranks: int, per_rank: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Group sequences with similar attention cost into steps of (rank, sequence) pairs.

    Each rank gets up to `per_rank` sequences per step, assigned in zigzag order to balance the total cost per rank.
    """
    by_cost = sorted(sequences, key=attention_cost, reverse=True)
    rank_order = [*range(ranks), *reversed(range(ranks))] * per_rank
    for start in range(0, len(by_cost), ranks * per_rank):
        yield list(zip(rank_order, by_cost[start : start + ranks * per_rank]))


def attention_cost(pieces: Iterable[Piece]) -> int:
    """Return the sum of squared piece lengths, since attention is quadratic and does not cross piece boundaries."""
    return sum(piece.length**2 for piece in pieces)


def _split_piece(piece: Piece, window: int) -> Iterator[Piece]:
    while piece.length > window:
        head, piece = piece.cut(window)
        yield head
    yield piece


def _pack_best_fit(pieces: Iterable[Piece], window: int) -> deque[list[Piece]]:
    """Add each piece to the fullest sequence with enough capacity, and return the sequences fullest first."""
    by_gap: list[tuple[int, list[Piece]]] = []
    for piece in pieces:
        index = bisect_left(by_gap, (piece.length,))
        gap, sequence = by_gap.pop(index) if index < len(by_gap) else (window, [])
        sequence.append(piece)
        insort(by_gap, (gap - piece.length, sequence))
    return deque(sequence for _, sequence in by_gap)


def _fill_gaps(
    sequences: deque[list[Piece]], fillers: list[Piece], window: int
) -> list[list[Piece]]:
    """Fill sequences from the sorted `fillers` and return the full ones. Leftover pieces remain in `fillers`.

    The longest filler that fits is used first, and a filler is split only when none fits. When the fillers run out,
    the pieces of the least-filled sequence become fillers for the others.
    """
    full_sequences = []
    while sequences:
        sequence = sequences.popleft()
        gap = window - sum(piece.length for piece in sequence)
        while gap and (fillers or sequences):
            if not fillers:
                fillers.extend(sorted(sequences.pop()))
            piece = fillers.pop(max(bisect_left(fillers, (gap + 1,)) - 1, 0))
            if piece.length > gap:
                piece, remainder = piece.cut(gap)
                insort(fillers, remainder)
            sequence.append(piece)
            gap -= piece.length
        if gap:
            fillers.extend(sorted(sequence))
        else:
            full_sequences.append(sequence)
    return full_sequences


def _iter_document_pools(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[list[Document]]:
    pool, size = [], 0
    for batch in batches:
        for rows, texts in iter_bounded_batches(batch["text"]):
            ids, bounds = append_end_ids(*encoder.encode(texts), end_id)
            for doc in map(
                Document, batch["doc_id"][rows].to_pylist(), np.split(ids, bounds[1:-1])
            ):
                pool.append(doc)
                # Apply a minimum size to account for per-document memory overhead.
                size += max(len(doc.ids), 64)
                if size >= pool_tokens:
                    yield pool
                    pool, size = [], 0
    yield pool


def _content(pieces: list[Piece], pool: list[Document]) -> dict[str, object]:
    *piece_offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "n_tokens": n_tokens,
        "ids": b"".join(
            pool[doc].ids[start : start + length] for length, doc, start in pieces
        ),
        "pieces": [
            (pool[doc].doc_id, start, length, len(pool[doc].ids), offset)
            for (length, doc, start), offset in zip(pieces, piece_offsets)
        ],
    }
