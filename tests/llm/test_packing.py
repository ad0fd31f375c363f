import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm.packing import (
    attention_cost,
    iter_balanced_steps,
    pack_documents,
    pack_tiers,
)
from cardmart.llm.queries import packed_pieces
from cardmart.llm.tokenizer import tokenizer_path
from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    make_text,
)
from tests.support import make_dataframe, get_executed_plan

EOS_TOKEN_ID = 1


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 100), max_size=40),
    st.sampled_from([(8, 16, 32), (32,), (5, 30)]),
)
def test_packs_each_token_once_with_at_most_one_partial_sequence(lengths, tiers):
    sequences = [
        (window, pieces)
        for window, tier_sequences in pack_tiers(lengths, tiers).items()
        for pieces in tier_sequences
    ]
    tokens = [
        (p.doc, p.start + offset)
        for _, pieces in sequences
        for p in pieces
        for offset in range(p.length)
    ]
    assert sorted(tokens) == [
        (doc_index, offset)
        for doc_index, length in enumerate(lengths)
        for offset in range(length)
    ]
    paddings = [
        (window, window - sum(piece.length for piece in pieces))
        for window, pieces in sequences
    ]
    assert all(0 <= padding < window for window, padding in paddings)
    assert [window for window, padding in paddings if padding] in ([], [max(tiers)])


def test_assigns_documents_to_tiers_and_fills_long_windows_with_short_documents():
    packed = pack_tiers([28, 4, 16, 5, 3, 8], (8, 16, 32))
    lengths = {
        window: sorted([piece.length for piece in pieces] for pieces in sequences)
        for window, sequences in packed.items()
    }
    assert lengths == {32: [[28, 4]], 16: [[16]], 8: [[5, 3], [8]]}


def test_documents_that_fit_context_window_are_rarely_split():
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(5000)]
    packed = pack_tiers(lengths, (512, 1024, 2048))
    pieces_per_doc = Counter(
        piece.doc
        for sequences in packed.values()
        for sequence in sequences
        for piece in sequence
    )
    assert sum(count > 1 for count in pieces_per_doc.values()) < 0.1 * len(lengths)


def test_steps_balance_attention_cost_across_ranks():
    rng = random.Random(2)
    sequences = pack_tiers([rng.randint(1, 512) for _ in range(4000)], (512,))[512]
    *steps, last_step = iter_balanced_steps(sequences, ranks=4, per_rank=2)
    assert sum(map(len, steps)) + len(last_step) == len(sequences)
    idle_fractions = []
    for step in steps:
        assert Counter(rank for rank, _ in step) == dict.fromkeys(range(4), 2)
        rank_costs = [
            sum(
                attention_cost(pieces)
                for assigned_rank, pieces in step
                if assigned_rank == rank
            )
            for rank in range(4)
        ]
        idle_fractions.append(1 - np.mean(rank_costs) / max(rank_costs))
    assert np.mean(idle_fractions) < 0.01


def test_sequences_contain_token_ids_of_all_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_text(1, 5000)]),
        (None, "no key"),
        (99, "twice"),
        (99, "twice"),
    ]
    docs_df = (
        make_dataframe(spark, "doc_id long, text string", *rows)
        .selectExpr("*", "1 AS ids", "2 AS pieces")
        .coalesce(2)
    )
    sequences = pack_documents(
        docs_df, tokenizer_path(BYTE_BPE), EOS_TOKEN_ID, tiers=(16, 64), pool_tokens=500
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert len({(s.step_id, s.window) for s in sequences}) == len(
        {s.step_id for s in sequences}
    )

    packed_tokens = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.n_tokens <= sequence.window
        for p in sequence.pieces:
            packed_tokens.update(
                (p.doc_id, p.start + i, token_ids[p.offset + i])
                for i in range(p.length)
            )
    encoded = [
        (doc_id, [*reference_token_ids(BYTE_BPE, text), EOS_TOKEN_ID])
        for doc_id, text in rows
    ]
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, token_ids in encoded
        for token in enumerate(token_ids)
    )


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            make_documents(spark, []), tokenizer_path(BYTE_BPE), EOS_TOKEN_ID
        ).collect()
        == []
    )


def test_packs_corpus_without_shuffle(spark, small_dir):
    pieces_df = packed_pieces(spark, small_dir)
    assert "Exchange" not in get_executed_plan(pieces_df)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    token_ids_by_doc = {
        doc.doc_id: np.array(
            [*reference_token_ids(BYTE_BPE, doc.text), EOS_TOKEN_ID], "<u4"
        )
        for doc in docs
    }
    sequence_lengths = defaultdict(int)
    for piece in pieces_df.orderBy("offset").collect():
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sum(sequence_lengths.values()) == sum(map(len, token_ids_by_doc.values()))
    assert (
        sum(length not in (512, 1024, 2048) for length in sequence_lengths.values())
        <= 1
    )
