from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm.queries import TOKEN_LIMIT, document_token_counts
from cardmart.llm.token_counts import (
    TokenCountCache,
    count_tokens,
    build_token_count_cache,
    find_frequent_pretokens,
)
from cardmart.llm.tokenizer import ENCODERS, BroadcastTokenizer, tokenizer_path
from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    PIECE_BPE,
    WORD_BPE,
    collect_by_id,
    make_documents,
    make_large_vocab_text,
    reference_token_ids,
    make_text,
)
from tests.support import get_executed_plan

FRAGMENTS = [
    *"   \n\t\r\x00\x1c\x85\u00a0\u2003\u180e\u200b▁'.,!1é\u0301日🙂",
    "s",
    "the",
    "ll",
    "<|endoftext|>",
    "<s>",
]


@cache
def forgetful_encoder(name):
    return ENCODERS[Path(name).suffix](
        Path(tokenizer_path(name)).read_bytes(), cache_bytes=5000
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join) | st.text(),
        max_size=5,
    )
)
def test_pretoken_encoding_matches_full_text_encoding(name, texts):
    token_ids, offsets = forgetful_encoder(name).encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == [reference_token_ids(name, t) for t in texts]


def test_cache_returns_correct_count_or_miss():
    token_counts = {
        "a": 1,
        "a\x00": 2,
        "fifteen letters": 3,
        "fifteen letters!": 4,
        "many": 300,
    }
    token_counts |= {f" word{i}": i for i in range(200)}
    count_cache = TokenCountCache(
        pa.array(list(token_counts), pa.large_string()),
        np.array(list(token_counts.values())),
        bits=8,
    )
    lookup_keys = [*token_counts, "b", "a\x00\x00", "fifteen letters?"]
    results = dict(
        zip(lookup_keys, count_cache.get(pa.array(lookup_keys, pa.large_string())))
    )
    assert all(
        count in (-1, token_counts.get(pretoken)) for pretoken, count in results.items()
    )
    assert results["a"] == 1
    assert 100 < sum(count >= 0 for count in results.values()) < len(token_counts)


@pytest.mark.parametrize("name", [BYTE_BPE, PIECE_BPE])
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_text(1, 30_000),
        make_large_vocab_text(2, 5000),
    ]
    docs_df = make_documents(spark, texts).selectExpr(
        "nullif(doc_id, 4) AS doc_id", "text", "'old' AS n_tokens"
    )
    counts_df = count_tokens(docs_df, tokenizer_path(name))
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(reference_token_ids(name, text)) for text in texts
    ]


@pytest.mark.parametrize("texts", [[], [None], ["nothing recurs"]])
def test_counts_tokens_with_no_frequent_pretokens_to_cache(spark, texts):
    counts_df = count_tokens(make_documents(spark, texts), tokenizer_path(PIECE_BPE))
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(reference_token_ids(PIECE_BPE, text)) for text in texts
    ]


def test_finds_frequent_pretokens_across_partitions_and_text_positions(spark):
    texts = [
        f"{make_large_vocab_text(seed, 50)}{' everywhere' * 10}" for seed in range(140)
    ] + [make_large_vocab_text(0, 2000) + " late" * 700]
    tokenizer = BroadcastTokenizer(spark, tokenizer_path(PIECE_BPE))
    pretokens = find_frequent_pretokens(
        make_documents(spark, texts).repartition(70), tokenizer, size=20
    ).to_pylist()
    assert pretokens[:2] == [" everywhere", " late"]
    assert len(pretokens) <= 20


def test_cache_built_from_another_corpus_gives_same_counts(spark):
    count_cache = build_token_count_cache(
        make_documents(spark, [make_text(1, 500)]), tokenizer_path(PIECE_BPE)
    )
    assert count_cache.get(
        pa.array([" river", " Fluss"], pa.large_string())
    ).tolist() == [1, -1]
    texts = [make_text(2, 500), make_text(3, 500, "de")]
    counts_df = count_tokens(
        make_documents(spark, texts), tokenizer_path(PIECE_BPE), frequent=count_cache
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(reference_token_ids(PIECE_BPE, text)) for text in texts
    ]


def test_rejects_tokenizer_incompatible_with_pretoken_encoding(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = tokenizers.normalizers.Prepend("#")
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="beyond a space"):
        BroadcastTokenizer(spark, str(tmp_path / "prefixing.json"))


def test_counts_corpus_tokens_without_shuffle(spark, small_dir):
    counts_df = document_token_counts(spark, small_dir)
    assert "Exchange" not in get_executed_plan(counts_df)
    rows_by_id = collect_by_id(counts_df)
    for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        n_tokens = len(reference_token_ids(PIECE_BPE, doc.text))
        assert rows_by_id[doc.doc_id][1:] == (
            len(doc.text.encode()),
            n_tokens,
            n_tokens > TOKEN_LIMIT,
        )
