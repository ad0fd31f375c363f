import random
import zlib

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from cardmart.llm.queries import stored_token_ids
from cardmart.llm.token_store import read_tokens, write_tokens
from cardmart.llm.tokenizer import tokenizer_path
from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    make_documents,
    make_large_vocab_text,
    reference_token_ids,
    make_text,
)
from tests.support import make_dataframe

EOS_TOKEN_ID = 50256


def test_round_trip_returns_all_token_ids_in_key_order(
    spark, as_on_a_cluster, tmp_path
):
    rows = [
        (None, "no key"),
        (-7, "a"),
        (-7, "b"),
        (-7, "b"),
        *enumerate([*EDGE_CASE_TEXTS, make_text(1, 50_000)]),
        (2**62, "z"),
    ]
    docs_df = make_dataframe(
        spark, "doc_id long, text string", *random.Random(1).sample(rows, len(rows))
    )
    write_tokens(
        docs_df.selectExpr("*", "1 AS shard", "2 AS ids"),
        str(tmp_path),
        tokenizer_path(BYTE_BPE),
        EOS_TOKEN_ID,
    )

    expected, offset = [], 0
    for doc_id, text in rows:
        ids = [*reference_token_ids(BYTE_BPE, text), EOS_TOKEN_ID]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    assert read_tokens(spark, str(tmp_path)).orderBy("start").collect() == expected
    # Read with PyArrow to verify that the ORC files are physically stored in the same order.
    files = sorted(tmp_path.glob("tokens/*.orc"))
    assert len(files) > 1
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == [row[3] for row in expected]


def test_stripes_are_read_in_parallel_and_indexes_prune_row_groups(
    spark, settings, tmp_path
):
    settings("spark.sql.shuffle.partitions", "1")
    docs_df = make_dataframe(
        spark,
        "doc_id long, text string",
        *((2 * i, make_large_vocab_text(i, 40)) for i in range(4000)),
    )
    write_tokens(
        docs_df,
        str(tmp_path),
        tokenizer_path(BYTE_BPE),
        EOS_TOKEN_ID,
        stripe_bytes=2**16,
    )
    (file,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(file).nstripes > 1

    settings("spark.sql.files.maxPartitionBytes", str(2**16))
    assert (
        read_tokens(spark, str(tmp_path))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )

    def count_matched_and_scanned_rows(doc_id):
        filtered_df = read_tokens(spark, str(tmp_path)).where(f"doc_id = {doc_id}")
        matched_rows = filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(matched_rows), scan.metrics().apply("numOutputRows").value()

    settings("spark.sql.adaptive.enabled", "false")
    assert count_matched_and_scanned_rows(3000) == (1, 1000)
    # This ID is within a row group's min/max range, so only the Bloom filter can prune that group.
    assert count_matched_and_scanned_rows(3001) == (0, 0)


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_tokens(
        make_documents(spark, []), str(tmp_path), tokenizer_path(BYTE_BPE), EOS_TOKEN_ID
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            make_documents(spark, ["text"]),
            str(tmp_path),
            tokenizer_path(BYTE_BPE),
            EOS_TOKEN_ID,
        )


def test_stored_corpus_matches_reference_tokenizer(spark, small_dir):
    expected, offset = [], 0
    for doc in sorted(spark.read.parquet(f"{small_dir}/documents.parquet").collect()):
        ids = np.array([*reference_token_ids(BYTE_BPE, doc.text), 0], "<u4")
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(stored_token_ids(spark, small_dir).collect()) == expected
