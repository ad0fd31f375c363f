"""ORC storage for token ids, sorted by document id.

    <store>/tokens/   doc_id, shard, offset (token offset within the shard), n_tokens, ids; one file per shard
    <store>/shards/   one row per shard: doc_id range, document and token counts, and global token offset

ORC compresses the ids with integer run-length encoding. Files are split into stripes that tasks read in parallel.
Row indexes and Bloom filters on doc_id let readers skip stripes and row groups without the requested documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.batches import iter_bounded_batches, prepare_workers
from cardmart.llm.columns import text_or_empty
from cardmart.llm.tokenizer import BroadcastTokenizer

TOKEN_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    stripe_bytes: int = 16 * 2**20,
    index_stride: int = 1000,
) -> None:
    """Encode each document, append `end_id`, and write a token store to `path`. Fails if one already exists there.

    Each document is stored as one row regardless of length, and a null or empty text encodes to just `end_id`. Null
    keys sort first. Rows with duplicate keys are all written, ordered by text. Empty input produces an empty store.
    Other columns are dropped, regardless of their names. The only shuffle is the range partitioning before encoding.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = tokenizer.encoder(), 0
        for batch in batches:
            for rows, texts in iter_bounded_batches(batch["text"]):
                ids, bounds = append_end_ids(*encoder.encode(texts), end_id)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "shard": batch["shard"][rows],
                        "offset": tokens_written + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": pa.ListArray.from_arrays(bounds, ids.view(np.int32)),
                    }
                )
                tokens_written += len(ids)

    (
        docs.select(
            F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(encode_shard, TOKEN_SCHEMA)
        .write.options(
            **{
                "compression": "zstd",
                # Bit-pack each run at the width its ids need instead of rounding up to whole bytes.
                "orc.encoding.strategy": "COMPRESSION",
                "orc.stripe.size": stripe_bytes,
                "orc.rows.between.memory.checks": index_stride,
                "orc.row.index.stride": index_stride,
                "orc.bloom.filter.columns": "doc_id",
                "orc.bloom.filter.fpp": 0.01,
            }
        )
        .orc(f"{path}/tokens")
    )
    # The unpartitioned window is safe because its input has only one row per file.
    _read_token_files(spark, path).groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    ).selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
    ).write.orc(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filters on doc_id are pushed down to the ORC indexes.
    """
    # Safe to broadcast: one row per file is smaller than the file listing Spark already holds in memory.
    shard_offsets = (
        spark.read.schema(SHARD_SCHEMA).orc(f"{path}/shards").select("shard", "start")
    )
    joined = _read_token_files(spark, path).join(F.broadcast(shard_offsets), "shard")
    return joined.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def append_end_ids(
    ids: np.ndarray, bounds: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each document and return the updated ids and bounds."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def _read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKEN_SCHEMA).orc(f"{path}/tokens")
