"""Arrow UDF helpers for running NumPy and Arrow code over a text column in size-bounded batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardmart.llm.columns import text_or_empty, with_struct_fields
from cardmart.sources import files
from cardmart.workspace import create_scratch_dir

# Intermediate arrays use tens of bytes per byte of text, so the batch size determines worker memory usage.
BATCH_BYTES = 2 * 2**20
# Spark holds several off-heap copies of a batch (64 MB each by default) while sending it to Python.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 * BATCH_BYTES

TextFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def with_text_features(
    df: DataFrame,
    text_col: str | Column,
    schema: str,
    batch_fn: TextFunction,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to the text column. Does not shuffle."""
    return with_struct_fields(
        df, apply_text_udf(df.sparkSession, text_col, schema, batch_fn, batch_bytes)
    )


def apply_text_udf(
    spark: SparkSession,
    text_col: str | Column,
    schema: str,
    batch_fn: TextFunction,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Return a struct column computed by `batch_fn`, which maps a batch's distinct, non-null texts to one array per field."""
    prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def evaluate(texts: pa.Array) -> pa.Array:
        results = []
        for _, batch in iter_bounded_batches(texts, batch_bytes):
            encoded = pc.dictionary_encode(batch)
            columns = [
                pa.array(values, field.type)
                for values, field in zip(batch_fn(encoded.dictionary), fields)
            ]
            results.append(
                pa.StructArray.from_arrays(columns, fields=fields).take(encoded.indices)
            )
        return pa.concat_arrays(results)

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it in filters.
    return F.arrow_udf(evaluate, return_type).asNondeterministic()(
        text_or_empty(text_col)
    )


def iter_bounded_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive (slice, batch) pairs. A batch may exceed `batch_bytes`, but by less than its first text's size."""
    # Add a fixed per-row overhead so batches of empty strings are also bounded.
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    _, starts = np.unique(np.cumsum(sizes) // batch_bytes, return_index=True)
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, stop), texts[start:stop]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers so they can import it without a local installation.

    Also sets the Arrow batch size limit, unless the session already configures one.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            spark.sparkContext.addPyFile(_write_archive(spark))
            _prepared_contexts.add(spark.sparkContext)


def _write_archive(spark: SparkSession) -> str:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs, path = files.resolve_hadoop_path(
        spark, f"{create_scratch_dir(spark, 'library')}/{package_dir.name}-workers.zip"
    )
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return fs.makeQualified(path).toString()
