"""Directories for intermediate tables and job outputs, on storage that survives executor loss."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardmart.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

log = logging.getLogger("cardmart")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="cardmart-")).as_uri()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/cardmart/{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory under the checkpoint directory. It is deleted on application exit."""
    path = new_temp_path(spark, purpose)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch directory and read them back, so they are computed only once.

    Unlike a cached DataFrame, the result survives executor loss, has a truncated lineage and has a known size.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch directory when the block exits. Use in long-running applications."""
    scratch_dir = create_scratch_dir(rows.sparkSession, purpose)
    try:
        yield _write_and_reload(rows, scratch_dir)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _write_and_reload(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def report(spark: SparkSession, output_dir: str, job: str, **metrics: object) -> None:
    """Log a run's metrics and write them as JSON under `output_dir`/reports."""
    metrics_json = json.dumps(metrics, default=str)
    log.info("%s: %s", job, metrics_json)
    files.write_text(
        spark, f"{output_dir}/reports/{job}-{get_run_timestamp()}.json", metrics_json
    )


def get_run_timestamp() -> str:
    """Return the current UTC time as a sortable string for use in file names."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
