"""Versioned Parquet tables with atomic full-table and partition-level overwrites.

    <table>/v000001/rows/key_range=17/   keyed tables are partitioned by key range
    <table>/v000001/rows/key_range=18/
    <table>/v000002/rows/key_range=18/   a merge rewrites only the affected partitions
    <table>/v000002/changes/             rows deleted and inserted by the merge, for downstream consumers
    <table>/v000002/_commit.json         maps each partition to the version that stores it
    <table>/v000003/                     an interrupted write: it has no commit, so readers ignore it

Unkeyed tables store their files directly in the version directory. Both layouts are read with a single scan.

Every write goes to a new directory and becomes visible only on commit. As a result, an interrupted job leaves the last
committed version readable, running queries keep their input files, and a table can be overwritten from its own data.
This module never deletes files; `VersionedTable.superseded` lists the paths a retention job can remove. Each table must
have a single writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from cardmart.operators.differences import WEIGHT_COLUMN
from cardmart.operators.joins import (
    estimate_size_bytes,
    filter_by_keys,
    null_safe_join,
    estimate_num_partitions,
)
from cardmart.session import create_empty_dataframe
from cardmart.sources import files

COMMIT_FILE = "_commit.json"
VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)")

# A key range covers 2 ** RANGE_BITS consecutive ids (a few hundred megabytes of facts) or 2 ** DAY_BITS days. Ids increase
# over time, so a batch touches few ranges. Ranges wrap modulo MAX_PARTITIONS to cap the partition count for sparse ids.
KEY_RANGE_COLUMN = "key_range"
RANGE_BITS = 24
DAY_BITS = 4
MAX_PARTITIONS = 1024

# Each id range is split into 2 ** SLICE_BITS slices so it can be joined and written in parallel.
SLICE_BITS = 4
CROWDED_SLICE_ROWS = 2**21

# A merge compacts files whose average size is below this threshold. Rows in larger files are not shuffled.
SMALL_FILE_BYTES = 2**20
# Up to this many columns, shuffling whole rows is as cheap as shuffling only their keys and row positions.
MAX_NARROW_COLUMNS = 4


class TableNotFoundError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class Version:
    """Commit metadata. `partitions` maps each partition name to the version that stores its files."""

    number: int
    schema: dict
    compression: str = "snappy"
    batch_id: int | None = None
    key: str | None = None
    partitions: dict[str, int] = field(default_factory=dict)
    is_merge: bool = False


class VersionedTable:
    """A versioned Parquet table.

    A write can record a `batch_id` to track the writer's progress through its input. Streaming jobs check it
    after a restart to avoid applying a replayed batch twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest() is not None

    def version(self) -> Version:
        """Return the latest committed version."""
        latest = self._newest()
        if latest is None:
            raise TableNotFoundError(f"No complete version of {self.path}")
        return latest

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether `batch_id` is the last micro-batch committed to the table."""
        return (
            batch_id is not None
            and self.exists()
            and self.version().batch_id == batch_id
        )

    def locations(self) -> list[str]:
        """Return the directories containing the current version's Parquet files."""
        return self._locations(self.version())

    def superseded(self) -> list[str]:
        """Return the old version and partition directories that the current version no longer references."""
        latest = self.version()
        active_paths = set(self.locations())
        paths = []
        for number in (number for number in self._numbers() if number < latest.number):
            if number in latest.partitions.values():
                paths += [
                    f"{self._folder(number)}/rows/{name}"
                    for name in self._partitions_in(number)
                ]
            else:
                paths.append(self._folder(number))
        return [path for path in paths if path not in active_paths]

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        version = self.version()
        return self._scan(StructType.fromJson(version.schema), self._locations(version))

    def read_around(self, keys: DataFrame, schema: StructType) -> DataFrame:
        """Read the partitions matching the first column of `keys`, pruning the rest.

        Returns an empty DataFrame if the table does not exist. Columns in `schema` missing from the table are null.
        """
        return self._scan(
            schema,
            (
                self._locations(self.version(), _get_partitions_for_keys(keys))
                if self.exists()
                else []
            ),
        )

    def read_keys(self, keys: DataFrame, schema: StructType) -> DataFrame:
        """Return the rows from `read_around` that match `keys`, using null-safe equality."""
        existing_df = self.read_around(keys, schema)
        if _is_large_wide_scan(existing_df):
            return filter_by_keys(existing_df, keys, keep=True)
        return null_safe_join(existing_df, keys.distinct(), keys.columns, "left_semi")

    def write(
        self,
        rows: DataFrame,
        *,
        key: str | None = None,
        compression: str = "snappy",
        batch_id: int | None = None,
        observe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the stored rows.

        Set `key` to an id or date column if the table will receive merges. `observe` can attach an observation to the
        final write stage, where retried tasks are counted only once. The output of `join_by_key_range` is written
        without another shuffle.
        """
        version_number = self._next_number()
        schema = (rows.drop(KEY_RANGE_COLUMN) if key else rows).schema
        if key and KEY_RANGE_COLUMN not in rows.columns:
            rows = _repartition_by_key_range(rows, key)
        partitions = self._write_rows(rows, version_number, key, compression, observe)
        self.commit(
            Version(
                version_number,
                schema.jsonValue(),
                compression,
                batch_id,
                key,
                partitions,
            )
        )
        return self.read()

    def change(
        self,
        changes: DataFrame,
        key: Sequence[str],
        batch_id: int | None = None,
        compression: str = "snappy",
    ) -> DataFrame:
        """Merge deletes (`weight` -1) and inserts (`weight` +1) into the table and return the stored changes.

        Only the affected partitions, determined by the first column of `key`, are read and rewritten.
        """
        version_number = self._next_number()
        schema = changes.drop(WEIGHT_COLUMN).schema
        changes.write.parquet(f"{self._folder(version_number)}/changes")
        changes = self._changes(schema, version_number)
        affected_partitions = _get_partitions_for_keys(changes.select(key[0]))

        previous = self._newest() or Version(0, {}, key=key[0])
        if previous.key not in (None, key[0]):
            raise ValueError(
                f"{self.path} is partitioned by {previous.key}, not by {key[0]}"
            )
        existing_df = self._scan(schema, self._locations(previous, affected_partitions))
        delete_keys = changes.where(f"{WEIGHT_COLUMN} < 0").select(*key)
        inserts = changes.where(f"{WEIGHT_COLUMN} > 0").drop(WEIGHT_COLUMN)
        if previous.key and _is_large_wide_scan(existing_df):
            unchanged_df = filter_by_keys(existing_df, delete_keys, keep=False)
            merged_df = unchanged_df.withColumn(
                KEY_RANGE_COLUMN, _key_range_expr(unchanged_df, key[0])
            ).unionByName(_repartition_by_key_range(inserts, key[0]))
        else:
            merged_df = _repartition_by_key_range(
                null_safe_join(existing_df, delete_keys, key, "left_anti").unionByName(
                    inserts
                ),
                key[0],
            )
        partitions = {
            name: source_version
            for name, source_version in previous.partitions.items()
            if name not in affected_partitions
        }
        partitions |= self._write_rows(merged_df, version_number, key[0], compression)
        self.commit(
            Version(
                version_number,
                schema.jsonValue(),
                compression,
                batch_id,
                key[0],
                partitions,
                is_merge=True,
            )
        )
        return changes

    def last_changes(self) -> DataFrame:
        """Return the weighted change rows of the latest version, which must be a merge."""
        latest = self.version()
        return self._changes(StructType.fromJson(latest.schema), latest.number)

    def changes_since(self, version_number: int | None) -> DataFrame | None:
        """Return the weighted change rows of all merges after `version_number`.

        Returns None if that history is unavailable or the table has since been overwritten.
        """
        latest = self.version()
        available_numbers = self._numbers()
        if version_number is None or not set(
            range(version_number, latest.number + 1)
        ) <= set(available_numbers):
            return None
        later_versions = list(
            filter(
                None, map(self._version, range(version_number + 1, latest.number + 1))
            )
        )
        if not all(version.is_merge for version in later_versions):
            return None
        return self._changes(
            StructType.fromJson(latest.schema),
            *(version.number for version in later_versions),
        )

    def commit(self, version: Version) -> None:
        """Commit a fully written version, making it visible to readers."""
        files.write_text(
            self.spark,
            f"{self._folder(version.number)}/{COMMIT_FILE}",
            json.dumps(asdict(version)),
        )

    def _write_rows(
        self,
        rows: DataFrame,
        version_number: int,
        key: str | None,
        compression: str,
        observe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> dict[str, int]:
        """Write a version's data files and return its partitions. If `key` is set, `rows` must include KEY_RANGE_COLUMN."""
        if key:
            rows = rows.sortWithinPartitions(KEY_RANGE_COLUMN, key)
        writer = (observe(rows) if observe else rows).write.option(
            "compression", compression
        )
        if not key:
            writer.parquet(self._folder(version_number))
            return {}
        writer.partitionBy(KEY_RANGE_COLUMN).parquet(
            f"{self._folder(version_number)}/rows"
        )
        return dict.fromkeys(self._partitions_in(version_number), version_number)

    def _locations(
        self, version: Version, partition_filter: Collection[str] | None = None
    ) -> list[str]:
        if version.key is None:
            return [self._folder(version.number)]
        names = [
            name
            for name in version.partitions
            if partition_filter is None or name in partition_filter
        ]
        return [
            f"{self._folder(version.partitions[name])}/rows/{name}" for name in names
        ]

    def _partitions_in(self, version_number: int) -> list[str]:
        names = files.list_names(self.spark, f"{self._folder(version_number)}/rows")
        return [name for name in names if name.startswith(KEY_RANGE_COLUMN)]

    def _changes(self, schema: StructType, *version_numbers: int) -> DataFrame:
        change_schema = StructType(list(schema)).add(WEIGHT_COLUMN, "long")
        return self._scan(
            change_schema,
            [f"{self._folder(number)}/changes" for number in version_numbers],
        )

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_dataframe(self.spark, schema)
        )

    def _newest(self) -> Version | None:
        return next(filter(None, map(self._version, reversed(self._numbers()))), None)

    def _version(self, version_number: int) -> Version | None:
        commit_path = f"{self._folder(version_number)}/{COMMIT_FILE}"
        return (
            Version(**json.loads(files.read_bytes(self.spark, commit_path)))
            if files.exists(self.spark, commit_path)
            else None
        )

    def _numbers(self) -> list[int]:
        matches = map(
            VERSION_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _next_number(self) -> int:
        return max(self._numbers(), default=0) + 1

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/v{version_number:06d}"


def join_by_key_range(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left-join two large tables on an id, so that `VersionedTable.write` with the same key can reuse the shuffle.

    Each partition slice is assigned to one task and written as one file of adjacent ids. If the slices are skewed
    (e.g. ids differ only in their highest bits), the join falls back to hash partitioning and the write shuffles again.
    """
    # An odd task count also spreads out slices that are a power of two apart.
    num_tasks = min(estimate_num_partitions(rows), MAX_PARTITIONS << SLICE_BITS) | 1
    slice_id = F.pmod(
        F.shiftright(F.col(key).cast("bigint"), RANGE_BITS - SLICE_BITS),
        MAX_PARTITIONS << SLICE_BITS,
    )
    if (
        num_tasks > 1
        and rows.groupBy(slice_id)
        .count()
        .where(f"count > {CROWDED_SLICE_ROWS}")
        .collect()
    ):
        return rows.join(other.hint("merge"), key, "left")

    def repartition_by_slice(df: DataFrame) -> DataFrame:
        assigned_df = df.withColumns(
            {
                KEY_RANGE_COLUMN: _key_range_expr(df, key),
                "_task": F.pmod(slice_id, num_tasks).cast("int"),
            }
        )
        return assigned_df.repartitionById(num_tasks, "_task")

    return (
        repartition_by_slice(rows)
        .join(
            repartition_by_slice(other).hint("merge"),
            [KEY_RANGE_COLUMN, key, "_task"],
            "left",
        )
        .drop("_task")
    )


def _repartition_by_key_range(rows: DataFrame, key: str) -> DataFrame:
    """Add KEY_RANGE_COLUMN and rebalance on it, splitting large partitions across tasks."""
    return rows.withColumn(KEY_RANGE_COLUMN, _key_range_expr(rows, key)).hint(
        "rebalance", KEY_RANGE_COLUMN
    )


def _is_large_wide_scan(df: DataFrame) -> bool:
    """Return whether the scan reads wide rows from large files."""
    if len(df.columns) <= MAX_NARROW_COLUMNS:
        return False
    return 0 < len(df.inputFiles()) * SMALL_FILE_BYTES <= estimate_size_bytes(df)


def _key_range_expr(rows: DataFrame, key: str) -> Column:
    is_date = isinstance(rows.schema[key].dataType, DateType)
    range_id = (
        F.shiftright(F.unix_date(key), DAY_BITS)
        if is_date
        else F.shiftright(key, RANGE_BITS)
    )
    return F.coalesce(F.pmod(range_id, F.lit(MAX_PARTITIONS)), F.lit(0))


def _get_partitions_for_keys(keys: DataFrame) -> set[str]:
    """Return the partition names (at most MAX_PARTITIONS) for the values in the first column of `keys`."""
    range_ids = keys.select(_key_range_expr(keys, keys.columns[0])).distinct().collect()
    return {f"{KEY_RANGE_COLUMN}={range_id}" for (range_id,) in range_ids}
