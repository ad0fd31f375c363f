"""Distributed reader for the raw label file: a single JSON object, {"target": {id: label, ...}}, of any size.

A standard JSON parser would load the whole object in one task. This reader instead uses commas as line separators,
so Spark splits the file into fragments in parallel. A fragment beginning with a quoted number and a colon starts an
entry. A fragment from inside a string cannot match, because its quotes would be escaped.

Executors validate complete entries with a regex. The remaining fragments, typically just the first and last, go
through one `JsonStructureParser` per split, also on the executors. Together, these checks accept a file only if all of
it is valid JSON. Only per-split summaries are collected to the driver.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.rules import FRAUD_LABEL
from cardmart.session import create_small_dataframe
from cardmart.sources import files, json_outline
from cardmart.sources.csv_files import write_csv
from cardmart.sources.json_outline import (
    WHITESPACE_PATTERN,
    SCALAR_PATTERN,
    MalformedJsonError,
    JsonStructureParser,
    ParserState,
    compute_state_transitions,
)
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import materialize, report, get_run_timestamp

ENTRY_START_PATTERN = (
    rf'\A{WHITESPACE_PATTERN}"(-?[0-9]++)"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}'
)
COMPLETE_ENTRY_PATTERN = (
    rf"{ENTRY_START_PATTERN}(?:{SCALAR_PATTERN}){WHITESPACE_PATTERN}\z"
)
PLACEHOLDER_ENTRY = b'"0": null'

# JSON allows any letter to be written as a Unicode escape.
FRAUD_LABEL_PATTERN = (
    '"'
    + "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in FRAUD_LABEL)
    + '"'
)

# A block's fragments in order, each paired with the range of positions it represents.
FragmentRuns = Iterator[tuple[range, bytes]]

log = logging.getLogger("cardmart")

# Serialize the module with the tasks so this library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(json_outline)


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Return one `is_fraud` label per `transaction_id` in the `target` object, keeping the last entry for each ID.

    Other top-level members and keys that are not IDs are ignored. Any malformed JSON raises `MalformedJsonError`.
    """
    irregular_sql = f"if(is_valid_utf8(value) AND value RLIKE r'{COMPLETE_ENTRY_PATTERN}', NULL, binary(value)) AS irregular"
    # `place` values are consecutive within a block, which is one input split.
    ordering_exprs = (
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    fragments_df = spark.read.text(path, lineSep=",").select(
        *map(F.expr, (*ordering_exprs, irregular_sql)), *_parse_entry()
    )
    fragments_df = materialize(fragments_df, "label-pieces")

    indexed_df = _with_positions(fragments_df)
    parser, nested_df = _parse_structure(indexed_df)
    spans = parser.member_spans()
    # Spark's text reader emits no fragment after a trailing comma, so check the last byte directly.
    if (
        files.read_bytes(spark, path, start=files.size_in_bytes(spark, path) - 1)
        == b","
    ):
        raise MalformedJsonError("the file ends in a comma")

    spans_sql = ", ".join(
        f"array({start}L, {end}L)" for start, end in spans or [(0, 0)]
    )
    entries_df = indexed_df.where(
        f"exists(array({spans_sql}), span -> position > span[0] AND position <= span[1])"
    )
    entries_df = entries_df.select("position", "transaction_id", "is_fraud").join(
        nested_df, "position", "left_anti"
    )
    if parser.first_entry:
        key, value = parser.first_entry
        first_entry_df = create_small_dataframe(
            spark, [{"value": f"{json.dumps(key)}: {value}"}], "value string"
        )
        entries_df = entries_df.union(first_entry_df.select(F.lit(-1), *_parse_entry()))
    labels_df = entries_df.groupBy("transaction_id").agg(
        F.max_by("is_fraud", "position").alias("is_fraud")
    )
    return labels_df.where("transaction_id IS NOT NULL")


def _parse_entry() -> list[Column]:
    """Extract `transaction_id` and `is_fraud` from the fragment in `value`. The ID is null unless it starts an entry."""
    is_fraud_sql = rf"""(contains(value, '{FRAUD_LABEL}') OR contains(value, r'\u'))
                    AND value RLIKE r'{ENTRY_START_PATTERN}{FRAUD_LABEL_PATTERN}' AS is_fraud"""
    return [
        F.expr(
            f"try_cast(regexp_extract(value, r'{ENTRY_START_PATTERN}') AS BIGINT) AS transaction_id"
        ),
        F.expr(is_fraud_sql),
    ]


def _with_positions(fragments_df: DataFrame) -> DataFrame:
    """Add each fragment's `position` in the file and its block's position range, [`starts`, `follows`)."""
    blocks, total = [], 0
    for block, first_row_id, row_count in sorted(
        fragments_df.groupBy("block").agg(F.min("place"), F.count("*")).collect()
    ):
        blocks.append(
            {
                "block": block,
                "offset": total - first_row_id,
                "starts": total,
                "follows": total + row_count,
            }
        )
        total += row_count
    # With one row per split, the offsets are small enough to broadcast.
    offsets_df = create_small_dataframe(
        fragments_df.sparkSession,
        blocks,
        "block bigint, offset bigint, starts bigint, follows bigint",
    )
    return fragments_df.join(F.broadcast(offsets_df), "block").withColumn(
        "position", F.expr("place + offset")
    )


def _parse_structure(indexed_df: DataFrame) -> tuple[JsonStructureParser, DataFrame]:
    """Return the merged parser for the file and the `position` of each fragment that starts in a nested object."""

    def compute_block_transitions(block: int, runs: FragmentRuns) -> Iterator[dict]:
        yield {
            "summary": json.dumps(
                compute_state_transitions(
                    fragment.decode(errors="replace") for _, fragment in runs
                )
            )
        }

    initial_states, state = {}, None
    for block, transitions in _collect_block_summaries(
        _map_blocks(indexed_df, compute_block_transitions)
    ):
        initial_states[block], state = state, (state or ParserState()).after(
            transitions
        )

    def validate_block(block: int, runs: FragmentRuns) -> Iterator[dict]:
        block_parser = JsonStructureParser("target", initial_states[block])
        try:
            for positions, fragment in runs:
                if block_parser.in_nested_object:
                    yield from ({"position": position} for position in positions)
                block_parser.feed(positions.start, fragment.decode())
            summary = block_parser.summary()
        except UnicodeDecodeError:
            summary = {"damage": f"the text after comma {positions.start} is not UTF-8"}
        except MalformedJsonError as error:
            summary = {"damage": str(error)}
        yield {"summary": json.dumps(summary)}

    parser = JsonStructureParser("target")
    results_df = materialize(_map_blocks(indexed_df, validate_block), "label-outline")
    # Initial states are only reliable up to the first error, so report that one.
    for _, summary in _collect_block_summaries(results_df):
        if "damage" in summary:
            raise MalformedJsonError(summary["damage"])
        parser.extend(summary)
    return parser, results_df.select("position").dropna()


def _map_blocks(
    indexed_df: DataFrame, process_block: Callable[[int, FragmentRuns], Iterator[dict]]
) -> DataFrame:
    """Stream each block's runs through `process_block` on the executors. Each result has a `position` or a `summary`."""
    schema = pa.schema(
        {"block": pa.int64(), "position": pa.int64(), "summary": pa.string()}
    )

    def iter_runs(
        rows: Iterator[dict], next_position: int, block_end: int
    ) -> FragmentRuns:
        for row in rows:
            if next_position < row["position"]:
                yield range(next_position, row["position"]), PLACEHOLDER_ENTRY
            next_position = row["position"] + 1
            yield range(row["position"], next_position), (
                PLACEHOLDER_ENTRY if row["irregular"] is None else row["irregular"]
            )
        if next_position < block_end:
            yield range(next_position, block_end), PLACEHOLDER_ENTRY

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            {"block": block, **result}
            for (block, *bounds), block_rows in groupby(
                rows, lambda row: (row["block"], row["starts"], row["follows"])
            )
            for result in process_block(block, iter_runs(block_rows, *bounds))
        )
        while batch := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(batch, schema)

    # Always include each block's first fragment, so blocks containing only complete entries are still processed.
    filtered_df = indexed_df.where("irregular IS NOT NULL OR position = starts")
    filtered_df = filtered_df.select(
        "block", "starts", "follows", "position", "irregular"
    )
    sorted_df = filtered_df.repartition("block").sortWithinPartitions("position")
    return sorted_df.mapInArrow(
        process_partition, "block bigint, position bigint, summary string"
    )


def _collect_block_summaries(results_df: DataFrame) -> list[tuple[int, dict | list]]:
    """Collect (block, summary) pairs to the driver in file order."""
    return [
        (block, json.loads(text))
        for block, text in sorted(
            results_df.select("block", "summary").dropna().collect()
        )
    ]


def load_label_file(labels_table: VersionedTable, path: str, output_dir: str) -> bool:
    """Replace the stored labels and return True if the file is valid. Otherwise report the error and return False."""
    try:
        labels_df = read_label_file(labels_table.spark, path)
    except MalformedJsonError as error:
        log.warning("Refused %s: %s", path, error)
        report(
            labels_table.spark,
            output_dir,
            "load_label_file",
            file=path,
            accepted=False,
            reason=str(error),
        )
        return False
    labels_table.write(labels_df, key="transaction_id")
    report(labels_table.spark, output_dir, "load_label_file", file=path, accepted=True)
    return True


def convert_label_file(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Write the file's labels as CSV, with 1 for fraud and 0 otherwise, and return the written rows."""
    parsed_df = read_label_file(spark, path).selectExpr(
        "transaction_id", "bigint(is_fraud) AS is_fraud"
    )
    labels_df = materialize(parsed_df, "labels")
    csv_dir = f"{output_dir}/fraud_labels/{get_run_timestamp()}"
    write_csv(labels_df, csv_dir)
    report(
        spark,
        output_dir,
        "convert_label_file",
        folder=csv_dir,
        rows_written=labels_df.count(),
    )
    return labels_df
