"""Run the five build stages in order and resume interrupted builds.

The warehouse journal gets a numbered entry whenever a build starts or a stage finishes writing its tables.
The latest entry determines which stages are up to date. As a result, tables from an earlier build are never
mistaken for current ones, and rerunning a stage invalidates all downstream stages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import asdict
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from cardmart.model.dimensions import DIMENSION_KEYS
from cardmart.model.star import ANALYSIS_TABLES, FACT_TABLE, STAR_TABLES
from cardmart.plans import export, stages
from cardmart.plans.inputs import BuildInputs
from cardmart.plans.warehouse import CheckResult, Warehouse
from cardmart.quality.keys import dimensions_by_key
from cardmart.rules import SNAPSHOT_DATE
from cardmart.session import run_concurrently
from cardmart.sources import files
from cardmart.workspace import get_run_timestamp

# Stages in dependency order, each mapped to its layer and output tables.
STAGES = {
    "staging": ("staging", stages.STAGING_TABLES),
    "dimensions": ("model", tuple(DIMENSION_KEYS)),
    "fact": ("model", (FACT_TABLE,)),
    "analysis": ("model", ANALYSIS_TABLES),
    "export": ("export", STAR_TABLES),
}
STAGE_ORDER = tuple(STAGES)

JOURNAL_ENTRY_PATTERN = re.compile(r"(\d+)-(\w+)\.json")
STARTED = "started"

# Row counts supplied with the bank's initial full load.
INITIAL_LOAD_ROW_COUNTS = {
    "transactions": 13_305_915,
    "users": 2_000,
    "cards": 6_146,
    "mcc": 109,
    "fraud_labels": 8_914_963,
    "dim_customer": 2_000,
    "dim_card": 6_146,
    "dim_mcc": 109,
    "dim_date": 3_591,
    "fact_transactions": 13_305_915,
    "customer_value": 1_219,
    "monthly_trend": 118,
}


class MissingPrerequisiteError(RuntimeError):
    """Raised when a stage is requested before its upstream stages have finished."""


class Build:
    """A single run of the build pipeline.

    `snapshot` is the last date covered by the sources. `expected` maps staging or model table names to externally
    supplied row counts, which are checked against the written tables. `strict` is passed to `stages.build_staging`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        inputs: BuildInputs,
        *,
        resume: bool = False,
        snapshot: date = SNAPSHOT_DATE,
        expected: Mapping[str, int] | None = None,
        strict: bool = False,
    ):
        """Start a new build, or continue the warehouse's latest build, if any, when `resume` is set."""
        unknown_tables = sorted(
            set(expected or ())
            - {name for _, table_names in STAGES.values() for name in table_names}
        )
        if unknown_tables:
            raise ValueError(
                f"Rows are expected of tables that a build does not have: {unknown_tables}"
            )
        self.warehouse = warehouse
        self.inputs = inputs
        self.snapshot = snapshot
        self.expected = expected or {}
        self.strict = strict
        if not resume:
            self._record(STARTED)

    def run(self, last_stage: str = STAGE_ORDER[-1]) -> dict[str, list[CheckResult]]:
        """Run pending stages up to and including `last_stage`, and return their check results."""
        pending_stages = STAGE_ORDER[
            len(self.finished_stages()) : STAGE_ORDER.index(last_stage) + 1
        ]
        return {stage: self._run_and_record(stage) for stage in pending_stages}

    def run_stage(self, stage: str) -> list[CheckResult]:
        """Run one stage and return its check results. All upstream stages must have finished in this build."""
        missing_stages = STAGE_ORDER[
            len(self.finished_stages()) : STAGE_ORDER.index(stage)
        ]
        if missing_stages:
            raise MissingPrerequisiteError(
                f"The {stage} stage needs these stages first: {', '.join(missing_stages)}"
            )
        return self._run_and_record(stage)

    def finished_stages(self) -> list[str]:
        """Return the stages up to the latest journal entry, stopping before the first with a missing table."""
        _, last_event = self._last_entry()
        recorded_stages = (
            STAGE_ORDER[: STAGE_ORDER.index(last_event) + 1]
            if last_event in STAGES
            else ()
        )
        return list(takewhile(self._is_stored, recorded_stages))

    def _run_and_record(self, stage: str) -> list[CheckResult]:
        checks = self._store(stage) + self._reconcile(stage)
        self._record(stage, checks=[asdict(check) for check in checks])
        return checks

    def _reconcile(self, stage: str) -> list[CheckResult]:
        """Check the stage's tables against any expected row counts. Exports are checked against the model instead."""
        layer, table_names = STAGES[stage]
        tables = {
            name: self.warehouse.table(layer, name)
            for name in table_names
            if name in self.expected
        }
        if layer == "export" or not tables:
            return []
        checks = []
        for name, row_count in run_concurrently(
            self.warehouse.spark, {n: t.read().count for n, t in tables.items()}
        ).items():
            metrics = {
                "stage": stage,
                "row_count": row_count,
                "expected": self.expected[name],
            }
            checks.append(
                CheckResult(
                    "expected_count", name, row_count == self.expected[name], metrics
                )
            )
        return self.warehouse.report(f"expected_{stage}", checks)

    def _store(self, stage: str) -> list[CheckResult]:
        warehouse = self.warehouse

        def read_staging_tables(*table_names: str) -> list[DataFrame]:
            return [warehouse.table("staging", name).read() for name in table_names]

        match stage:
            case "staging":
                return stages.build_staging(
                    warehouse, self.inputs, self.expected, strict=self.strict
                )
            case "dimensions":
                return stages.store_dimensions(
                    warehouse,
                    *read_staging_tables("users", "cards", "mcc"),
                    self.snapshot,
                )
            case "fact":
                lookups = dimensions_by_key(warehouse.star())
                return stages.store_fact(
                    warehouse,
                    *read_staging_tables("transactions", "fraud_labels"),
                    lookups,
                )
            case "analysis":
                return stages.store_analysis(warehouse, self.snapshot)
            case _:
                return export.write_export(warehouse, warehouse.star())

    def _is_stored(self, stage: str) -> bool:
        layer, table_names = STAGES[stage]
        if layer == "export":
            return all(
                files.exists(self.warehouse.spark, self.warehouse.export_folder(name))
                for name in table_names
            )
        return all(self.warehouse.table(layer, name).exists() for name in table_names)

    def _last_entry(self) -> tuple[int, str]:
        file_names = files.list_names(
            self.warehouse.spark, self.warehouse.layer("journal")
        )
        entries = filter(None, map(JOURNAL_ENTRY_PATTERN.fullmatch, file_names))
        return max(
            ((int(entry[1]), entry[2]) for entry in entries), default=(0, STARTED)
        )

    def _record(self, event: str, **details: object) -> None:
        last_sequence_number, _ = self._last_entry()
        path = f"{self.warehouse.layer('journal')}/{last_sequence_number + 1:06d}-{event}.json"
        files.write_text(
            self.warehouse.spark,
            path,
            json.dumps({"at": get_run_timestamp(), **details}, default=str),
        )


def rebuild_from_files(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    *,
    multiline: Collection[str] = (),
) -> DataFrame:
    """Rebuild and export the full model from the five raw files, and return the export totals."""
    checks = Build(
        Warehouse(spark, output_dir),
        BuildInputs.from_raw_files(spark, raw_dir, multiline=multiline),
    ).run()
    return export.summarize_export(spark, checks["export"])


def check_expected_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: Mapping[str, int] = INITIAL_LOAD_ROW_COUNTS,
) -> DataFrame:
    """Build the model and reconcile each written table against an externally supplied row count.

    Counts derived from the data itself cannot detect an incomplete or incorrect source extract.
    """
    build = Build(
        Warehouse(spark, output_dir),
        BuildInputs.from_extract(spark, data_dir),
        expected=expected,
    )
    checks = [
        check
        for stage_checks in build.run(last_stage="analysis").values()
        for check in stage_checks
    ]
    schema = "stage string, table_name string, row_count bigint, expected bigint, passed boolean"
    counts_df = stages.checks_to_dataframe(spark, checks, "expected_count", schema)
    return counts_df.selectExpr(
        *counts_df.columns[:-1], "row_count - expected AS difference", "passed"
    )
