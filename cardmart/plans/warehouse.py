"""Warehouse storage layout and reporting of each stage's data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from cardmart.model.star import ExportedStarSchema, StoredStarSchema
from cardmart.sources import files
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import new_temp_path, report

# The layers that contain tables. `state` persists streaming job state between batches.
LAYERS = ("staging", "quarantine", "model", "report", "state")

log = logging.getLogger("cardmart")


@dataclass(frozen=True)
class CheckResult:
    """The result of a data quality check. A failed check is reported but does not stop the build."""

    name: str
    subject: str
    passed: bool
    figures: dict[str, object]


class Warehouse:
    """A directory of layers, each created on first write. `root` defaults to a new temporary directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_temp_path(spark, "warehouse")

    def layer(self, layer: str) -> str:
        """Return the path of a layer."""
        return f"{self.root}/{layer}"

    def table(self, layer: str, name: str) -> VersionedTable:
        """Return a handle to a table in a layer. The table may not exist yet."""
        return VersionedTable(self.spark, f"{self.layer(layer)}/{name}")

    def tables(self, layer: str) -> dict[str, VersionedTable]:
        """Return the fully written tables in a layer, keyed by name."""
        candidates = {
            name: self.table(layer, name)
            for name in files.list_names(self.spark, self.layer(layer))
        }
        return {name: table for name, table in candidates.items() if table.exists()}

    def star(self) -> StoredStarSchema:
        """Return the star schema stored in the model layer."""
        return StoredStarSchema(self.spark, self.layer("model"))

    def exported_star(self) -> ExportedStarSchema:
        """Return the most recently exported star schema."""
        return ExportedStarSchema(self.spark, self.layer("export"))

    def export_folder(self, name: str) -> str:
        """Return the fixed path from which reporting tools read an exported table."""
        return f"{self.layer('export')}/{name}"

    def register_views(self) -> None:
        """Register the current version of each staging, quarantine and model table as a temp view of the same name."""
        for layer in ("staging", "quarantine", "model"):
            for name, table in self.tables(layer).items():
                table.read().createOrReplaceTempView(name)

    def report(self, stage: str, checks: Sequence[CheckResult]) -> list[CheckResult]:
        """Save a stage's check results as a report, log a warning for each failure, and return all results."""
        report(self.spark, self.root, stage, checks=[asdict(check) for check in checks])
        for check in checks:
            if not check.passed:
                log.warning(
                    "%s: check '%s' of %s failed: %s",
                    stage,
                    check.name,
                    check.subject,
                    check.figures,
                )
        return list(checks)
