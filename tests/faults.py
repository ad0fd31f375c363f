"""Fault-injection test doubles that simulate an application crash just before a commit."""

from cardmart.plans.warehouse import Warehouse
from cardmart.sources.tables import VersionedTable


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


class CrashBeforeCommitTable(VersionedTable):
    """A table whose writer crashes after writing the data files but before committing them."""

    def commit(self, version):
        raise SimulatedCrash(self.path)


class CrashingWarehouse(Warehouse):
    """A warehouse in which writes to `failing_table_name` crash before the commit."""

    def __init__(self, spark, root, failing_table_name):
        super().__init__(spark, root)
        self.victim = failing_table_name

    def table(self, layer, name):
        table = super().table(layer, name)
        return (
            CrashBeforeCommitTable(self.spark, table.path)
            if name == self.victim
            else table
        )
