"""The filter context for evaluating measures: grouping columns and the slicers to apply.

A slicer maps a fact column or dimension attribute to a value, a list of values, None to match nulls,
or a function that takes the column and returns a predicate.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.banding import band
from cardmart.model.fact import FACT_COLUMNS
from cardmart.model.star import DIMENSION_ATTRIBUTES
from cardmart.rules import AMOUNT_BANDS

Slicers = Mapping[str, object]

# Derived from fact columns without a join. Unlike `year_month`, `txn_month` covers dates outside the date dimension.
DERIVED_ATTRIBUTES = {
    "txn_month": lambda: F.trunc("date_key", "month"),
    "amount_band": lambda: F.when(F.col("amount").isNotNull(), band(AMOUNT_BANDS)),
}
FACT_ATTRIBUTES = (*FACT_COLUMNS, *DERIVED_ATTRIBUTES)
CUSTOMER_ATTRIBUTES = ("client_id", *DIMENSION_ATTRIBUTES["client_id"])
ALL_ATTRIBUTES = (
    *FACT_ATTRIBUTES,
    *(name for names in DIMENSION_ATTRIBUTES.values() for name in names),
)


class FilterContext:
    """Grouping columns, optional grouping sets for subtotals, and one or more named selections of slicers.

    `keys` lists the columns that uniquely identify a result row.
    """

    def __init__(
        self,
        by: Sequence[str],
        selections: Mapping[str, Slicers],
        grouping_sets: Sequence[Collection[str]] | None = None,
    ):
        self.by = list(by)
        self.selections = selections
        self.levels = list(
            dict.fromkeys(
                get_grouping_id(by, grouping_set)
                for grouping_set in grouping_sets or ()
            )
        )
        self.sliced = {name for slicers in selections.values() for name in slicers}
        self.attributes = self.sliced.union(by)
        self.keys = ["selection", *(["rolled_up"] if self.levels else []), *by]
        validate_names("attributes", self.attributes, ALL_ATTRIBUTES)
        for grouping_set in grouping_sets or ():
            validate_names("members of a grouping set", grouping_set, self.by)

    def per_selection(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per selection, adding its name as the `selection` column."""
        names = list(self.selections)
        return df.withColumn(
            "selection", F.lit(names[0]) if len(names) == 1 else F.explode(F.lit(names))
        )

    def passes(self, attributes: Collection[str]) -> Column:
        """Build a predicate that checks each row against its selection's slicers on `attributes`."""
        if not self.sliced.intersection(attributes):
            return F.lit(True)
        conditions = [
            (F.col("selection") == name) & matches_slicers(slicers, attributes)
            for name, slicers in self.selections.items()
        ]
        return reduce(or_, conditions)

    def per_level(
        self, df: DataFrame, grouping_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Replicate each row per grouping set, or per ID in `grouping_ids`, setting rolled-up attributes to null."""
        if not self.levels:
            return df
        grouping_exprs = {
            name: F.expr(f"if(rolled_up & {1 << bit} = 0, {name}, NULL)")
            for bit, name in enumerate(reversed(self.by))
            if name in df.columns
        }
        ids_sql = ", ".join(
            f"{grouping_id}L" for grouping_id in grouping_ids or self.levels
        )
        return df.selectExpr(
            "*", f"explode(array({ids_sql})) AS rolled_up"
        ).withColumns(grouping_exprs)

    def has_grand_total(self) -> bool:
        """Return whether the result includes a grand total row for each selection."""
        return not self.by or get_grouping_id(self.by, ()) in self.levels

    def grand_totals(self, spark: SparkSession) -> DataFrame:
        """Return the keys of the grand total rows, which must exist even when a selection matches no facts."""
        grouping_id_exprs = (
            [f"{get_grouping_id(self.by, ())}L AS rolled_up"] if self.levels else []
        )
        return self.per_selection(spark.range(1, numPartitions=1)).selectExpr(
            "selection", *grouping_id_exprs
        )


def get_grouping_id(by: Sequence[str], grouping_set: Collection[str]) -> int:
    """Return the `rolled_up` bitmask, with a bit set for each column of `by` that is not in `grouping_set`."""
    return sum(
        1 << bit for bit, name in enumerate(reversed(by)) if name not in grouping_set
    )


def matches_slicers(slicers: Slicers, attributes: Collection[str]) -> Column:
    """Build a predicate that is true when a row matches every slicer on `attributes`."""
    conditions = [
        _slicer_predicate(F.col(name), value)
        for name, value in slicers.items()
        if name in attributes
    ]
    return reduce(and_, conditions, F.lit(True))


def excludes_blank(slicer: object) -> bool:
    """Return whether the slicer is guaranteed to exclude nulls (the blank member)."""
    return not callable(slicer) and None not in _as_list(slicer)


def _slicer_predicate(column: Column, slicer: object) -> Column:
    if callable(slicer):
        return slicer(column)
    members = _as_list(slicer)
    matches_non_null = column.isin([member for member in members if member is not None])
    return matches_non_null | column.isNull() if None in members else matches_non_null


def _as_list(value: object) -> list[object]:
    return (
        list(value)
        if isinstance(value, (list, tuple, set, frozenset, range))
        else [value]
    )


def validate_names(
    kind: str, names: Collection[str], valid_names: Collection[str]
) -> None:
    """Raise a ValueError listing the valid options if any name is unknown."""
    unknown = sorted(set(names) - set(valid_names))
    if unknown:
        raise ValueError(
            f"Unknown {kind}: {unknown}. Choose from {sorted(valid_names)}."
        )
