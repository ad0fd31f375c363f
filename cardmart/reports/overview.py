"""Portfolio KPI reports: overall, by slicer, by date, by geography, and as a cube."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import share_of_total
from cardmart.functions.banding import first_match
from cardmart.model.star import StarSchema
from cardmart.reports.filter_context import Slicers, get_grouping_id
from cardmart.reports.measures import (
    FRAUD_KPIS,
    KPIS,
    TOP_DECILE_SHARE,
    compare_selections,
    compute_measures,
)
from cardmart.rules import ONLINE_CHANNEL
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import new_temp_path

HEADLINE_KPIS = ("total_value", "txn_count", "active_customers", *FRAUD_KPIS)

# Slicers on the overview and fraud-risk pages.
REPORT_SLICERS = (
    "age_band",
    "income_band",
    "credit_band",
    "mcc_group",
    "channel",
    "card_type",
    "card_brand",
)

SAVED_SELECTIONS = {
    "age_45_54": {"age_band": "45-54"},
    "core_online": {"income_band": "$30-50K", "channel": ONLINE_CHANNEL},
    "debit_grocery_2018": {
        "card_type": "Debit",
        "mcc_group": "Retail & Grocery",
        "year": 2018,
    },
    "legitimate": {"is_fraud": False},
}
CUBE_SLICERS = ("income_band", "card_type", "mcc_group", "channel")
CALENDAR_GRAINS = {
    "year": ("year",),
    "quarter": ("year", "quarter"),
    "month": ("year", "quarter", "month_num"),
}


def grouping_set_name(
    by: Sequence[str], grouping_sets: Mapping[str, Sequence[str]]
) -> Column:
    """Return the name of the grouping set that a `compute_measures` row belongs to."""
    *other_names, last_name = grouping_sets
    return first_match(
        [
            (f"rolled_up = {get_grouping_id(by, grouping_sets[name])}", name)
            for name in other_names
        ],
        last_name,
    )


def compute_measures_by_slicer(
    star: StarSchema,
    measures: Sequence[str],
    slicers: Sequence[str],
    *,
    total: bool = False,
) -> DataFrame:
    """Compute measures by each string attribute separately in a single pass, keyed by `slicer` and `member`.

    `total` adds a grand total row with the slicer name 'all'.
    """
    grouping_sets = {name: [name] for name in slicers} | ({"all": []} if total else {})
    measures_df = compute_measures(
        star, measures, by=slicers, grouping_sets=list(grouping_sets.values())
    )
    return measures_df.select(
        grouping_set_name(slicers, grouping_sets).alias("slicer"),
        F.coalesce(*slicers).alias("member"),
        *measures,
    )


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten agreed KPIs for value, activity, fraud and concentration as a single row."""
    return compute_measures(StarSchema.open(spark, data_dir), KPIS)


def kpi_sliced(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Slicers] = SAVED_SELECTIONS,
) -> DataFrame:
    """Compare KPIs across saved slicer selections. Filters propagate only along the model's relationships."""
    return compare_selections(
        StarSchema.open(spark, data_dir), [*HEADLINE_KPIS, TOP_DECILE_SHARE], selections
    )


def measures_any_context(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = KPIS,
    by: Sequence[str] = ("age_band", "card_type", "mcc_group"),
    where: Slicers | None = None,
) -> DataFrame:
    """Run an ad hoc query with any measures, grouping and slicers.

    To drill through to a segment's customers, group by `client_id` and slice by the segment.
    """
    return compute_measures(StarSchema.open(spark, data_dir), measures, by, where)


def kpi_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute and store KPIs for every combination of four slicers, so reports can look them up directly.

    Subtotals are computed from the facts because distinct customer counts and rates are non-additive.
    """
    grouping_sets = [
        subset
        for size in range(len(CUBE_SLICERS) + 1)
        for subset in combinations(CUBE_SLICERS, size)
    ]
    cube_df = compute_measures(
        StarSchema.open(spark, data_dir),
        HEADLINE_KPIS,
        by=CUBE_SLICERS,
        grouping_sets=grouping_sets,
    )
    return VersionedTable(
        spark, f"{output_dir or new_temp_path(spark, 'kpi_cube')}/kpi_cube"
    ).write(cube_df.where("txn_count > 0"))


def kpis_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by year, quarter and month. Facts outside the calendar form one blank row per grain."""
    by = CALENDAR_GRAINS["month"]
    measures_df = compute_measures(
        StarSchema.open(spark, data_dir),
        HEADLINE_KPIS,
        by,
        grouping_sets=list(CALENDAR_GRAINS.values()),
    )
    return measures_df.select(
        grouping_set_name(by, CALENDAR_GRAINS).alias("grain"), *by, *HEADLINE_KPIS
    )


def kpis_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value and fraud KPIs by day of week and channel."""
    measures = ["total_value", "txn_count", "avg_txn_value", *FRAUD_KPIS]
    return compute_measures(
        StarSchema.open(spark, data_dir),
        measures,
        by=["day_of_week", "channel", "day_name", "is_weekend"],
    )


def kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value, activity and fraud KPIs by merchant state, the finest geographic grain allowed."""
    states_df = compute_measures(
        StarSchema.open(spark, data_dir), HEADLINE_KPIS, by=["merchant_state"]
    )
    return states_df.select(
        "merchant_state",
        "total_value",
        share_of_total("total_value").alias("value_share"),
        "txn_count",
        "active_customers",
        *FRAUD_KPIS,
    )
