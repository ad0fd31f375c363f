"""Star schema measures, defined once and evaluated for any grouping and slicers.

    compute_measures(star, ["total_value", "fraud_rate"], by=["age_band"], where={"channel": "Online"})

See `cardmart.reports.filter_context` for slicers. Filters propagate along the model's relationships:

* Dimensions filter facts. A fact with an unmatched dimension key belongs to the blank member.
* The fraud measures override the filter on `is_fraud`, so slicing or grouping by it does not affect them.
* `top_decile_share` is computed from `customer_value`, which is filtered only by customer attributes. Its
  numerator overrides the filter on `value_decile`, and deciles are never recomputed within a slice.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import sum_amount, count_sum, money_sum, ratio
from cardmart.model.analysis import DECILES, customer_value_order
from cardmart.model.star import DIMENSION_ATTRIBUTES, StarSchema, StoredStarSchema
from cardmart.operators.joins import can_broadcast, null_safe_join
from cardmart.operators.ranking import rank_rows, ntile_from_rank
from cardmart.reports.filter_context import (
    CUSTOMER_ATTRIBUTES,
    DERIVED_ATTRIBUTES,
    FACT_ATTRIBUTES,
    FilterContext,
    Slicers,
    excludes_blank,
    matches_slicers,
    validate_names,
    get_grouping_id,
)
from cardmart.workspace import materialize

# Additive measures, mapped to the predicate that selects their facts. `in_slice` is true when a fact
# matches the slicer on `is_fraud`; measures that do not use it override that filter.
COUNT_MEASURES = {
    "txn_count": "in_slice",
    "labelled_txns": "is_fraud IS NOT NULL",
    "unlabelled_txns": "is_fraud IS NULL",
    "fraud_txns": "is_fraud",
}
SUM_MEASURES = {
    "total_value": "in_slice",
    "labelled_value": "is_fraud IS NOT NULL",
    "unlabelled_value": "is_fraud IS NULL",
    "fraud_exposure": "is_fraud",
}
# Distinct customer counts, mapped to the count measure that must be positive for a customer to be included.
DISTINCT_CUSTOMER_MEASURES = {
    "active_customers": "txn_count",
    "defrauded_customers": "fraud_txns",
}
RATIO_MEASURES = {
    "avg_txn_value": ("total_value", "txn_count"),
    "txns_per_customer": ("txn_count", "active_customers"),
    "fraud_rate": ("fraud_txns", "labelled_txns"),
    "coverage": ("labelled_txns", "txn_count"),
}
TOP_DECILE_SHARE = "top_decile_share"

ALL_MEASURES = (
    *COUNT_MEASURES,
    *SUM_MEASURES,
    *DISTINCT_CUSTOMER_MEASURES,
    *RATIO_MEASURES,
    TOP_DECILE_SHARE,
)
LABEL_MEASURES = {
    name
    for name, predicate in (COUNT_MEASURES | SUM_MEASURES).items()
    if predicate != "in_slice"
} | {"defrauded_customers"}

VALUE_KPIS = (
    "total_value",
    "txn_count",
    "avg_txn_value",
    "active_customers",
    "txns_per_customer",
)
FRAUD_KPIS = ("labelled_txns", "fraud_txns", "fraud_rate", "fraud_exposure")
KPIS = (*VALUE_KPIS, *FRAUD_KPIS, TOP_DECILE_SHARE)


def compute_measures(
    star: StarSchema,
    measures: Sequence[str] = KPIS,
    by: Sequence[str] = (),
    where: Slicers | None = None,
    grouping_sets: Sequence[Collection[str]] | None = None,
) -> DataFrame:
    """Return one row of measures per combination of `by` that has facts, or exactly one row if `by` is empty.

    `grouping_sets` lists subsets of `by` to aggregate in a single pass. The first column, `rolled_up`, is then
    the grouping ID: one bit set per omitted attribute, with the first attribute as the most significant bit.
    """
    context = FilterContext(by, {"": where or {}}, grouping_sets)
    return _evaluate_measures(star, measures, context).drop("selection")


def compare_selections(
    star: StarSchema, measures: Sequence[str], selections: Mapping[str, Slicers]
) -> DataFrame:
    """Return one row per named set of slicers, keyed by `selection`, in a single pass over the facts."""
    return _evaluate_measures(star, measures, FilterContext((), selections))


def _evaluate_measures(
    star: StarSchema, measures: Sequence[str], context: FilterContext
) -> DataFrame:
    """Pre-aggregate the facts, roll them up to totals, then compute ratios from those totals."""
    validate_names("measures", measures, ALL_MEASURES)
    required_measures = {
        part for name in measures for part in RATIO_MEASURES.get(name, (name,))
    }
    distinct_measures = [
        name for name in DISTINCT_CUSTOMER_MEASURES if name in required_measures
    ]
    required_measures |= {
        "txn_count",
        *(DISTINCT_CUSTOMER_MEASURES[name] for name in distinct_measures),
    }
    # Unfiltered pre-aggregates hold each customer's full value. If deciles are not stored, ranking these avoids a second scan.
    is_unfiltered = not context.sliced and len(context.selections) == 1
    rank_from_preagg = (
        TOP_DECILE_SHARE in measures
        and is_unfiltered
        and not isinstance(star, StoredStarSchema)
    )
    additive_measures = [
        name
        for name in COUNT_MEASURES | SUM_MEASURES
        if name in required_measures or (rank_from_preagg and name == "total_value")
    ]

    preagg_df = _preaggregate_facts(
        star,
        context,
        additive_measures,
        per_customer=bool(distinct_measures) or rank_from_preagg,
    )
    if rank_from_preagg:
        preagg_df = materialize(preagg_df, "cells")
    totals_df = _aggregate_totals(
        preagg_df, context, additive_measures, distinct_measures
    )
    if "is_fraud" in context.by:
        totals_df = _sum_across_attribute(
            totals_df,
            sorted(LABEL_MEASURES & required_measures),
            context.keys,
            "is_fraud",
        )
    if "is_fraud" in context.sliced and context.by:
        totals_df = _drop_empty_groups(totals_df, context, additive_measures)
    if TOP_DECILE_SHARE in measures:
        customers_df = (
            _rank_customers(preagg_df) if rank_from_preagg else star.customer_value
        )
        totals_df = _with_top_decile_share(star, customers_df, totals_df, context)
    return totals_df.select(
        *context.keys,
        *(
            ratio(*RATIO_MEASURES[n]).alias(n) if n in RATIO_MEASURES else n
            for n in measures
        ),
    )


def _preaggregate_facts(
    star: StarSchema,
    context: FilterContext,
    additive_measures: Sequence[str],
    per_customer: bool,
) -> DataFrame:
    """Aggregate `additive_measures` over the filtered facts, at a grain from which all measures can be derived.

    Facts are aggregated per customer (or else per card) before joining that dimension. This limits join skew
    by reducing a hot key to a few rows, and lets distinct customers be counted from the same rows.
    """
    dimension_keys = {
        key
        for key, names in DIMENSION_ATTRIBUTES.items()
        if context.attributes.intersection(names)
    }
    deferred_join_key = (
        "client_id"
        if per_customer
        else next(
            (key for key in ("client_id", "card_id") if key in dimension_keys), None
        )
    )
    post_agg_attrs = context.attributes.intersection(
        DIMENSION_ATTRIBUTES.get(deferred_join_key, ())
    )
    pre_agg_attrs = context.attributes - post_agg_attrs - {"is_fraud"}

    needs_labels = "is_fraud" in context.attributes or LABEL_MEASURES.intersection(
        additive_measures
    )
    facts_df = star.fact_transactions if needs_labels else star.transactions
    facts_df = facts_df.withColumns(
        {
            name: derive()
            for name, derive in DERIVED_ATTRIBUTES.items()
            if name in pre_agg_attrs
        }
    )
    facts_df = star.with_attributes(
        _push_down_filters(star, facts_df, context), pre_agg_attrs, star.join_tasks
    )
    facts_df = context.per_selection(facts_df).where(context.passes(pre_agg_attrs))
    facts_df = facts_df.withColumn("in_slice", context.passes(["is_fraud"]))

    grain = dict.fromkeys(
        [
            "selection",
            *filter(None, [deferred_join_key]),
            *(n for n in context.by if n not in post_agg_attrs),
        ]
    )
    preagg_df = facts_df.groupBy(*grain).agg(
        *map(_additive_measure_expr, additive_measures)
    )
    if post_agg_attrs:
        lookup_df = star.attributes_of(deferred_join_key, post_agg_attrs)
        if not can_broadcast(lookup_df):
            lookup_df = lookup_df.repartition(star.join_tasks, deferred_join_key)
        preagg_df = preagg_df.join(lookup_df, deferred_join_key, "left").where(
            context.passes(post_agg_attrs)
        )
    return preagg_df


def _additive_measure_expr(part: str) -> Column:
    return (
        F.expr(f"count_if({COUNT_MEASURES[part]}) AS {part}")
        if part in COUNT_MEASURES
        else sum_amount(SUM_MEASURES[part]).alias(part)
    )


def _push_down_filters(
    star: StarSchema, facts_df: DataFrame, context: FilterContext
) -> DataFrame:
    """Filter out facts that match no selection, using predicates pushed down to the scan before any join."""
    fact_attrs = [name for name in FACT_ATTRIBUTES if name != "is_fraud"]
    if not context.sliced.intersection(
        [*fact_attrs, *DIMENSION_ATTRIBUTES["date_key"]]
    ):
        return facts_df
    conditions = []
    for slicers in context.selections.values():
        condition = matches_slicers(slicers, fact_attrs)
        date_filters = [
            value
            for name, value in slicers.items()
            if name in DIMENSION_ATTRIBUTES["date_key"]
        ]
        # Dates outside the calendar can be pruned only if a slicer excludes the blank member.
        if any(map(excludes_blank, date_filters)):
            dates_df = star.dim_date.where(
                matches_slicers(slicers, DIMENSION_ATTRIBUTES["date_key"])
            )
            condition &= F.col("date_key").between(
                *(
                    dates_df.agg(agg_fn("date_key")).scalar()
                    for agg_fn in (F.min, F.max)
                )
            )
        conditions.append(condition)
    return facts_df.where(reduce(or_, conditions))


def _aggregate_totals(
    preagg_df: DataFrame,
    context: FilterContext,
    additive_measures: Sequence[str],
    distinct_measures: Sequence[str],
) -> DataFrame:
    """Roll up the pre-aggregated rows to the output grain."""
    sum_exprs = [
        (count_sum if name in COUNT_MEASURES else money_sum)(name).alias(name)
        for name in additive_measures
    ]
    # A customer has one row per group at the finest grain, so summing a 0/1 flag gives the distinct count.
    flag_exprs = [
        f"int(client_id IS NOT NULL AND {DISTINCT_CUSTOMER_MEASURES[name]} > 0) AS {name}"
        for name in distinct_measures
    ]
    df = preagg_df.selectExpr("*", *flag_exprs)
    if context.levels:
        df = _aggregate_subtotals(df, context, sum_exprs, distinct_measures)
    if context.has_grand_total():
        df = df.unionByName(
            context.grand_totals(preagg_df.sparkSession), allowMissingColumns=True
        )
    return df.groupBy(*context.keys).agg(
        *sum_exprs, *(count_sum(name).alias(name) for name in distinct_measures)
    )


def _aggregate_subtotals(
    preagg_df: DataFrame,
    context: FilterContext,
    sum_exprs: Sequence[Column],
    distinct_measures: Sequence[str],
) -> DataFrame:
    """Return partial aggregates that sum to the totals of each grouping set.

    Sums roll up from the finest grain. Distinct counts are non-additive, so customers are deduplicated per level.
    """
    if distinct_measures:
        preagg_df = materialize(preagg_df, "cells")
    additive_df = context.per_level(
        preagg_df.groupBy("selection", *context.by).agg(*sum_exprs)
    )
    if not distinct_measures:
        return additive_df
    return additive_df.unionByName(
        _count_customers_per_grouping_set(preagg_df, context, distinct_measures),
        allowMissingColumns=True,
    )


def _count_customers_per_grouping_set(
    preagg_df: DataFrame, context: FilterContext, distinct_measures: Sequence[str]
) -> DataFrame:
    """Return partial counts that sum to the distinct customer count of each grouping set.

    A customer has a single value per customer attribute, so counts are additive across those attributes. Grouping
    sets that differ only in such attributes are therefore counted once, at the level that includes them all.
    """
    non_customer_mask = get_grouping_id(context.by, CUSTOMER_ATTRIBUTES)
    # Unlike GROUPING SETS, `per_level` preserves partitioning by customer, so the expanded rows are not shuffled.
    partitioned_df = preagg_df.selectExpr("*", "client_id AS customer").repartition(
        "customer"
    )
    expanded_df = context.per_level(
        partitioned_df, sorted({level & non_customer_mask for level in context.levels})
    )
    customers_df = expanded_df.groupBy(*context.keys, "customer").agg(
        *(F.max(name).alias(name) for name in distinct_measures)
    )
    counts_df = customers_df.groupBy(*context.keys).agg(
        *(F.sum(name).alias(name) for name in distinct_measures)
    )
    level_counts_df = context.per_level(
        counts_df.withColumnRenamed("rolled_up", "counted_at")
    )
    return level_counts_df.where(f"rolled_up & {non_customer_mask} = counted_at").drop(
        "counted_at"
    )


def _drop_empty_groups(
    totals_df: DataFrame, context: FilterContext, additive_measures: Sequence[str]
) -> DataFrame:
    """Drop groups that exist only because the `is_fraud` slicer was not applied as a row filter."""
    count_cols = (
        ["txn_count"]
        if "is_fraud" in context.by
        else [name for name in additive_measures if name in COUNT_MEASURES]
    )
    conditions = [f"{name} > 0" for name in count_cols]
    if context.levels:
        conditions.append(f"rolled_up = {get_grouping_id(context.by, ())}")
    return totals_df.where(" OR ".join(conditions))


def _rank_customers(preagg_df: DataFrame) -> DataFrame:
    totals_df = preagg_df.groupBy("client_id").agg(
        money_sum("total_value").alias("total_value")
    )
    return rank_rows(totals_df, customer_value_order()).withColumn(
        "value_decile", ntile_from_rank(DECILES)
    )


def _with_top_decile_share(
    star: StarSchema,
    customers_df: DataFrame,
    totals_df: DataFrame,
    context: FilterContext,
) -> DataFrame:
    """Add `top_decile_share`, computed from customer totals using only the filters on customer attributes."""
    customer_attrs = context.attributes.intersection(CUSTOMER_ATTRIBUTES) - {
        "value_decile"
    }
    customers_df = customers_df.select("client_id", "total_value", "value_decile")
    if customer_attrs - {"client_id"}:
        customers_df = customers_df.join(
            star.attributes_of("client_id", customer_attrs), "client_id", "left"
        )
    customers_df = context.per_selection(customers_df).where(
        context.passes(customer_attrs)
    )
    values_df = customers_df.withColumns(
        {
            "top_value": F.expr("if(value_decile = 1, total_value, NULL)"),
            "total_value": F.when(
                context.passes(["value_decile"]), F.col("total_value")
            ),
        }
    )
    group_keys = [
        key
        for key in context.keys
        if key not in context.by or key in CUSTOMER_ATTRIBUTES
    ]
    shares_df = (
        context.per_level(values_df)
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(top_value) AS top_value"),
            F.expr("sum(total_value) AS all_value"),
        )
    )
    if "value_decile" in context.by:
        shares_df = _sum_across_attribute(
            shares_df, ["top_value"], group_keys, "value_decile"
        )
    shares_df = shares_df.select(
        *group_keys, ratio("top_value", "all_value").alias(TOP_DECILE_SHARE)
    )
    return null_safe_join(totals_df, shares_df, group_keys)


def _sum_across_attribute(
    df: DataFrame, sum_cols: Sequence[str], group_keys: Sequence[str], attribute: str
) -> DataFrame:
    """Sum `sum_cols` over all members of `attribute`, for measures that override the filter on it."""
    window = Window.partitionBy(*(key for key in group_keys if key != attribute))
    return df.withColumns({name: F.sum(name).over(window) for name in sum_cols})
