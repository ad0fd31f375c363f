"""Test query plan properties that cannot be verified from results on small inputs."""

import pytest

from cardmart.jobs import JOBS
from cardmart.operators import joins as join_operators
from tests.support import collect_stage_metrics, make_wide_transactions, write_extract


def find_shuffle_joins_on_raw_facts(node, joins=()):
    """Return the joins in the plan that consume unaggregated transaction rows."""
    if node.nodeName() == "LogicalRelation":
        return list(joins) if "use_chip" in node.schema().fieldNames() else []
    if node.nodeName() == "Aggregate":
        joins = ()
    elif node.nodeName() == "Join":
        joins = (*joins, node.simpleString(10))
    children = [node.children().apply(i) for i in range(node.children().size())]
    return [
        join
        for child in children
        for join in find_shuffle_joins_on_raw_facts(child, joins)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "check_foreign_keys",
        "orphan_keys",
        "check_card_ownership",
        "check_card_validity",
        "inactive_customers",
        "card_usage",
        "value_by_age_band",
        "segment_crosstab",
        "refund_netting",
    ],
)
def test_facts_are_aggregated_before_joining_large_dimensions(
    spark, as_on_a_cluster, awkward_dir, name
):
    plan = JOBS[name](spark, awkward_dir)._jdf.queryExecution().optimizedPlan()
    assert find_shuffle_joins_on_raw_facts(plan) == []


@pytest.mark.parametrize("name", ["fraud_by_age_band", "fraud_by_card_product"])
def test_unaggregated_facts_are_shuffled_only_by_transaction_id(
    spark, as_on_a_cluster, awkward_dir, name
):
    plan = JOBS[name](spark, awkward_dir)._jdf.queryExecution().optimizedPlan()
    (join,) = find_shuffle_joins_on_raw_facts(plan)
    assert "transaction_id" in join


@pytest.mark.parametrize(
    "name", ["fraud_rate_significance", "fraud_risk_relativities", "segment_leaders"]
)
def test_label_join_parallelism_scales_with_fact_table_size(
    spark, tmp_path, monkeypatch, name
):
    """The facts are sized for ten tasks, but the shuffled data is so small that Spark would otherwise use one."""
    num_rows, row_width = 10_000, 256
    monkeypatch.setattr(join_operators, "MAX_TASK_BYTES", num_rows * row_width // 10)
    labels = [
        {"entry_no": n, "transaction_id": n, "label": "No" if n % 9 else "Yes"}
        for n in range(num_rows)
    ]
    data_dir = write_extract(
        tmp_path,
        raw_transactions=make_wide_transactions(num_rows, row_width),
        fraud_labels=labels,
    )
    stages = collect_stage_metrics(spark, lambda: JOBS[name](spark, data_dir).collect())
    assert (
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages)
        < num_rows / 3
    )


FACTS, CITY_WIDTH = 10_000, 256


@pytest.fixture
def portfolio(tmp_path, monkeypatch):
    """Return a factory that writes an extract with the given number of customers.

    The facts are sized for ten tasks and skewed so that one card has a third of the rows.
    """
    monkeypatch.setattr(join_operators, "MAX_TASK_BYTES", FACTS * CITY_WIDTH // 10)

    def write_portfolio(customers):
        return write_extract(
            tmp_path,
            raw_transactions=[
                row
                | {
                    "client_id": n % customers,
                    "card_id": n if n % 3 else 0,
                    "mcc": 5411,
                }
                for n, row in enumerate(make_wide_transactions(FACTS, CITY_WIDTH))
            ],
            fraud_labels=[
                {"entry_no": n, "transaction_id": n, "label": "No"}
                for n in range(FACTS)
            ],
            raw_users=[{"id": n, "current_age": 40} for n in range(customers)],
            raw_cards=[{"id": n, "card_type": "Debit"} for n in range(FACTS)],
            mcc_codes=[{"mcc_code": 5411}],
        )

    return write_portfolio


def test_large_lookup_joins_run_in_parallel_and_prune_unused_columns(
    spark, settings, portfolio
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    stages = collect_stage_metrics(
        spark,
        lambda: JOBS["fraud_risk_relativities"](
            spark, portfolio(customers=5)
        ).collect(),
    )
    assert (
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages)
        < FACTS / 3
    )
    assert max(stage.shuffleWriteBytes() for stage in stages) < FACTS * CITY_WIDTH / 2


def test_high_cardinality_customer_aggregates_are_joined_in_parallel(
    spark, settings, portfolio
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    stages = collect_stage_metrics(
        spark,
        lambda: JOBS["segment_leaders"](spark, portfolio(customers=FACTS)).collect(),
    )
    join_stages = [stage for stage in stages if stage.shuffleReadRecords() > FACTS]
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in join_stages)
        < FACTS / 3
    )
