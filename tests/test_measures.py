"""Test filter propagation through the star schema, using six fact rows that can be verified by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from cardmart.model.star import StarSchema
from cardmart.reports.measures import compare_selections, compute_measures
from tests.support import get_executed_plan, write_extract


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    facts = [
        (1, 2018, 1, 10, "$100", "Online"),
        (2, 2018, 1, 10, "$-20", "Swipe"),
        (3, 2019, 2, 20, "$10", "Online"),
        (4, 2019, 2, 20, "N/A", "Online"),
        (5, 2019, 99, 99, "$6", "Swipe"),
        (6, 2025, None, None, "$4", "Swipe"),
    ]
    data_dir = write_extract(
        tmp_path_factory.mktemp("six_facts"),
        raw_transactions=[
            dict(
                id=n,
                date=datetime(year, 6, 1),
                client_id=client,
                card_id=card,
                amount=amount,
                use_chip=channel,
            )
            for n, year, client, card, amount, channel in facts
        ],
        raw_users=[
            {"id": 1, "current_age": 50},
            {"id": 2, "current_age": 20},
            {"id": 3, "current_age": 30},
        ],
        raw_cards=[{"id": 10, "card_type": "Credit"}, {"id": 20, "card_type": "Debit"}],
        fraud_labels=[
            {"entry_no": n, "transaction_id": n, "label": label}
            for n, label in ((1, "Yes"), (2, "No"), (3, "No"))
        ],
    )
    return StarSchema(spark, data_dir)


def collect_measure_rows(*args, **kwargs):
    return set(map(tuple, compute_measures(*args, **kwargs).collect()))


def test_computes_all_measures_by_default(star):
    assert collect_measure_rows(star) == {
        (Decimal(100), 6, 100 / 6, 3, 2.0, 3, 1, 1 / 3, Decimal(100), 0.8)
    }


def test_unmatched_keys_group_under_null_and_match_only_null_filters(star):
    assert collect_measure_rows(star, ["txn_count"], by=["age_band"]) == {
        ("45-54", 2),
        ("18-24", 2),
        (None, 2),
    }
    assert collect_measure_rows(
        star, ["txn_count"], where={"age_band": ["18-24", None]}
    ) == {(4,)}
    assert collect_measure_rows(
        star,
        ["txn_count"],
        where={"current_age": lambda age: age < 99, "card_type": "Debit"},
    ) == {(2,)}
    assert collect_measure_rows(star, ["txn_count"], where={"year": 2019}) == {(3,)}
    assert collect_measure_rows(star, ["txn_count"], where={"year": [2018, None]}) == {
        (3,)
    }


def test_fraud_measures_override_is_fraud_filter(star):
    measures = ["txn_count", "active_customers", "fraud_rate", "fraud_exposure"]
    assert collect_measure_rows(star, measures, where={"is_fraud": False}) == {
        (2, 2, 1 / 3, Decimal(100))
    }
    assert collect_measure_rows(star, ["txn_count", "fraud_txns"], by=["is_fraud"]) == {
        (True, 1, 1),
        (False, 2, 1),
        (None, 3, 1),
    }
    assert collect_measure_rows(
        star, ["txn_count"], by=["channel"], where={"is_fraud": True}
    ) == {("Online", 1)}


def test_top_decile_share_applies_only_customer_filters(star):
    measures = ["top_decile_share"]
    assert collect_measure_rows(
        star, measures, by=["channel"], where={"card_type": "Credit"}
    ) == {("Online", 0.8), ("Swipe", 0.8)}
    assert collect_measure_rows(star, measures, by=["age_band"]) == {
        ("45-54", 1.0),
        ("18-24", None),
        (None, None),
    }


def test_drill_through_to_customers(star):
    actual = collect_measure_rows(
        star,
        ["total_value"],
        by=["client_id", "value_decile"],
        where={"channel": "Online"},
    )
    assert actual == {(1, 1, Decimal(100)), (2, 2, Decimal(10))}


def test_subtotals_recompute_distinct_customer_counts(star):
    actual = collect_measure_rows(
        star,
        ["active_customers", "top_decile_share"],
        by=["channel"],
        grouping_sets=[["channel"], []],
    )
    assert actual == {(0, "Online", 2, 0.8), (0, "Swipe", 2, 0.8), (1, None, 3, 0.8)}


def test_customer_counts_are_additive_only_across_customer_attributes(star):
    grouping_sets = [["age_band"], ["channel"], []]
    actual = collect_measure_rows(
        star,
        ["active_customers"],
        by=["age_band", "channel"],
        grouping_sets=grouping_sets,
    )
    expected_by_age = {(1, "45-54", None, 1), (1, "18-24", None, 1), (1, None, None, 1)}
    assert actual == expected_by_age | {
        (2, None, "Online", 2),
        (2, None, "Swipe", 2),
        (3, None, None, 3),
    }


def test_selection_with_no_matching_facts_still_returns_a_row(star):
    actual_df = compare_selections(
        star, ["txn_count", "total_value"], {"none": {"channel": "Tap"}, "all": {}}
    )
    assert set(actual_df.collect()) == {("none", 0, None), ("all", 6, Decimal(100))}


def test_rejects_unknown_attributes_and_measures(star):
    with pytest.raises(ValueError, match="Unknown attributes"):
        compute_measures(star, by=["address"])
    with pytest.raises(ValueError, match="Unknown measures"):
        compute_measures(star, ["profit"])


def test_measure_query_prunes_scans_and_pushes_down_filters(star):
    plan = get_executed_plan(
        compute_measures(
            star, ["total_value"], by=["age_band"], where={"merchant_state": "AA"}
        )
    )
    assert plan.count("FileScan") == 2
    assert (
        "ReadSchema: struct<client_id:bigint,amount:string,merchant_state:string>"
        in plan
    )
    assert "EqualTo(merchant_state,AA)" in plan
