"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import datetime
from decimal import Decimal
from math import log

import pytest

from cardmart.jobs import JOBS
from tests.support import write_extract

SENT_AT = datetime(2019, 11, 2)


def make_transaction(txn_date, client_id=1, amount=10, label=None, **overrides):
    return {
        "date": datetime.fromisoformat(txn_date),
        "client_id": client_id,
        "amount": f"${amount}",
        "label": label,
        **overrides,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that collects a job's rows for the given transactions (assigned IDs from 0) and extra tables."""

    def run_job(job_name, transactions, **tables):
        rows_with_ids = [
            {"id": txn_id, **row} for txn_id, row in enumerate(transactions)
        ]
        labels = [
            {"entry_no": n, "transaction_id": n, **row}
            for n, row in enumerate(transactions)
            if row["label"]
        ]
        extract_dir = write_extract(
            tmp_path, raw_transactions=rows_with_ids, fraud_labels=labels, **tables
        )
        result_rows = JOBS[job_name](spark, extract_dir).collect()
        return {
            tuple(
                round(value, 3) if isinstance(value, float) else value for value in row
            )
            for row in result_rows
        }

    return run_job


def test_unique_keys(run):
    actual = run(
        "check_unique_keys",
        [make_transaction("2015-01-01")],
        raw_users=[{"id": n} for n in (1, 1, 1, 2, None)],
    )
    assert {
        ("fact_transactions", 1, 1, 0, 0, True),
        ("dim_customer", 5, 2, 1, 2, False),
    } < actual


def test_card_validity(run):
    cards = [
        {"id": n, "acct_open_date": "03/2015", "expires": "06/2016", "has_chip": "NO"}
        for n in (1, 2)
    ]
    valid_rows = [
        make_transaction(txn_date, card_id=card_id)
        for txn_date in ("2015-03-01", "2016-06-30")
        for card_id in (1, 2)
    ]
    invalid_rows = [
        make_transaction("2015-02-28", card_id=1),
        *[make_transaction("2016-07-01", card_id=1, use_chip="Chip Transaction")] * 2,
    ]
    assert run("check_card_validity", valid_rows + invalid_rows, raw_cards=cards) == {
        (1, 5, 1, 2, 2)
    }


def test_feed_drift(run):
    baseline = [make_transaction("2018-11-01", use_chip="Swipe")] * 4 + [
        make_transaction("2018-10-31", use_chip="Online")
    ]
    feed = [
        {
            **make_transaction("2019-11-02", use_chip="Online"),
            "id": n,
            "message_id": n,
            "sent_at": SENT_AT,
        }
        for n in range(4)
    ]
    actual = run("check_feed_drift", baseline, transaction_feed=feed * 2)
    # After smoothing, the channel distribution shifts from (0.9, 0.1) to (0.1, 0.9).
    assert {
        ("channel", 4, 4, 1, round(2 * 0.8 * log(9), 3), False),
        ("outcome", 4, 4, 0, 0, True),
    } < actual


def test_double_charges(run):
    charge = make_transaction("2015-01-01", amount=7, card_id=1, merchant_id=2)
    near_misses = [
        charge | {"errors": "Bad PIN"},
        charge | {"merchant_id": 3},
        *[charge | {"amount": "$-7"}] * 2,
    ]
    assert run("double_charges", near_misses + [charge] * 3) == {
        (1, 2, datetime(2015, 1, 1), 7, 4, 3, 14)
    }


def test_error_causes(run):
    rows = [
        make_transaction("2015-01-01", 1, 10, "Yes", errors="A, B"),
        make_transaction("2015-01-01", 1, 5, "No", errors="A"),
    ]
    actual = run("error_causes", [*rows, make_transaction("2015-01-01")])
    assert actual == {("A", None, 2, 1, 15, 2, 1, 0.5), ("B", None, 1, 0, 10, 1, 1, 1)}


def test_spend_after_fraud(run):
    # The 90-day windows before and after 1 July span 2 April to 29 September.
    before = [
        make_transaction("2015-04-01", amount=1000),
        make_transaction("2015-04-02", amount=80),
    ]
    frauds = [
        make_transaction("2015-07-01", amount=500, label="Yes"),
        make_transaction("2015-07-01"),
        make_transaction("2015-07-09", label="Yes"),
    ]
    after = [
        make_transaction("2015-09-29", amount=20),
        make_transaction("2015-09-30", amount=1000),
    ]
    other_customer_rows = [
        make_transaction("2016-01-01", 2, 30),
        make_transaction("2016-01-02", 2, label="Yes"),
        make_transaction("2019-10-01", 3, label="Yes"),
    ]
    assert run("spend_after_fraud", before + frauds + after + other_customer_rows) == {
        (1, 1, 0, 80, 20, 0.25),
        (2, 1, 1, 30, 0, 0),
    }


def test_segment_growth_compares_full_years_and_uses_ytd_for_final_year(run):
    rows = [
        make_transaction("2017-12-31"),
        make_transaction("2018-10-31", 1, 20),
        make_transaction("2018-11-01", 2, 40),
        *[make_transaction("2019-01-01", 1, 15)] * 2,
    ]
    assert run("segment_growth", [*rows, make_transaction("2009-12-31", 1, 3)]) == {
        (None, 2017, False, 10, 1, None, None, None, None),
        (None, 2018, False, 60, 2, 6, 2, 1, 3),
        (None, 2019, True, 30, 1, 1.5, 1, 2, 0.75),
        (None, None, None, 3, 1, None, None, None, None),
    }


def test_segment_leaders_selects_highest_fraud_rate_regardless_of_group_size(run):
    swipes = [
        make_transaction("2015-01-01", 1, 1, "Yes" if n < 9 else "No", use_chip="Swipe")
        for n in range(998)
    ]
    online = [
        make_transaction("2015-01-01", 1, 1, label, use_chip="Online")
        for label in ("Yes", "No")
    ]
    assert ("channel", "Swipe", 0.998, "Swipe", 0.9, "Online", 50, 2) in run(
        "segment_leaders", swipes + online
    )


def test_fraud_rate_significance(run):
    counts = {"Online": (8, 10), "Chip": (0, 30), "Swipe": (2, 10)}
    rows = [
        make_transaction(
            "2015-01-01", label="Yes" if n < fraud_count else "No", use_chip=channel
        )
        for channel, (fraud_count, labelled_count) in counts.items()
        for n in range(labelled_count)
    ]
    # Expected bounds come from published Wilson score interval tables.
    assert {
        row for row in run("fraud_rate_significance", rows) if row[0] == "channel"
    } == {
        ("channel", "Online", 10, 8, 0.8, 0.490, 0.943, 0.2, "riskier"),
        ("channel", "Chip", 30, 0, 0, 0, 0.114, 0.2, "safer"),
        ("channel", "Swipe", 10, 2, 0.2, 0.057, 0.510, 0.2, "unproven"),
    }


def test_channel_shift(run):
    swipes = [
        make_transaction("2015-01-01", 1, 10, label, use_chip="Swipe")
        for label in ("Yes", "No", "No", None)
    ]
    online = [
        make_transaction("2015-01-01", 1, 30, "Yes", use_chip="Online"),
        make_transaction("2016-01-01", 1, 5, "Yes", use_chip="Online"),
    ]
    assert run("channel_shift", swipes + online) == {
        (2015, "Swipe", 4, 3, 1, 0.333, 10, 0.8, 0.25, 0.667),
        (2015, "Online", 1, 1, 1, 1, 30, 0.2, 0.75, 2),
        (2016, "Online", 1, 1, 1, 1, 5, 1, 1, 1),
    }


def test_fraud_by_amount_band(run):
    labels_by_amount = {
        "9.99": "No",
        "10": "Yes",
        "40": "Yes",
        "950": "Yes",
        "unreadable": None,
    }
    assert run(
        "fraud_by_amount_band",
        [make_transaction("2015-01-01", 1, *pair) for pair in labels_by_amount.items()],
    ) == {
        ("<$10", 1, 1, 0, 0, None, 0, None),
        ("$10-50", 2, 2, 2, 1, 50, 0.667, 0.05),
        ("$250-1K", 1, 1, 1, 1, 950, 0.333, 0.95),
        (None, 1, 0, 0, None, None, 0, None),
    }


def test_cohort_retention(run):
    rows = [
        make_transaction("2015-01-01", 1),
        make_transaction("2015-12-31", 2),
        make_transaction("2016-01-01", 3),
        *[make_transaction("2017-06-01", 1, 4)] * 2,
    ]
    assert run("cohort_retention", rows) == {
        (2015, 2015, 2, 20, 1),
        (2015, 2017, 1, 8, 0.5),
        (2016, 2016, 1, 10, 1),
    }


def test_upsell_candidates(run):
    # Customer n is in decile n. Excluded: 1 (has a credit card), 2 (credit score too low), 3 (inactive for 91 days).
    rows = [
        make_transaction("2019-08-01" if n == 3 else "2019-08-02", n, 100 - n)
        for n in range(1, 11)
    ]
    financials = {"yearly_income": "$40000", "total_debt": "$10000"}
    users = [
        {"id": n, "credit_score": 669 if n == 2 else 670, **financials}
        for n in range(1, 11)
    ]
    cards = [
        {"id": 1, "client_id": 1, "card_type": "Credit"},
        {"id": 2, "client_id": 4, "card_type": "Debit"},
    ]
    actual = run("upsell_candidates", rows, raw_users=users, raw_cards=cards)
    assert actual == {
        (n, n, 100 - n, 90, "$30-50K", "Good (670-739)", 0.25) for n in (4, 5)
    }


def test_band_history(run):
    def november(day):
        return datetime(2019, 11, day)

    # Message 3 has an earlier timestamp due to clock skew, so its version's start is clamped to message 2's timestamp.
    messages = [
        (1, 1, 24, november(2)),
        (2, 1, 24, november(9)),
        (3, 1, 25, november(5)),
        (4, 1, 24, november(20)),
        (5, 2, 70, november(9)),
    ]
    feed = [
        {"message_id": n, "id": client_id, "current_age": age, "sent_at": sent_at}
        for n, client_id, age, sent_at in messages
    ]
    rows = [
        make_transaction("2012-01-01", 1, 1),
        make_transaction("2019-11-08", 1, 2),
        make_transaction("2019-11-09", 1, 4),
        make_transaction("2012-01-01", 2, 8),
    ]
    rows += [
        make_transaction("2019-11-25", 3, 16),
        make_transaction("2012-01-01", 1, 32) | {"date": None},
        make_transaction("2019-11-25", 1, 64),
    ]
    corrections = [
        {
            **make_transaction("2019-11-10", 1, 0.5),
            "id": 6,
            "message_id": 1,
            "sent_at": november(26),
        }
    ]
    tables = {
        "raw_users": [{"id": 1, "current_age": 20}],
        "user_feed": feed * 2,
        "transaction_feed": corrections,
    }
    assert {
        row[:3] + row[5:] for row in run("customer_band_history", rows, **tables)
    } == {
        (1, 1, "18-24", None, november(9), 2, 3),
        (1, 2, "25-34", november(9), november(20), 2, Decimal("4.5")),
        (1, 3, "18-24", november(20), None, 0, None),
        (2, 1, "65+", None, None, 1, 8),
    }
