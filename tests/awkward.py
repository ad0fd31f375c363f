"""A small test extract covering edge cases that can occur in real data. All values are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cardmart.sources.csv_lines import HEADER

HOT_CUSTOMER, HOT_CARD = 7, 70
LARGEST_ID = 2**63 - 1

EDGE_CASE_AMOUNTS = [
    None,
    "",
    "$",
    "N/A",
    "$1,204.50",
    "-$41.00",
    "$12.345",
    "$-7.125",
    " $8.20 ",
    "63.10",
    "$0",
    "+.5",
    "1e2",
    "$0.005",
    "\t5",
    "١٢",
    "$9999999999.99",
    "$9999999999.995",
    "1 2",
]
EDGE_CASE_MONTHS = [
    None,
    "",
    "9/2022",
    "13/2021",
    "00/2020",
    "01/0000",
    "2023-04",
    " 1/2020",
    "11/2019",
    "10/2019",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2009, 12, 31, 23, 59, 59, 999999),
    datetime(2010, 1, 1),
    datetime(2011, 12, 30, 12),
    datetime(2019, 10, 31, 23, 59),
    datetime(2019, 11, 1),
    datetime(1969, 12, 31, 23, 45),
]
CODES = [
    742,
    2999,
    3000,
    3721,
    3722,
    3771,
    3775,
    3999,
    4000,
    4799,
    4800,
    5411,
    5599,
    5600,
    5811,
    5812,
    5814,
    5815,
    6299,
    6300,
    7299,
    7300,
    8999,
    9000,
]
INCOMES = [200, 29999.99, 30000, 49999, 50000, 75000, 100000]
CHANNELS = ["Swipe Transaction", "Chip Transaction", "Online Transaction"] * 5 + [
    None,
    "online transaction",
    "",
]
LABELS = ["No"] * 6 + ["Yes"] * 4 + [None, "", "yes", "Yes ", 'say "Yes", twice']

# Gaps between a card's transactions, in minutes, at and around the velocity rule thresholds.
STEPS = [0, 0, 1, 29, 30, 30, 31, 59, 60, 61, 200]


def make_edge_case_tables():
    rng = random.Random(20)

    def maybe_edge_case(default, edge_cases, probability=0.15):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_user(user_id):
        return {
            "id": user_id,
            "current_age": rng.choice(
                [None, 10, 24, 25, 34, 35, 44, 45, 45, 54, 54, 55, 64, 65, 130]
            ),
            "gender": rng.choice(["Female", "Male", "female", None]),
            "address": f'{user_id} Made-up Lane, "Flat" 2',
            "latitude": 1.5,
            "yearly_income": maybe_edge_case(
                f"${rng.choice(INCOMES)}", EDGE_CASE_AMOUNTS
            ),
            "total_debt": maybe_edge_case(
                f"${rng.choice([1, 201, 150, 45000])}", EDGE_CASE_AMOUNTS
            ),
            "credit_score": rng.choice(
                [None, 0, 579, 580, 669, 670, 739, 740, 799, 800]
            ),
            "num_credit_cards": rng.randrange(4),
        }

    def make_card(card_id):
        return {
            "id": card_id,
            "client_id": maybe_edge_case(card_id // 10, [None, 999]),
            "card_brand": rng.choice(["Alpha", "Beta", None]),
            "card_type": rng.choice(
                ["Credit", "Debit", "Debit", "Debit (Prepaid)", "debit", None]
            ),
            "card_number": "0000000000000000",
            "cvv": "000",
            "expires": maybe_edge_case("05/2024", EDGE_CASE_MONTHS, 0.4),
            "acct_open_date": maybe_edge_case(
                f"{rng.randint(1, 12):02d}/{rng.randint(1995, 2020)}", EDGE_CASE_MONTHS
            ),
            "has_chip": rng.choice(["YES", "NO", "yes", None]),
            "credit_limit": maybe_edge_case("$5000", EDGE_CASE_AMOUNTS, 0.4),
            "card_on_dark_web": maybe_edge_case("No", [None]),
        }

    def make_transaction(txn_id, timestamp):
        card_id = HOT_CARD if rng.random() < 0.35 else rng.randrange(0, 300, 5)
        return {
            "id": txn_id,
            "date": maybe_edge_case(timestamp, EDGE_CASE_TIMESTAMPS, 0.06),
            "client_id": maybe_edge_case(
                card_id // 10, [None, 999, 41, -3, LARGEST_ID], 0.1
            ),
            "card_id": maybe_edge_case(card_id, [None, 9999], 0.06),
            "amount": maybe_edge_case(
                f"${rng.choice([-20, 0.01, 10, 50, 50.01, 100, 250, 300.25])}",
                EDGE_CASE_AMOUNTS,
            ),
            "use_chip": rng.choice(CHANNELS),
            "merchant_id": maybe_edge_case(rng.randrange(120), [None]),
            "merchant_city": rng.choice(
                ["ONLINE", 'St. "Made", Up', "Zürich", "back\\slash", " padded ", None]
            ),
            "merchant_state": rng.choice([None, "ONLINE", "AA", "aa", "BB"]),
            "zip": rng.choice([None, 501.0]),
            "mcc": maybe_edge_case(rng.choice(CODES), [None, 1]),
            "errors": maybe_edge_case(
                None, ["Bad PIN", "Bad PIN,No Funds", "No Funds", ""], 0.2
            ),
        }

    def generate_timestamps(count, start_times):
        for timestamp in start_times:
            for _ in range(count // len(start_times)):
                timestamp += timedelta(minutes=rng.choice(STEPS))
                yield timestamp

    def make_feed_messages(records):
        rows = [
            {
                "message_id": message_id,
                "sent_at": datetime(2019, 11, 2, 20)
                + timedelta(minutes=7 * message_id),
                **record,
            }
            for message_id, record in enumerate(records, 1)
        ]
        rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
        return rows

    start_times = [
        datetime(year, month, 27, 18) for year in range(2010, 2020) for month in (2, 10)
    ]
    txn_ids = [-5, LARGEST_ID, *range(1, 599)]
    transactions = [
        make_transaction(txn_id, timestamp)
        for txn_id, timestamp in zip(txn_ids, generate_timestamps(600, start_times))
    ]
    labelled_ids = [rng.choice([*txn_ids, 5000, 5001, 700, 701]) for _ in range(600)]
    feed_ids = [
        rng.choice(
            [rng.choice(txn_ids), rng.randrange(700, 900), rng.randrange(700, 900)]
        )
        for _ in range(240)
    ]
    label_feed_ids = [*feed_ids, *txn_ids[:90], 6000]
    feed_timestamps = generate_timestamps(240, [datetime(2019, 11, 1, 20)] * 3)
    labels = [
        {"entry_no": entry_no, "transaction_id": txn_id, "label": rng.choice(LABELS)}
        for entry_no, txn_id in enumerate(labelled_ids)
    ]
    rng.shuffle(labels)
    return {
        "raw_transactions": transactions,
        "raw_users": [make_user(user_id) for user_id in range(36)],
        "raw_cards": [make_card(card_id) for card_id in range(0, 340, 5)],
        "mcc_codes": [
            {"mcc_code": c, "mcc_description": rng.choice([None, 'Made "up", {shops}'])}
            for c in CODES
        ],
        "fraud_labels": labels,
        "transaction_lines": [
            {"line_id": line_id, "file_name": "made_up.csv", "line_text": text}
            for line_id, text in enumerate(LINES)
        ],
        "transaction_feed": make_feed_messages(
            [
                make_transaction(txn_id, timestamp)
                for txn_id, timestamp in zip(feed_ids, feed_timestamps)
            ]
        ),
        "label_feed": make_feed_messages(
            [
                {
                    "transaction_id": rng.choice(label_feed_ids),
                    "label": rng.choice(LABELS),
                }
                for _ in range(200)
            ]
        ),
        "user_feed": make_feed_messages(
            [make_user(rng.randrange(25, 45)) for _ in range(30)]
        ),
        "card_feed": make_feed_messages(
            [make_card(rng.randrange(290, 380, 5)) for _ in range(30)]
        ),
    }


def make_csv_line(**overrides):
    """Build a CSV export line from default values and the given field overrides."""
    defaults = (
        "1,2015-03-01 10:00:00,2,3,$4.50,Chip Transaction,5,Town,AA,501.0,5411,".split(
            ","
        )
    )
    return ",".join((dict(zip(HEADER.split(","), defaults)) | overrides).values())


# Valid and deliberately malformed lines, each paired with its expected rejection reason (None if valid).
CSV_LINE_CASES = [
    (make_csv_line(), None),
    (make_csv_line(), None),
    (
        make_csv_line(errors='"Bad PIN,No Funds"', merchant_city='"St. ""Made"", Up"'),
        None,
    ),
    (
        make_csv_line(
            id='"-7"',
            date='""',
            amount="N/A",
            zip="not a number",
            merchant_city="back\\",
        ),
        None,
    ),
    (
        make_csv_line(
            id=str(LARGEST_ID),
            date="2011-12-30 12:00:00",
            merchant_city='"' + 'a"",' * 20000 + '"',
        ),
        None,
    ),
    (make_csv_line(merchant_city='"unclosed'), "quoting"),
    (make_csv_line(merchant_city='in"side'), "quoting"),
    (make_csv_line(merchant_city=' "padded"'), "quoting"),
    (make_csv_line(merchant_city='"a"b') + ",extra", "quoting"),
    (make_csv_line() + ",extra", "field_count"),
    (make_csv_line()[:30], "field_count"),
    (" ", "field_count"),
    (make_csv_line(id="", date="never"), "missing_id"),
    (make_csv_line(id='""'), "missing_id"),
    (make_csv_line(id=" 1"), "bad_value"),
    (make_csv_line(id=str(LARGEST_ID + 1)), "bad_value"),
    (make_csv_line(client_id="+2"), "bad_value"),
    (make_csv_line(mcc="5411.0"), "bad_value"),
    (make_csv_line(date="2015-02-29 10:00:00"), "bad_value"),
    (make_csv_line(date="2015-03-01 24:00:00"), "bad_value"),
    (make_csv_line(date="2015-3-1 10:00:00"), "bad_value"),
]
LINES = [*(text for text, _ in CSV_LINE_CASES), HEADER, ""]
