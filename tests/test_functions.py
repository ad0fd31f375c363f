import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from cardmart.functions.arithmetic import sum_amount, ratio, rounded_ratio
from cardmart.functions.banding import band, mcc_group, quoted
from cardmart.functions.dates import timestamp_to_micros, hour_start, year_month
from cardmart.functions.parsing import parse_channel, money, month_start
from cardmart.rules import CUSTOMER_BANDS
from tests.support import make_dataframe


def evaluate_expression(spark, data_type, expression, inputs):
    df = make_dataframe(
        spark, f"x {data_type}", *((value,) for value in inputs)
    ).select("x", expression)
    return dict(df.collect())


def test_money_parsing(spark):
    valid_inputs = {
        "$14.20": "14.20",
        "$-41.00": "-41.00",
        "-$41.00": "-41.00",
        " $8.2 ": "8.20",
        "$12.345": "12.35",
        "$-7.125": "-7.13",
        "1$2": "12",
        "+.5": "0.50",
        "7.": "7",
        "1.5E2": "150",
        "0e99": "0",
        "1e-999999999": "0",
        "9999999999.994": "9999999999.99",
    }
    invalid_inputs = [
        None,
        "",
        "$",
        "N/A",
        "$1,204.50",
        "1 2",
        "\t5",
        "5\n",
        "١٢",
        "NaN",
        "1e",
        "1e999999999",
        "1d",
        "9999999999.995",
        "--1",
    ]
    expected = {
        text: Decimal(value) for text, value in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    assert evaluate_expression(spark, "string", money("x"), expected) == expected


def test_month_start_parsing(spark):
    expected = {
        "9/2022": date(2022, 9, 1),
        "09/2022": date(2022, 9, 1),
        "12/0001": date(1, 12, 1),
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "0/2022",
            "13/2022",
            "01/0000",
            "1/22",
            "001/2022",
            "9/2022\n",
            "2022-09",
        ]
    )
    assert evaluate_expression(spark, "string", month_start("x"), expected) == expected


def test_channel_parsing(spark):
    expected = {"Swipe Transaction": "Swipe", "Chip Transaction ": "Chip "}
    expected |= {"a transaction": "a transaction", None: None}
    assert (
        evaluate_expression(spark, "string", parse_channel("x"), expected) == expected
    )


def test_rounded_ratio_rounds_the_exact_quotient(spark):
    rng = random.Random(1)
    pairs = [
        (201, 200),
        (-201, 200),
        (201, -200),
        (-1, 1000),
        (10**20, 3),
        (1005 * 10**15 - 1, 10**18),
    ]
    pairs += [
        (rng.randint(-5000, 5000), rng.choice([-8, 40, 200, 400, 999]))
        for _ in range(300)
    ]
    df = make_dataframe(
        spark,
        "n decimal(38,2), d decimal(38,2)",
        *((Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs),
    )
    for n, d, actual in df.select("n", "d", rounded_ratio("n", "d", 2)).collect():
        exact = Fraction(n) / Fraction(d) * 100
        rounded_abs = int(abs(exact) + Fraction(1, 2))
        assert actual == float(rounded_abs if exact > 0 else -rounded_abs) / 100, (n, d)


def test_sum_amount_is_exact_at_decimal_limits(spark):
    rng, max_cents = random.Random(2), 10**12 - 1
    cents_by_group = {
        "mixed": [rng.randint(-max_cents, max_cents) for _ in range(2000)],
        "largest": [max_cents] * 2000,
        "refunds": [-max_cents, -1, -29, -(2**20)],
    }
    amounts = [
        (name, Decimal(cents) / 100)
        for name, values in cents_by_group.items()
        for cents in values
    ]
    df = make_dataframe(
        spark,
        "name string, amount decimal(12,2)",
        *amounts,
        ("mixed", None),
        ("unpriced", None),
    )
    expected = {
        name: Decimal(sum(values)) / 100 for name, values in cents_by_group.items()
    } | {"unpriced": None}
    assert dict(df.groupBy("name").agg(sum_amount()).collect()) == expected


def test_ratios_are_null_for_zero_divisor_or_null_input(spark):
    df = make_dataframe(spark, "n bigint, d bigint", (1, 0), (None, 1), (1, None))
    assert set(df.select(ratio("n", "d"), rounded_ratio("n", "d", 2)).collect()) == {
        (None, None)
    }


def test_band_boundaries(spark):
    expected = {
        10: "18-24",
        24: "18-24",
        25: "25-34",
        44: "35-44",
        45: "45-54",
        64: "55-64",
        65: "65+",
        None: "65+",
    }
    df = make_dataframe(spark, "current_age bigint", *((age,) for age in expected))
    assert (
        dict(df.select("current_age", band(CUSTOMER_BANDS["age_band"])).collect())
        == expected
    )


def test_individual_mcc_codes_take_precedence_over_ranges(spark):
    expected = {
        2999: "Other",
        3721: "Industrial & Manufacturing",
        3722: "Transport & Travel",
        4799: "Transport & Travel",
        4800: "Utilities & Telecom",
        5811: "Specialty Retail",
        5812: "Dining",
        5814: "Dining",
        5815: "Specialty Retail",
        6300: "Other",
        9000: "Other",
        None: "Other",
    }
    assert evaluate_expression(spark, "bigint", mcc_group("x"), expected) == expected


def test_quoted_escapes_special_characters(spark):
    text = 'it\'s a \\ ${spark.app.name} "test"'
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text


def test_date_functions_handle_timestamps_in_session_timezone_gap(spark):
    gap_time = datetime(2011, 12, 30, 12, 34, 56, 789)
    df = make_dataframe(spark, "x timestamp_ntz", (gap_time,)).select(
        hour_start("x"), timestamp_to_micros("x"), year_month("date(x)")
    )
    micros = (gap_time - datetime.min) // datetime.resolution
    assert df.first() == (datetime(2011, 12, 30, 12), micros, "2011-12")
