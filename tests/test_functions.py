"""Tests for parsing dirty scalar values. Each case runs with ANSI mode on and off."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from tests.support.checks import session_options
from tests.support.tables import make_df
from tillroll.functions import dates, money
from tillroll.functions.flags import to_flag


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    def assert_cases(function, cases: dict, data_type: str = "string"):
        df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
        assert [
            result for (result,) in df.select(function(F.col("value"))).collect()
        ] == list(cases.values())

    with session_options(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_flag_parsing_by_data_type(check):
    truthy = (" YES ", "t", "1", "True\t", " y")
    falsy = ("2", "1.0", "maybe", "y es", "", None)
    check(to_flag, dict.fromkeys(truthy, True) | dict.fromkeys(falsy, False))
    check(
        lambda value: to_flag(value, DoubleType()),
        {2.0: True, 0.0: False, float("nan"): False, None: False},
        "double",
    )
    check(
        lambda value: to_flag(value, BooleanType()),
        {True: True, False: False, None: False},
        "boolean",
    )


def test_timestamp_parsing_rejects_partial_and_invalid_values(check):
    invalid = (
        "2024-05",
        "2023-02-29",
        "2024-05-06 07:08",
        "2024-05-06 24:00:00",
        " 2024-05-06",
        "2024-05-06\n",
        None,
    )
    valid = {
        "2024-05-06 07:08:09": datetime(2024, 5, 6, 7, 8, 9),
        "2024-5-6 7:8:9": datetime(2024, 5, 6, 7, 8, 9),
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-30 02:30:00": datetime(2025, 3, 30, 2, 30),
    }
    check(dates.parse_time, valid | dict.fromkeys(invalid))


def test_lenient_date_parsing(check):
    valid = {
        "2024": date(2024, 1, 1),
        "\t2024-5 ": date(2024, 5, 1),
        "2024-05-06T23:59:59-08:00": date(2024, 5, 6),
        "2024-5-6 any\nthing": date(2024, 5, 6),
    }
    check(
        dates.lenient_date,
        valid
        | dict.fromkeys(
            ("2024-05T", "2024-05-066", "2024-02-30", "24-05-06", "2024-", "")
        ),
    )


def test_day_key(check):
    check(dates.day_key, {date(2024, 5, 6): "20240506", None: None}, "date")


def test_amount_parsing(check):
    valid = {
        " -12.5 ": Decimal("-12.5"),
        "+.5": Decimal("0.5"),
        "-125e-2": Decimal("-1.25"),
        "0.0000005": Decimal("0.000001"),
        "999999999999.999999": Decimal("999999999999.999999"),
        "0e99": 0,
        "1e-999999999": 0,
    }
    check(
        money.to_amount,
        valid
        | dict.fromkeys(
            ("1e12", "1e999999999", "NaN", "1,5", "5 €", "1f", ".", "", None)
        ),
    )


def test_price_predicates_match_decimal_comparisons(check):
    def predicates_match(price):
        decimal_price = money.price_to_decimal(price)
        pairs = [
            (money.is_priced(price), decimal_price.isNotNull()),
            (money.is_valid_price(price), decimal_price >= 0),
            (money.is_positive_price(price), decimal_price > 0),
            (money.is_negative_price(price), decimal_price < 0),
        ]
        return F.array_min(
            F.array(
                *[
                    actual.eqNullSafe(True) == expected.eqNullSafe(True)
                    for actual, expected in pairs
                ]
            )
        )

    magnitudes = (
        0.0,
        4.999999e-7,
        5e-7,
        1.0,
        999999999999.9999,
        1e12,
        1e300,
        float("inf"),
        float("nan"),
    )
    check(
        predicates_match,
        dict.fromkeys([None, *magnitudes, *(-value for value in magnitudes)], True),
        "double",
    )


def test_money_formatting(check):
    cases = {
        "0.125": "0.12",
        "0.135": "0.14",
        "2.675": "2.68",
        "1234567.5": "1234567.50",
        "-0.004": "0.00",
    }
    check(
        money.format_money,
        {Decimal(amount): text for amount, text in cases.items()},
        money.TOTAL_TYPE,
    )
