"""Test column expressions against edge cases and boundary values."""

from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, lit

from dialmart.functions.dates import floor_timestamp, month_ends, shift_month
from dialmart.functions.parsing import (
    leading_day,
    readable_date,
    readable_integer,
    readable_timestamp,
)
from dialmart.functions.sales import basket_bucket, is_agent_id, tenure_bucket
from dialmart.plans.intake.layouts import day_first_time, epoch_millis_time, offset_time
from dialmart.plans.warehouse.dimensions import build_date_dimension
from dialmart.sources.feeds import CURRENT, LEGACY, sale_day
from tests.support import collect_sorted_rows

DAY = date(2024, 2, 29)
NOON = datetime(2024, 2, 29, 12)

# Each case is (parser, valid inputs mapped to expected values, synthetic invalid inputs that must parse to null).
PARSER_CASES = [
    (
        readable_integer,
        {"2": 2, " 02 ": 2, "9" * 18: 10**18 - 1},
        ["2.0", "-1", "+1", "1 2", "2\n", "\t2", "２", "1" * 19],
    ),
    (
        readable_date,
        {"2024-02-29": DAY},
        [
            "2025-02-29",
            "2024-2-29",
            " 2024-02-29",
            "2024-02-29\n",
            "2024-02-29 12:00",
            "0000-01-01",
            "2024",
        ],
    ),
    (
        leading_day,
        {"2024-02-29": DAY, "2024-02-29T12": DAY, "2024-02-291": DAY},
        ["2024-02-2", "29/02/2024"],
    ),
    (
        readable_timestamp,
        {
            "2024-02-29 12:00:00": NOON,
            "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        },
        [
            "2024-02-29",
            "2024-02-29 24:00:00",
            "2024-02-29 12:00:60",
            "2024-02-29T12:00:00",
            "2024-02-29 12:00:00Z",
        ],
    ),
    (
        day_first_time,
        {"29/02/2024 12:00": NOON},
        ["02/29/2024 12:00", "29/2/2024 12:00", "2024-02-29 12:00:00"],
    ),
    (
        epoch_millis_time,
        {"1709208000001": NOON.replace(microsecond=1000)},
        ["-1", "1.5", "9" * 18],
    ),
    (
        offset_time,
        {"2024-02-29T17:30:00+05:30": NOON, "2024-02-29T11:30:00-00:30": NOON},
        [
            "2024-02-29T12:00:00Z",
            "2024-02-29T12:00:00",
            "2024-02-29 12:00:00",
            "2024-02-29T12:00:00+24:00",
        ],
    ),
]


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(
        expression: Column, values, schema: str = "value string"
    ) -> dict:
        df = spark.createDataFrame([(value,) for value in values], schema)
        return dict(df.select("*", expression).collect())

    return evaluate_expression


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    PARSER_CASES,
    ids=[case[0].__name__ for case in PARSER_CASES],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    evaluate, reader, readable, unreadable
):
    expected = {**readable, **dict.fromkeys([*unreadable, "", "n/a", None])}
    assert evaluate(reader(col("value")), expected) == expected


@pytest.mark.parametrize(
    ("feed", "own", "other"), [(LEGACY, ":", " "), (CURRENT, " ", ":")]
)
def test_sale_day_splits_only_on_feed_specific_separator(evaluate, feed, own, other):
    expected = {f"{DAY}": DAY, f"{DAY}{own}noon": DAY, f"{DAY}{other}12:00:00": None}
    assert evaluate(sale_day(feed), expected, "data_dt string") == expected


def test_agent_id_requires_uppercase_x_and_six_ascii_digits(evaluate):
    invalid_ids = [
        "x123456",
        "X12345",
        "X1234567",
        " X123456",
        "X123456\n",
        "X１２３４５６",
        "SYS",
    ]
    expected = {"X123456": True, **dict.fromkeys(invalid_ids, False)}
    assert evaluate(is_agent_id("value"), expected) == expected


def test_tenure_bucket_boundaries_are_30_and_60_days(spark):
    expected = {
        None: "UNKNOWN",
        -1: "UNKNOWN",
        0: "1 MONTH",
        29: "1 MONTH",
        30: "2 MONTHS",
        59: "2 MONTHS",
        60: "VET",
    }
    df = spark.createDataFrame([(days,) for days in expected], "days int")
    df = df.withColumn("lob_start_dt", date_sub(lit(DAY), "days"))
    assert dict(df.select("days", tenure_bucket(lit(DAY))).collect()) == expected


def test_baskets_of_four_or_more_share_a_bucket(evaluate):
    expected = {0: "Other", 1: "1p", 2: "2p", 3: "3p", 4: "4p", 40: "4p"}
    assert evaluate(basket_bucket("value"), expected, "value bigint") == expected


def test_floor_timestamp_handles_dst_gap(evaluate):
    expected = {
        datetime(2025, 3, 9, 2, 44, 59, 999999): datetime(2025, 3, 9, 2, 30),
        NOON: NOON,
    }
    assert (
        evaluate(floor_timestamp("value", 15), expected, "value timestamp_ntz")
        == expected
    )


def test_weeks_start_on_sunday_across_full_calendar_cycle(spark):
    weeks = collect_sorted_rows(
        build_date_dimension(spark, date(2024, 1, 1), date(2051, 12, 31)),
        "date",
        "week_of_year",
    )
    assert weeks == [(day, int(day.strftime("%U"))) for day, _ in weeks]
    assert {week for _, week in weeks} == set(range(54))


def test_month_arithmetic_handles_year_boundaries():
    assert [shift_month(DAY, n) for n in (-2, 0, 11)] == [
        date(2023, 12, 1),
        date(2024, 2, 1),
        date(2025, 1, 1),
    ]
    assert month_ends(date(2023, 12, 31), date(2024, 3, 30)) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        DAY,
    ]
