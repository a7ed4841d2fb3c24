"""Test that approximations stay within their error bounds, even when the input exceeds sketch capacity."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, when

from dialmart.plans.estimates.accounts import (
    estimate_distinct_accounts,
    approx_heavy_accounts,
    approx_rolling_accounts,
    find_heavy_hitter_accounts,
)
from dialmart.plans.estimates.handle_time import (
    PERCENTILES,
    approx_handle_time_quantiles,
)
from tests.records import leg, make_sale
from tests.support import run_sql_definition, collect_sorted_rows


def assert_rolling_accounts_are_close(estimates_df, source_dir: str) -> None:
    estimates_by_key = {
        (row.css_portfolio_id, row.data_dt): row for row in estimates_df.collect()
    }
    exact_rows = run_sql_definition(source_dir, "exact_rolling_accounts").to_pylist()
    assert len(estimates_by_key) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates_by_key[expected["css_portfolio_id"], expected["data_dt"]]
        assert estimate.sale_rows == expected["sale_rows"]
        for column in ("accounts_1d", "accounts_30d"):
            assert estimate[column] == pytest.approx(expected[column], rel=0.05, abs=2)


def assert_quantiles_are_close(estimates_df, source_dir: str) -> None:
    estimates_by_key = {(row.month, row.queue): row for row in estimates_df.collect()}
    exact_rows = run_sql_definition(source_dir, "handle_times").to_pylist()
    assert len(estimates_by_key) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates_by_key[expected["month"], expected["queue"]]
        assert estimate.legs == len(expected["seconds"])
        for percentile in PERCENTILES:
            low, high = np.percentile(
                expected["seconds"],
                [percentile - 0.5, percentile + 0.5],
                method="inverted_cdf",
            )
            assert low <= estimate[f"p{percentile}_seconds"] <= high


def assert_heavy_accounts_are_found(
    heavy_hitters_df, counts: dict[tuple, int], one_row_in: int
) -> None:
    estimates_by_key = {
        (row.feed, row.sold_ban): row for row in heavy_hitters_df.collect()
    }
    totals = {
        feed: sum(count for key, count in counts.items() if key[0] == feed)
        for feed in ("legacy", "current")
    }
    assert {
        key for key, count in counts.items() if count * one_row_in >= totals[key[0]]
    } <= estimates_by_key.keys()
    for key, row in estimates_by_key.items():
        tolerance = totals[row.feed] / one_row_in / 2
        assert row.feed_rows == totals[row.feed]
        assert counts[key] >= tolerance
        assert row.estimated_rows == pytest.approx(counts[key], abs=max(tolerance, 1))


@pytest.mark.parametrize("data", ["messy", "large_sample"])
def test_estimates_match_exact_results_within_tolerance(spark, request, data):
    source_dir = request.getfixturevalue(data)
    assert_rolling_accounts_are_close(
        approx_rolling_accounts(spark, source_dir), source_dir
    )
    assert_quantiles_are_close(
        approx_handle_time_quantiles(spark, source_dir), source_dir
    )
    counts = (
        run_sql_definition(source_dir, "account_rows")
        .to_pandas()
        .set_index(["feed", "sold_ban"])
        .sale_rows.to_dict()
    )
    assert_heavy_accounts_are_found(
        approx_heavy_accounts(spark, source_dir), counts, one_row_in=5000
    )


def test_sketches_have_bounded_size_and_support_date_range_queries(sandbox):
    accounts_by_day = {
        "2025-06-01": range(30_000),
        "2025-06-02": range(20_000, 50_000),
        "2025-07-01": range(10),
    }
    sandbox.deliver(
        sales_current=[
            make_sale(1, day, sold_ban=account)
            for day in accounts_by_day
            for account in accounts_by_day[day]
        ]
    )
    assert_rolling_accounts_are_close(
        sandbox.run(approx_rolling_accounts), sandbox.source_dir
    )
    sketches_df = sandbox.stored("account_summaries")
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    estimate_df = estimate_distinct_accounts(
        sketches_df, date(2025, 5, 1), date(2025, 6, 2)
    )
    assert collect_sorted_rows(estimate_df) == [(192, pytest.approx(50_000, rel=0.05))]


def test_high_volume_queue_quantiles_stay_within_rank_error(sandbox):
    sandbox.deliver(
        calls_current=[leg(talk_seconds=n * n % 99_991) for n in range(120_000)]
    )
    assert_quantiles_are_close(
        sandbox.run(approx_handle_time_quantiles), sandbox.source_dir
    )


@pytest.mark.parametrize("order", ["id", "-id", "xxhash64(id)"])
def test_finds_heavy_hitters_regardless_of_row_order(spark, order):
    account_expr = (
        when(col("id") < 100_000, -1)
        .when(col("id") < 103_000, -2)
        .when(col("id") < 104_499, -3)
    )
    ids_df = (
        spark.range(300_000)
        .repartitionByRange(4, expr(order))
        .sortWithinPartitions(expr(order))
    )
    sales_df = ids_df.select(
        lit("current").alias("feed"),
        account_expr.otherwise(col("id")).alias("sold_ban"),
    )
    counts = {
        -1: 100_000,
        -2: 3000,
        -3: 1499,
        **dict.fromkeys(range(104_499, 300_000), 1),
    }
    counts_by_key = {("current", account): count for account, count in counts.items()}
    assert_heavy_accounts_are_found(
        find_heavy_hitter_accounts(sales_df, one_row_in=100),
        counts_by_key,
        one_row_in=100,
    )
