"""Tests for the warehouse tables and their refresh, using handcrafted rows with known results."""

import re
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dialmart.operators.rows import REPEAT_BLOCK_SIZE
from dialmart.plans.audits.keys import business_key_collisions
from dialmart.plans.reports.series import fact_weekly_dashboard
from dialmart.plans.warehouse import refresh
from dialmart.plans.warehouse.activations import read_activations, sales_activations
from dialmart.plans.warehouse.dimensions import dim_agent_roster
from dialmart.plans.warehouse.facts import fact_sales_daily, product_breakdown_daily
from dialmart.plans.warehouse.penetration import penetration_buckets
from dialmart.plans.warehouse.refresh import STEPS, RunLog, warehouse_refresh
from dialmart.plans.warehouse.unified import sales_unified
from dialmart.session import scoped_settings
from dialmart.sources.schemas import SchemaMismatch
from dialmart.sources.warehouse import SOURCE_SETTING, WAREHOUSE_SETTING, Warehouse
from tests.records import leg, make_legacy_sale, mapping, product, make_sale, version
from tests.support import (
    assert_dataframe_equal,
    run_sql_definition,
    collect_sorted_rows,
    stopped_before_commit,
    written_plans,
)


@pytest.fixture
def shop(sandbox):
    """Return a sandbox with one agent, two products, a successful call in each feed and no sales."""
    sandbox.deliver(
        calls_current=[leg()],
        calls_legacy=[leg()],
        product_file=[product(1), product(2)],
        product_map=[mapping(1), mapping(2)],
        agent_roster_scd=[version()],
    )
    return sandbox


def test_sale_fans_out_per_call_leg_and_queue_mapping(shop):
    unmatched_sale = make_sale(
        2, connect_rec_id=None, css_product_id="n/a", agent_id=None
    )
    shop.deliver(
        sales_current=[make_sale(1, sold_phone_num="0555"), unmatched_sale],
        calls_current=[leg(queue=None, call_release_code=101)] * (REPEAT_BLOCK_SIZE + 1)
        + [leg(connect_rec_id=None)],
        queue_portfolio_map=[{"portfolio_id": 192, "queue": "HOME"}] * 2,
    )
    grouped_sales = shop.run(sales_unified).groupBy(
        "core_sales_id", "agent_roster_key", "queue", "call_release_code"
    )
    business_key = "F1X000001700555Fibre 1"
    assert collect_sorted_rows(grouped_sales.count()) == [
        (None, None, None, None, 1),
        (business_key, 1, None, 100, 1),
        (business_key, 1, None, 101, REPEAT_BLOCK_SIZE + 1),
        (business_key, 1, "HOME", 100, 2),
        (business_key, 1, "HOME", 101, 2 * (REPEAT_BLOCK_SIZE + 1)),
    ]


def test_cutover_is_configurable_and_invalid_dates_are_quarantined(shop):
    days = ["2025-02-28", "2025-03-01", "2025-02-30"]
    shop.deliver(
        sales_legacy=[make_legacy_sale(10 + i, day) for i, day in enumerate(days)],
        sales_current=[make_sale(20 + i, day) for i, day in enumerate(days)],
    )
    assert collect_sorted_rows(
        shop.run(sales_unified, cutover=date(2025, 2, 28)), "sale_rec_id"
    ) == [("10",), ("21",)]
    assert collect_sorted_rows(shop.stored("sales_undated"), "feed", "data_dt") == [
        ("current", "2025-02-30 10:00:00"),
        ("legacy", "2025-02-30:10:00:00"),
    ]


def test_fact_tables_compute_total_loads_differently(shop):
    null_flag_sales = [make_sale(record_id, css_product_id="3") for record_id in (2, 3)]
    shop.deliver(
        sales_current=[
            make_sale(1),
            make_sale(1),
            *null_flag_sales,
            make_sale(4, vendor_id="1"),
        ],
        product_map=[mapping(1, core_sale=0), mapping(3, core_sale=None)],
        agent_roster_scd=[
            version(2, agent_id="x000001", lob_start_dt=date(2025, 6, 10))
        ],
    )
    measures = ("core_sales", "non_core_sales", "total_loads")
    fact_df = shop.run(fact_sales_daily)
    breakdown_df = shop.run(product_breakdown_daily)
    assert collect_sorted_rows(fact_df, "tenure_bucket", *measures, "core_orders") == [
        ("1 MONTH", 1, 1, 3, 1),
        ("VET", 1, 1, 3, 1),
    ]
    assert collect_sorted_rows(
        breakdown_df, "css_product_id", *measures, "core_order"
    ) == [("1", 1, 1, 2, 1), ("3", 0, 0, 0, 0)]
    assert all(
        "/data_dt=2025-06-10/" in file
        for file in fact_df.inputFiles() + breakdown_df.inputFiles()
    )


@pytest.mark.parametrize("job", [fact_sales_daily, product_breakdown_daily])
def test_fact_job_scans_calls_once(shop, job):
    with written_plans() as plans:
        shop.run(job)
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*call_release_code", "".join(plans)))
        == 1
    )


@pytest.mark.parametrize("job", [sales_unified, sales_activations])
def test_large_tables_are_partitioned_by_month(shop, job):
    shop.deliver(sales_current=[make_sale(1), make_sale(2, "2025-07-02")])
    assert {Path(file).parent.name for file in shop.run(job).inputFiles()} == {
        "month=2025-06-01",
        "month=2025-07-01",
    }


def test_penetration_buckets_apply_options_and_sort_by_date_descending(shop):
    shop.deliver(
        sales_current=[
            make_sale(1),
            make_sale(2, css_product_id="2"),
            make_sale(3, "2025-06-12", ffh_order_id=None),
            make_sale(4, "2025-06-11", connect_rec_id="C2"),
        ],
        calls_current=[leg(connect_rec_id="C2", call_release_code=7)],
    )
    assert [
        row.activation_bucket for row in shop.run(penetration_buckets).collect()
    ] == ["Other", "2p"]
    rows_with_overrides = shop.run(
        penetration_buckets, excluded_products=("Net 2",), success_codes=(7, 100)
    ).collect()
    assert [
        (row.data_dt.day, row.activation_bucket) for row in rows_with_overrides
    ] == [(12, "Other"), (11, "1p"), (10, "1p")]


@pytest.mark.parametrize(
    "job", [fact_sales_daily, product_breakdown_daily, dim_agent_roster]
)
def test_job_without_arguments_reads_directories_from_session_config(spark, shop, job):
    shop.deliver(sales_current=[make_sale()])
    with scoped_settings(
        spark, {SOURCE_SETTING: shop.source_dir, WAREHOUSE_SETTING: shop.warehouse_dir}
    ):
        job()
    assert shop.stored(job.__name__).count() == 1


def test_activations_are_deduplicated_across_feeds_and_materialized_for_reuse(
    spark, shop
):
    shop.deliver(
        sales_legacy=[make_legacy_sale(1)],
        sales_current=[make_sale(2, ffh_order_id="F1"), make_sale(3, sold_ban=None)],
    )
    activations_df = shop.run(sales_activations)
    assert collect_sorted_rows(activations_df, "sale_rec_id", "data_dt") == [
        ("1", date(2025, 3, 10))
    ]
    assert collect_sorted_rows(
        shop.stored("sales_without_key"), "sale_rec_id", "missing"
    ) == [("3", "sold_ban")]
    assert read_activations(shop.warehouse).inputFiles() == activations_df.inputFiles()
    early_cutover_warehouse = Warehouse(
        spark, shop.source_dir, shop.warehouse_dir, cutover=date(2025, 1, 31)
    )
    assert collect_sorted_rows(
        read_activations(early_cutover_warehouse), "sale_rec_id"
    ) == [("2",)]
    shop.deliver(sales_current=[make_sale(4)])
    assert collect_sorted_rows(read_activations(shop.warehouse), "sale_rec_id") == [
        ("1",),
        ("4",),
    ]


def test_key_separator_prevents_business_key_collisions(shop):
    shop.deliver(
        sales_current=[make_sale(1), make_sale(1, sold_ban=7, sold_phone_num="0555")]
    )
    assert collect_sorted_rows(
        shop.run(business_key_collisions), "core_sales_id", "variants"
    ) == [("F1X00000170555Fibre 1", 2)]
    activations_df = shop.run(sales_activations, key_separator="|")
    assert collect_sorted_rows(activations_df, "core_sales_id") == [
        ("F1|X000001|70|555|Fibre 1",),
        ("F1|X000001|7|0555|Fibre 1",),
    ]


def test_unknown_option_raises_type_error(shop):
    with pytest.raises(TypeError, match="cut_over"):
        shop.run(sales_unified, cut_over=date(2025, 2, 28))


def test_dashboard_reads_only_partitions_in_date_range(shop):
    shop.deliver(
        sales_current=[make_sale(day, f"2025-06-{day}") for day in (10, 13, 14, 17)]
    )
    dashboard_df = shop.run(
        fact_weekly_dashboard, first=date(2025, 6, 12), last=date(2025, 6, 15)
    )
    assert sorted(Path(file).parent.name for file in dashboard_df.inputFiles()) == [
        "data_dt=2025-06-13",
        "data_dt=2025-06-14",
    ]
    assert collect_sorted_rows(
        dashboard_df, "week_year_key", "day_type", "loads_per_day"
    ) == [
        ("23-2025", "Weekday", 0.5),
        ("23-2025", "Weekend", 1.0),
    ]


def test_interrupted_refresh_resumes_from_failed_step(shop):
    shop.deliver(sales_current=[make_sale()])
    with stopped_before_commit("fact_sales_daily"):
        shop.run(warehouse_refresh)
    run_log = RunLog.open(shop.warehouse, "all")
    assert [(outcome["job"], outcome["status"]) for outcome in run_log.outcomes()][
        -1
    ] == ("fact_sales_daily", "failed")

    assert_dataframe_equal(
        shop.run(warehouse_refresh),
        run_sql_definition(shop.source_dir, "warehouse_refresh"),
    )
    assert [
        outcome["job"]
        for outcome in run_log.outcomes()
        if outcome["status"] == "finished"
    ][:-1] == list(STEPS)
    assert RunLog.open(shop.warehouse, "all").finished() == set()


def test_resumed_refresh_keeps_run_date_and_next_run_extends_calendar(
    shop, monkeypatch
):
    monkeypatch.setattr(refresh, "STEPS", {"dim_calendar": STEPS["dim_calendar"]})
    monkeypatch.setattr(refresh, "today", lambda: date(2024, 1, 10))
    with stopped_before_commit("dim_calendar"):
        shop.run(warehouse_refresh)
    monkeypatch.setattr(refresh, "today", lambda: date(2024, 1, 11))
    assert [shop.run(warehouse_refresh).first().row_count for _ in range(2)] == [10, 11]


def test_single_table_refresh_always_rebuilds_upstream_dependency(shop):
    for record_id in (1, 2):
        shop.deliver(sales_current=[make_sale(record_id, sold_ban=record_id)])
        row_counts = collect_sorted_rows(
            shop.run(warehouse_refresh, only="penetration_buckets"),
            "table_name",
            "row_count",
        )
        assert row_counts == [
            ("penetration_buckets", record_id),
            ("sales_unified", record_id),
        ]
    with pytest.raises(ValueError, match="choose from"):
        shop.run(warehouse_refresh, only="everything")


def test_refresh_writes_nothing_on_source_schema_mismatch(shop):
    for file in Path(shop.source_dir, "product_map.parquet").iterdir():
        pq.write_table(pa.table({"product_id": [1]}), file)
    with pytest.raises(SchemaMismatch, match="product_map"):
        shop.run(warehouse_refresh)
    assert not Path(shop.warehouse_dir).exists()


def test_wide_sales_rows_are_enriched_with_calls_and_roster_in_single_join(shop):
    shop.deliver(
        sales_current=[
            make_sale(1),
            make_sale(2, agent_id=None),
            make_sale(3, connect_rec_id=None),
        ]
    )
    with scoped_settings(
        shop.warehouse.spark, {"spark.sql.debug.maxToStringFields": 99}
    ), written_plans() as plans:
        unified_df = shop.run(sales_unified)
    wide_plan_nodes = [node for node in plans[-1].splitlines() if "miscvar2#" in node]
    assert (
        wide_plan_nodes
        and [node for node in wide_plan_nodes if "person#" in node] == []
    )
    joined_rows = collect_sorted_rows(
        unified_df, "sale_rec_id", "agent_roster_key", "queue"
    )
    assert joined_rows == [("1", 1, "HOME"), ("2", None, "HOME"), ("3", 1, None)]
