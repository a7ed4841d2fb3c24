"""Test that streaming results are the same for any batching and arrival order, and after a mid-batch failure."""

import re
from datetime import datetime

import pytest

from dialmart.cli import discover_jobs
from dialmart.plans.intake.forms import LINE_COLUMNS
from dialmart.plans.warehouse.facts import (
    build_batch_fact_items,
    filter_reportable_sales,
)
from dialmart.rules import Rules
from dialmart.session import scoped_settings
from dialmart.streaming.boards import (
    stream_basket_buckets,
    stream_intake_hourly_sales,
    stream_target_reached,
)
from dialmart.streaming.ingest import stream_intake_ingest
from dialmart.streaming.queues import stream_queue_efficiency
from dialmart.streaming.runner import LiveWarehouse
from dialmart.streaming.sales import stream_fact_sales_daily, stream_sale_call_match
from tests.records import (
    leg,
    mapping,
    message,
    make_mobility_form,
    product,
    make_sale,
    target,
)
from tests.support import (
    Sandbox,
    assert_dataframe_equal,
    run_sql_definition,
    get_physical_plan,
    collect_sorted_rows,
    stopped_before_commit,
)

# Maps each job to the table it commits last and its streaming source tables.
STREAMS = {
    stream_intake_ingest: ("live_intake_log", ["intake_messages"]),
    stream_intake_hourly_sales: ("live_hourly_sales", ["intake_messages"]),
    stream_basket_buckets: ("live_baskets", ["intake_messages"]),
    stream_target_reached: ("live_target_progress", ["intake_messages"]),
    stream_fact_sales_daily: ("live_fact_sales_daily", ["sales_current"]),
    stream_sale_call_match: ("live_sale_calls", ["sales_current", "calls_current"]),
    stream_queue_efficiency: ("live_queue_windows", ["calls_current"]),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_sql_after_each_run_and_recovers_from_failure(
    spark, tmp_path_factory, messy_rows, job
):
    sandbox = Sandbox(spark, tmp_path_factory.mktemp(job.__name__))
    table, stream_sources = STREAMS[job]
    sandbox.deliver(
        **{
            name: rows[::3] if name in stream_sources else rows
            for name, rows in messy_rows.items()
        }
    )
    assert_dataframe_equal(
        sandbox.run(job), run_sql_definition(sandbox.source_dir, job.__name__)
    )

    for offset in (1, 2):
        sandbox.deliver(
            **{name: messy_rows[name][offset::3] for name in stream_sources}
        )
    with stopped_before_commit(f"{sandbox.warehouse_dir}/{table}"):
        sandbox.run(job, files_per_batch=1)
    assert_dataframe_equal(
        sandbox.run(job, files_per_batch=1),
        run_sql_definition(sandbox.source_dir, job.__name__),
    )
    if job is stream_intake_ingest:
        lines_df = sandbox.stored("live_intake_lines").select(*LINE_COLUMNS)
        assert_dataframe_equal(
            lines_df, run_sql_definition(sandbox.source_dir, "intake_conformed")
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_sql_on_sample_data(spark, sample, job):
    expected = run_sql_definition(sample, job.__name__)
    assert expected.num_rows > 0
    assert_dataframe_equal(job(spark, sample), expected)


def test_all_streaming_jobs_are_covered():
    assert {
        job for name, job in discover_jobs().items() if name.startswith("stream_")
    } == STREAMS.keys()


def test_unmatched_sale_is_matched_when_late_call_arrives(sandbox):
    sandbox.deliver(sales_current=[make_sale(data_dt="2025-07-01 00:30:00")])
    assert collect_sorted_rows(
        sandbox.run(stream_sale_call_match), "queue", "seconds_to_sale"
    ) == [(None, None)]
    sandbox.deliver(
        calls_current=[
            leg(call_start=datetime(2025, 6, 30, 22, minute)) for minute in (29, 30)
        ]
    )
    assert collect_sorted_rows(
        sandbox.run(stream_sale_call_match), "queue", "seconds_to_sale"
    ) == [("HOME", 7200)]


def test_skewed_call_id_is_joined_in_hourly_buckets(sandbox):
    times = [datetime(2025, 6, 10, hour, 30) for hour in range(24)]
    sales = [
        make_sale(sale_id, data_dt=str(time)) for sale_id, time in enumerate(times)
    ]
    sandbox.deliver(
        sales_current=sales, calls_current=[leg(call_start=time) for time in times]
    )
    assert sandbox.run(stream_sale_call_match).count() == 24 + 23 + 22
    legs_per_hour_df = (
        sandbox.stored("live_sale_calls_evidence")
        .dropna(subset="call_start")
        .groupBy("hour")
        .count()
    )
    assert max(collect_sorted_rows(legs_per_hour_df, "count")) == (3,)


def test_incremental_batch_reads_only_relevant_calls_until_source_changes(sandbox):
    sandbox.deliver(
        sales_current=[make_sale(1)], calls_current=[leg()], product_map=[mapping()]
    )
    sandbox.run(stream_fact_sales_daily)
    sandbox.deliver(sales_current=[make_sale(2)])
    sandbox.run(stream_fact_sales_daily)
    assert sandbox.warehouse.table("live_fact_sales_daily_calls").version() == 1

    sandbox.deliver(
        sales_current=[make_sale(3, connect_rec_id="D2000")],
        calls_current=[leg(connect_rec_id="D2000")],
    )
    assert collect_sorted_rows(sandbox.run(stream_fact_sales_daily), "core_sales") == [
        (3,)
    ]
    batch_df = filter_reportable_sales(
        sandbox.warehouse.source("sales_current").filter("sale_rec_id = 3"), Rules()
    )
    items_df = build_batch_fact_items(
        sandbox.warehouse, batch_df, "live_fact_sales_daily"
    )
    assert not [
        file
        for file in items_df.inputFiles()
        if re.search("calls_current|agent_roster_scd", file)
    ]
    with scoped_settings(
        batch_df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}
    ):
        assert re.search(
            r"PushedFilters: \[[^]]*EqualTo\(shelf,", get_physical_plan(items_df)
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "job", [stream_sale_call_match, stream_queue_efficiency, stream_target_reached]
)
def test_incremental_batch_does_not_rewrite_unaffected_files_of_same_day(
    spark, tmp_path_factory, job
):
    sandbox = Sandbox(spark, tmp_path_factory.mktemp(job.__name__))
    sandbox.deliver(
        product_file=[product()],
        agent_targets=[target(n, agent_id=f"X0000{n}") for n in (10, 15, 20)],
    )
    files_per_run = []
    for hour in (10, 15, 20):
        sandbox.deliver(
            sales_current=[make_sale(hour, data_dt=f"2025-06-10 {hour}:30:00")],
            calls_current=[leg(call_start=datetime(2025, 6, 10, hour, 20))],
            intake_messages=[message(hour, make_mobility_form(agent=f"X0000{hour}"))],
        )
        files_per_run.append(set(sandbox.run(job).inputFiles()))
    assert files_per_run[1] < files_per_run[2]


def test_stream_handles_min_and_max_sentinel_timestamps(sandbox):
    for call_id in ("C1", "C2"):
        sandbox.deliver(
            calls_current=[
                leg(connect_rec_id=call_id, call_start=t)
                for t in (datetime.min, datetime.max)
            ]
        )
        windows_df = sandbox.run(stream_queue_efficiency)
    assert collect_sorted_rows(windows_df, "legs") == [(2,)] * 8


def test_late_arriving_form_updates_target_reached_time(sandbox):
    def make_order_message(day: int) -> dict:
        return message(
            day,
            make_mobility_form(order_id=f"W{day}", sold_at=f"2025-06-{day} 00:00:00"),
        )

    sandbox.deliver(
        product_file=[product()],
        agent_targets=[target()],
        intake_messages=[make_order_message(20), make_order_message(25)],
    )
    assert collect_sorted_rows(
        sandbox.run(stream_target_reached), "core_sales", "reached_at"
    ) == [(2, datetime(2025, 6, 25))]
    sandbox.deliver(intake_messages=[make_order_message(10)])
    assert collect_sorted_rows(
        sandbox.run(stream_target_reached), "core_sales", "reached_at"
    ) == [(3, datetime(2025, 6, 20))]


def test_rejected_message_is_quarantined_once_despite_redelivery(sandbox):
    assert sandbox.run(stream_intake_ingest).count() == 0
    # The truncated payload is synthetic test data.
    for _ in range(2):
        sandbox.deliver(
            intake_messages=[
                message(1, '{"order_id"'),
                message(2, make_mobility_form()),
            ]
        )
        sandbox.run(stream_intake_ingest)
    assert collect_sorted_rows(
        sandbox.stored("live_intake_quarantine"), "status", "payload"
    ) == [("bad_payload", '{"order_id"')]


def test_micro_batches_enable_adaptive_execution_for_skew_handling(spark, sandbox):
    warehouse = LiveWarehouse(
        spark, sandbox.source_dir, warehouse_dir=sandbox.warehouse_dir
    )
    table = warehouse.table("copy")

    def process_batch(batch_df, batch_id):
        table.append(
            batch_df,
            adaptive=batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
        )

    warehouse.run(warehouse.stream("calls_current"), process_batch, table)
    assert table.notes() == {"adaptive": "true"}
