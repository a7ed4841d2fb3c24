"""Test that data propagates through the layers and published tables are queryable by name without this package."""

import uuid
from datetime import date

import pytest

from dialmart.plans.loads.layers import exports_to_reports
from dialmart.plans.loads.restatement import fact_sales_restatement
from dialmart.plans.warehouse.publishing import publish_view, warehouse_publish
from tests.records import (
    change,
    leg,
    mapping,
    product,
    make_sale,
    target,
    tier,
    version,
)
from tests.support import (
    EXPORT_HEADER,
    assert_dataframe_equal,
    run_sql_definition,
    write_export_file,
    format_export_line,
    get_physical_plan,
    collect_sorted_rows,
    stopped_before_commit,
    written_plans,
)

JUNE = date(2025, 6, 1)


@pytest.fixture
def shop(sandbox):
    sandbox.deliver(
        calls_current=[leg()],
        product_file=[product()],
        product_map=[mapping()],
        agent_roster_scd=[version()],
        agent_targets=[target()],
        commission_tiers=[tier()],
    )
    return sandbox


def test_new_export_and_roster_change_propagate_to_reports_after_interrupted_run(
    shop, tmp_path
):
    exports_dir = tmp_path / "raw" / "exports"
    write_export_file(
        exports_dir / "1.csv", EXPORT_HEADER, format_export_line(**make_sale(1))
    )
    assert collect_sorted_rows(shop.run(exports_to_reports)) == [
        (JUNE, 1, 1, 1, 1, 50, 10, 1, 0)
    ]

    corrected_sale = make_sale(1, file_export_dt="2025-06-20", sold_ban=71)
    write_export_file(
        exports_dir / "2.csv",
        EXPORT_HEADER,
        format_export_line(**corrected_sale),
        format_export_line(**make_sale(2)),
    )
    shop.deliver(roster_changes=[change(1, JUNE, program="Mobility")])
    with stopped_before_commit("sales_records"):
        shop.run(exports_to_reports)
    assert collect_sorted_rows(shop.run(exports_to_reports)) == [
        (JUNE, 1, 2, 0, 2, 100, 20, 1, 1)
    ]


def test_reports_from_messy_exports_match_sql_definition(
    spark, messy, messy_rows, tmp_path
):
    def to_csv_field(value: object) -> object:
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else "" if value is None else value
        )

    lines = [
        format_export_line(**{column: to_csv_field(row[column]) for column in row})
        for row in messy_rows["sales_current"]
    ]
    for part in range(3):
        write_export_file(tmp_path / f"{part}.csv", EXPORT_HEADER, *lines[part::3])
    assert_dataframe_equal(
        exports_to_reports(spark, messy, exports_dir=str(tmp_path)),
        run_sql_definition(messy, "exports_to_reports"),
    )


def test_published_view_exposes_only_current_snapshot_to_other_sessions(spark, shop):
    database = f"mart_{uuid.uuid4().hex}"
    reader_session = spark.newSession()

    def get_published_days() -> list[int]:
        return [
            day.day
            for (day,) in collect_sorted_rows(
                reader_session.table(f"{database}.fact_sales_daily"), "data_dt"
            )
        ]

    shop.deliver(
        sales_current=[
            make_sale(1, "2024-12-05"),
            make_sale(2, "2025-05-06"),
            make_sale(3, "2025-06-07"),
        ]
    )
    shop.run(warehouse_publish, database=database, fact_start=date(2024, 12, 1))
    with stopped_before_commit("dim_agent_roster"):
        shop.run(warehouse_publish, database=database)
    assert get_published_days() == [5, 6, 7]
    shop.run(warehouse_publish, database=database)
    assert get_published_days() == [6, 7]
    single_day_df = reader_session.sql(
        f"SELECT * FROM {database}.fact_sales_daily WHERE data_dt = DATE '2025-05-06'"
    )
    assert (
        "2025-05-06"
        in get_physical_plan(single_day_df)
        .split("PartitionFilters")[1]
        .split("PushedFilters")[0]
    )

    shop.deliver(sales_current=[make_sale(3, "2025-06-08")])
    shop.run(fact_sales_restatement)
    publish_view(
        shop.warehouse.table("fact_sales_daily"), f"{database}.fact_sales_daily"
    )
    assert get_published_days() == [6, 8]


def test_publish_matches_calls_once_for_both_facts_without_shuffling_items(shop):
    shop.deliver(sales_current=[make_sale(1), make_sale(1), make_sale(2)])
    with written_plans() as plans:
        shop.run(warehouse_publish, database=f"mart_{uuid.uuid4().hex}")
    plan_lines = [line for plan in plans for line in plan.splitlines()]
    assert [
        line
        for line in plan_lines
        if "Exchange hashpartitioning" in line and "item#" in line
    ] == []
    assert sum("partial_collect_set(struct(queue" in line for line in plan_lines) == 1
    for fact_table in ("fact_sales_daily", "product_breakdown_daily"):
        assert collect_sorted_rows(shop.stored(fact_table), "total_loads") == [(2,)]
