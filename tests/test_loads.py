"""Test that loads can be rerun, reordered and interrupted without losing or duplicating rows."""

from datetime import date
from pathlib import Path

import pytest

from dialmart.plans.audits.feeds import feed_cutover_reconciliation
from dialmart.plans.loads import safe_cast
from dialmart.plans.loads.exports import SCHEMA, ExportLoader, load_exports
from dialmart.plans.loads.incremental import IncrementalFact, fact_sales_incremental
from dialmart.plans.loads.restatement import fact_sales_restatement
from dialmart.plans.loads.safe_cast import (
    RowCountMismatchError,
    cast_feed,
    sales_safe_cast,
)
from dialmart.plans.loads.upsert import RecordStore
from dialmart.plans.reports.series import fact_weekly_dashboard
from dialmart.plans.warehouse.facts import fact_sales_daily
from dialmart.session import scoped_settings
from tests.records import leg, make_legacy_sale, mapping, make_sale
from tests.support import (
    EXPORT_HEADER,
    assert_dataframe_equal,
    run_sql_definition,
    write_export_file,
    format_export_line,
    collect_sorted_rows,
    stopped_before_commit,
)


@pytest.fixture
def load(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


def test_loader_preserves_export_values(sandbox, tmp_path):
    quoted_cases = {'""': "", '"a,""b""\r\n\\"': 'a,"b"\r\n\\', '"\0""\0"': '\0"\0'}
    cases = {"": None, "NULL": "NULL", " 007 ": " 007 ", "#é😀": "#é😀", **quoted_cases}
    lines = [
        format_export_line(sale_rec_id=record_id, miscvar1=field)
        for record_id, field in enumerate(cases)
    ]
    write_export_file(
        tmp_path / "inbox" / "a.csv", "\N{BYTE ORDER MARK}" + EXPORT_HEADER, *lines
    )
    loader = ExportLoader(sandbox.warehouse)
    loader.load(str(tmp_path / "inbox"))
    assert collect_sorted_rows(loader.rows(), "sale_rec_id", "miscvar1") == list(
        enumerate(cases.values())
    )


def test_export_files_are_loaded_exactly_once_after_interrupted_run(sandbox, tmp_path):
    exports_dir = tmp_path / "inbox"
    write_export_file(
        exports_dir / "day 1 [100%].csv",
        EXPORT_HEADER,
        format_export_line(sale_rec_id=1),
        format_export_line(sale_rec_id=1),
    )
    ExportLoader(sandbox.warehouse).load(str(exports_dir))
    write_export_file(
        exports_dir / "later" / "day2.csv.gz",
        EXPORT_HEADER,
        format_export_line(sale_rec_id=2),
    )
    with stopped_before_commit("sales_raw"):
        ExportLoader(sandbox.warehouse).load(str(exports_dir))
    loader = ExportLoader(sandbox.warehouse)
    load_result = loader.load(f"file:{exports_dir}/")
    assert (load_result.loaded, loader.ledger.table.read().count()) == ([], 2)
    assert collect_sorted_rows(loader.rows(), "sale_rec_id") == [(1,), (1,), (2,)]


def test_rejects_invalid_headers_and_quarantines_malformed_lines(
    spark, sandbox, tmp_path
):
    # The malformed lines are synthetic test data.
    exports_dir = tmp_path / "inbox"
    malformed_lines = [
        format_export_line(sale_rec_id=5) + ",extra",
        format_export_line(ban="many"),
        "1,short",
    ]
    write_export_file(
        exports_dir / "mixed.csv",
        EXPORT_HEADER,
        format_export_line(sale_rec_id=1),
        *malformed_lines,
    )
    write_export_file(
        exports_dir / "swapped.csv",
        ",".join(reversed(SCHEMA.names)),
        format_export_line(sale_rec_id=2),
    )
    with pytest.raises(ValueError, match="swapped.csv"):
        load_exports(spark, str(exports_dir), warehouse_dir=sandbox.warehouse_dir)
    quarantined_rows = collect_sorted_rows(
        ExportLoader(sandbox.warehouse).malformed_lines()
    )
    assert {(Path(file).name, line) for file, line in quarantined_rows} == {
        ("mixed.csv", line) for line in malformed_lines
    }

    write_export_file(
        exports_dir / "swapped.csv", EXPORT_HEADER, format_export_line(sale_rec_id=2)
    )
    assert collect_sorted_rows(
        load_exports(spark, str(exports_dir), warehouse_dir=sandbox.warehouse_dir),
        "sale_rec_id",
    ) == [(1,), (2,)]


@pytest.mark.parametrize("line_end", ["", "\r"])
def test_unclosed_quote_invalidates_only_one_line_regardless_of_file_splits(
    spark, sandbox, tmp_path, line_end
):
    # The malformed lines are synthetic test data. One quoted note embeds text that looks like a complete record.
    notes = [
        "plain",
        '"two\nlines"',
        f'"a\r\n\n{format_export_line(sale_rec_id=999)}\n""b"""',
        '5" screen',
        '""',
    ] * 20
    lines = [
        format_export_line(sale_rec_id=record_id, miscvar1=note, data_dt="end")
        for record_id, note in enumerate(notes)
    ]
    malformed_line = format_export_line(sale_rec_id=500, due_date='"never closed')
    lines = [EXPORT_HEADER, lines[0], malformed_line, *lines[1:], "", malformed_line]
    write_export_file(
        tmp_path / "inbox" / "a.csv", *(line + line_end for line in lines)
    )
    loader = ExportLoader(sandbox.warehouse)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        loader.load(str(tmp_path / "inbox"))
    expected_notes = [
        note[1:-1].replace('""', '"') if note.startswith('"') else note
        for note in notes
    ]
    assert collect_sorted_rows(loader.rows(), "sale_rec_id", "miscvar1", "data_dt") == [
        (*row, "end") for row in enumerate(expected_notes)
    ]
    assert (
        collect_sorted_rows(loader.malformed_lines(), "malformed_line")
        == [(malformed_line,)] * 2
    )


def test_empty_exports_dir_produces_empty_raw_table(spark, tmp_path):
    assert load_exports(spark, str(tmp_path)).count() == 0


def test_quarantines_only_rows_with_invalid_required_fields(sandbox):
    sandbox.deliver(
        sales_current=[
            make_sale(1),
            make_sale(2, phone1="55-5", due_date=""),
            make_sale(3, vendor_id="2.0", file_export_dt="soon"),
        ],
        sales_legacy=[make_legacy_sale(4, data_dt=None)],
    )
    assert sandbox.run(sales_safe_cast).count() == 4
    assert collect_sorted_rows(
        sandbox.stored("sales_typed"), "sale_rec_id", "problems"
    ) == [("1", ""), ("2", "due_date,phone1")]
    assert collect_sorted_rows(
        sandbox.stored("sales_quarantine"), "sale_rec_id", "problems", "raw.vendor_id"
    ) == [
        ("3", "file_export_dt,vendor_id", "2.0"),
        ("4", "data_dt", "2"),
    ]


def test_safe_cast_writes_no_tables_on_row_count_mismatch(sandbox, monkeypatch):
    sandbox.deliver(sales_current=[make_sale(1), make_sale(2)])
    monkeypatch.setattr(
        safe_cast,
        "cast_feed",
        lambda raw_df, feed: cast_feed(raw_df, feed).filter("sale_rec_id = '1'"),
    )
    with pytest.raises(RowCountMismatchError, match="2 rows were read but 1"):
        sandbox.run(sales_safe_cast)
    assert not Path(sandbox.warehouse_dir).exists()


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0, 2)])
def test_upsert_keeps_latest_export_regardless_of_load_order(sandbox, load, order):
    batches = [
        load(
            make_sale(1, file_export_dt="n/a", miscvar1="undated"),
            make_sale(2, file_export_dt=None, miscvar1="only"),
        ),
        load(
            make_sale(1, file_export_dt="2025-06-11", miscvar1="first"),
            make_sale(3, miscvar1="tie b"),
        ),
        load(
            make_sale(1, file_export_dt="2025-08-01", miscvar1="corrected"),
            make_sale(3, miscvar1="tie a"),
        ),
    ]
    store = RecordStore(sandbox.warehouse)
    for batch_index in order:
        store.merge(batches[batch_index])
    with stopped_before_commit("sales_records"):
        store.merge(load(make_sale(4)))
    assert collect_sorted_rows(store.records(), "sale_rec_id", "miscvar1") == [
        (1, "corrected"),
        (2, "only"),
        (3, "tie b"),
    ]


def test_late_load_rewrites_only_affected_partitions_and_recovers_from_interruption(
    sandbox, load
):
    sandbox.deliver(calls_current=[leg()], product_map=[mapping()])
    fact = IncrementalFact(sandbox.warehouse)
    fact.apply(
        1,
        load(
            make_sale(1, "2025-06-01"),
            make_sale(2, "2025-06-02"),
            make_sale(3, "2025-06-03"),
        ),
    )
    unaffected_files = fact.table.read([date(2025, 6, 1)]).inputFiles()

    late_df = load(
        make_sale(2, "2025-06-02"),
        make_sale(4, "2025-06-02"),
        make_sale(5, "2025-06-03", vendor_id="1"),
    )
    with stopped_before_commit("fact_sales_incremental"):
        fact.apply(2, late_df)
    with pytest.raises(ValueError, match="must be repeated"):
        fact.apply(3, load(make_sale(6)))
    with pytest.raises(ValueError, match="out of order"):
        fact.apply(0, load(make_sale(6)))
    for _ in range(2):
        IncrementalFact(sandbox.warehouse).apply(2, late_df)

    stored_rows = collect_sorted_rows(
        fact.table.read(), "data_dt", "core_sales", "last_load"
    )
    assert [(day.day, sales, last_load) for day, sales, last_load in stored_rows] == [
        (1, 1, 1),
        (2, 2, 2),
        (3, 1, 2),
    ]
    assert fact.applied_loads() == [1, 2]
    assert fact.table.read([date(2025, 6, 1)]).inputFiles() == unaffected_files


def test_incremental_run_ingests_new_files_regardless_of_export_date(sandbox):
    def run_incremental(**options) -> list[tuple]:
        fact_df = sandbox.run(fact_sales_incremental, **options)
        return [
            (day.day, *rest)
            for day, *rest in collect_sorted_rows(
                fact_df, "data_dt", "core_sales", "last_load"
            )
        ]

    initial_sales = [make_sale(1, "2025-06-01"), make_sale(2, "2025-06-02")]
    sandbox.deliver(
        sales_current=initial_sales, calls_current=[leg()], product_map=[mapping()]
    )
    assert run_incremental() == [(1, 1, 1), (2, 1, 1)]
    initial_files = set(sandbox.stored("fact_sales_incremental").inputFiles())

    exports = enumerate(["2025-10-20", "2025-01-01", "n/a"], start=3)
    sandbox.deliver(
        sales_current=[
            make_sale(record_id, "2025-06-02", file_export_dt=day)
            for record_id, day in exports
        ]
    )
    assert run_incremental() == run_incremental() == [(1, 1, 1), (2, 4, 4)]
    assert (
        len(initial_files & set(sandbox.stored("fact_sales_incremental").inputFiles()))
        == 1
    )

    sandbox.rewrite_last(sales_current=[make_sale(3, "2025-06-03")])
    assert_dataframe_equal(
        sandbox.run(fact_sales_incremental).drop("last_load"),
        run_sql_definition(sandbox.source_dir, "fact_sales_daily"),
    )


def test_fact_table_built_with_different_rules_is_not_reused(sandbox):
    sales = [
        make_sale(1, "2025-06-10"),
        make_sale(2, "2025-07-10"),
        *(make_sale(n, "2025-07-10", vendor_id="3") for n in (3, 4)),
    ]
    sandbox.deliver(sales_current=sales, calls_current=[leg()], product_map=[mapping()])
    for job, expected in (
        (fact_sales_restatement, [(1,), (1,)]),
        (fact_weekly_dashboard, [(1,)]),
    ):
        assert collect_sorted_rows(
            sandbox.run(fact_sales_daily, vendor_id=3), "core_sales"
        ) == [(2,)]
        assert collect_sorted_rows(sandbox.run(job), "core_sales") == expected


def test_restatement_overwrites_only_requested_date_range(sandbox):
    redated_sales = [make_sale(1, "2025-05-10"), make_sale(1, "2025-05-20")]
    corrected_sales = [
        make_sale(2, "2025-05-11"),
        make_sale(2, "2025-05-11", file_export_dt="2025-06-01", sold_ban=71),
    ]
    sandbox.deliver(
        sales_current=redated_sales + corrected_sales,
        calls_current=[leg()],
        product_map=[mapping()],
    )
    original_df = sandbox.run(fact_sales_daily)
    date_range = {"first": date(2025, 5, 10), "last": date(2025, 5, 11)}
    with stopped_before_commit("fact_sales_daily"):
        sandbox.run(fact_sales_restatement, **date_range)
    assert collect_sorted_rows(
        sandbox.stored("fact_sales_daily")
    ) == collect_sorted_rows(original_df)

    for _ in range(2):
        restated_df = sandbox.run(fact_sales_restatement, **date_range)
        assert collect_sorted_rows(
            restated_df, "data_dt", "core_sales", "restated"
        ) == [
            (date(2025, 5, 11), 1, True),
            (date(2025, 5, 20), 1, False),
        ]
    assert len(set(restated_df.inputFiles()) & set(original_df.inputFiles())) == 1


def test_cutover_reconciliation_stores_mismatched_records(sandbox):
    day = "2025-03-10"
    sandbox.deliver(
        sales_legacy=[make_legacy_sale(record_id, day) for record_id in (1, 2, 3)],
        sales_current=[
            make_sale(1, day, css_product_id=" 01"),
            make_sale(2, day, sold_ban=None),
            make_sale(4, day),
        ],
    )
    assert collect_sorted_rows(sandbox.run(feed_cutover_reconciliation)) == [
        (date(2025, 3, 10), 1, 1, 1, 1)
    ]
    exceptions = collect_sorted_rows(
        sandbox.stored("cutover_exceptions"), "sale_rec_id", "status"
    )
    assert exceptions == [
        ("2", "differing"),
        ("3", "legacy_only"),
        ("4", "current_only"),
    ]
