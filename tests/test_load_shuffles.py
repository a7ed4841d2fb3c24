"""Test that full rows are shuffled only once when loading export files into the record store."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import asc, asc_nulls_last, col, desc_nulls_last
from pyspark.sql.types import StructType

from dialmart.operators.rows import first_per_key, first_per_key_by_day
from dialmart.plans.loads.upsert import RecordStore
from dialmart.session import materialize, scoped_settings
from dialmart.sources.delimited import read_numbered_lines, parse_records
from dialmart.sources.files import Location
from tests.records import make_sale
from tests.support import (
    write_export_file,
    collect_sorted_rows,
    count_shuffled_rows,
    written_plans,
)


@pytest.mark.parametrize("split_bytes", ["16k", "128m"])
def test_parsing_shuffles_only_multiline_records(spark, tmp_path, split_bytes):
    records = [
        (n, "one\ntwo\nthree" if n % 50 == 0 else "plain") for n in range(10_000)
    ]
    for part in range(2):
        write_export_file(
            tmp_path / f"{part}.csv",
            "n,note",
            *[f'{n},"{note}"' for n, note in records[part::2]],
        )
    files = [Location(spark, tmp_path / f"{part}.csv") for part in range(2)]
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 333,
    }
    with scoped_settings(spark, spark_conf):
        lines_df = read_numbered_lines(spark, files)
        parsed_df = parse_records(
            materialize(lines_df), StructType.fromDDL("n int, note string")
        )
        assert (
            count_shuffled_rows(lines_df) + count_shuffled_rows(parsed_df)
            < len(records) / 10
        )
    assert Counter(collect_sorted_rows(parsed_df, "n", "note")) == Counter(records)


@pytest.mark.parametrize("latest", [False, True])
def test_first_per_key_by_day_matches_first_per_key(spark, latest):
    days = [None, date(2025, 6, 1), date(2025, 7, 1)]
    rows = [
        (key % 7 or None, days[n], tiebreaker)
        for key in range(1, 8)
        for n in range(3)
        if key >> n & 1
        for tiebreaker in "baa"
    ]
    df = spark.createDataFrame(rows, "key int, day date, tie string")
    day_order = desc_nulls_last("day") if latest else asc_nulls_last("day")
    expected = collect_sorted_rows(first_per_key(df, ["key"], [day_order, asc("tie")]))
    assert (
        collect_sorted_rows(
            first_per_key_by_day(df, "key", col("day"), [asc("tie")], latest)
        )
        == expected
    )


def test_initial_load_writes_deduplicated_records_without_rebalance(sandbox):
    sandbox.deliver(
        sales_current=[
            make_sale(1),
            make_sale(1, file_export_dt="2025-07-20", sold_ban=71),
            make_sale(2, sold_ban=72),
        ]
    )
    store = RecordStore(sandbox.warehouse)
    with written_plans() as plans:
        store.merge(sandbox.warehouse.source("sales_current"))
    assert ["REBALANCE" in plan for plan in plans] == [False]
    assert collect_sorted_rows(store.records(), "sale_rec_id", "sold_ban") == [
        (1, 71),
        (2, 72),
    ]
