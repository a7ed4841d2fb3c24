"""Test source schema validation, atomic table writes and scratch data in the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from dialmart import Warehouse
from dialmart.session import (
    CHECKPOINT_SETTING,
    new_scratch_folder,
    materialize,
    materialize_result,
    materialized,
)
from dialmart.sources import tables
from dialmart.sources.files import Location
from dialmart.sources.schemas import SchemaMismatch
from tests.support import get_physical_plan, collect_sorted_rows, stopped_before_commit

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
WEDNESDAY = date(2025, 6, 4)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "day date, value int")


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, warehouse_dir=str(tmp_path / "odd [name]")).table(
        "daily", partition_by="day"
    )


def test_replace_drops_stale_partitions_and_preserves_reader_snapshot(table, frame):
    snapshot_df = table.replace(frame((MONDAY, 1), (None, 2))).read()
    table.replace(frame((TUESDAY, 3)))
    assert collect_sorted_rows(table.read()) == [(TUESDAY, 3)]
    assert collect_sorted_rows(snapshot_df) == [(None, 2), (MONDAY, 1)]
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_data_and_metadata_unchanged(table, frame):
    table.replace(frame((MONDAY, 1)), load=1)
    with pytest.raises(PySparkException, match="bad row"):
        table.replace(
            frame((TUESDAY, 2)).withColumn("value", raise_error("bad row").cast("int")),
            load=2,
        )
    with stopped_before_commit("daily"):
        table.append(frame((TUESDAY, 2)), load=2)
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [(MONDAY, 1)],
        {"load": 1},
    )


def test_replace_partitions_preserves_files_of_other_partitions(table, frame):
    table.replace(frame((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), (None, 4)))
    monday_files = table.read([MONDAY]).inputFiles()
    table.replace_partitions(frame((TUESDAY, 5)), [TUESDAY, WEDNESDAY, None])
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 5)]
    assert table.read([MONDAY]).inputFiles() == monday_files
    superseded = table.unused_folders()
    assert len(superseded) == 3
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_day_filter_prunes_partitions(table, frame):
    table.replace(frame((MONDAY, 1), (TUESDAY, 2)))
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        table.read().filter(col("day") == MONDAY)
    )


def test_appends_are_compacted_without_losing_rows(table, frame, monkeypatch):
    monkeypatch.setattr(tables, "MOST_LOOSE_WRITES", 3)
    for value in range(7):
        table.append(frame((MONDAY, value)), last=value)
        assert table.notes() == {"last": value}
    assert collect_sorted_rows(table.read()) == [(MONDAY, value) for value in range(7)]
    assert collect_sorted_rows(table.read_last_write()) == [(MONDAY, 6)]
    assert len(table.read().inputFiles()) == 3


def test_empty_table_preserves_schema_and_missing_table_raises(table, frame):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(frame()).read().dtypes == [("day", "date"), ("value", "int")]


def test_append_rejects_schema_mismatch(table, frame):
    table.replace(frame((MONDAY, 1)))
    with pytest.raises(ValueError, match="columns differ"):
        table.append(frame((MONDAY, 1)).withColumn("value", lit("one")))


def test_source_with_schema_mismatch_is_rejected(spark, tmp_path):
    pq.write_table(
        pa.table({"portfolio_id": ["192"]}), tmp_path / "queue_portfolio_map.parquet"
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(
        SchemaMismatch,
        match="portfolio_id should be bigint but is string; queue .* missing",
    ):
        warehouse.source("queue_portfolio_map")
    with pytest.raises(FileNotFoundError, match="sales_current"):
        warehouse.source("sales_current")


def test_cutover_filter_and_projection_are_pushed_down(spark, sample):
    plan = get_physical_plan(Warehouse(spark, sample).booked_sales().select("sold_ban"))
    assert "LessThan(data_dt,2025-04-01)" in plan
    assert "GreaterThanOrEqual(data_dt,2025-04-01)" in plan
    assert plan.count("ReadSchema: struct<sold_ban:bigint,data_dt:string>") == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    retained_df = materialize(spark.range(3))
    with materialized(spark.range(5)) as temp_df:
        assert (
            temp_df.count(),
            len(set(checkpoint_dir.iterdir()) - existing_paths),
        ) == (5, 2)
    assert (
        retained_df.count(),
        len(set(checkpoint_dir.iterdir()) - existing_paths),
    ) == (3, 1)


def test_cluster_without_shared_checkpoint_dir_raises():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_folder(cluster_session, "step")


def test_materialize_result_deletes_intermediate_files(spark):
    input_df = materialize(spark.range(3))
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(input_df.filter("id > 0")))
        return intermediate_dfs[0]

    assert (materialize_result(build).count(), input_df.count()) == (2, 3)
    assert not any(
        Location(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )
