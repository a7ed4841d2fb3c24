"""Verify that every job with a SQL definition produces the same result as that SQL."""

import shutil

import pytest

from dialmart.cli import discover_jobs
from dialmart.definitions import has_sql_definition
from tests.support import (
    assert_dataframe_equal,
    run_sql_definition,
    get_physical_plan,
    written_plans,
)

JOBS = {name: job for name, job in discover_jobs().items() if has_sql_definition(name)}

# Streaming jobs are covered in `test_streaming`, where their input arrives in multiple batches. The job
# that ingests export files is covered in `test_layers`.
BATCH_JOBS = [name for name in JOBS if not name.startswith(("stream_", "exports_"))]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql_definition_on_messy_data(spark, messy, name):
    with written_plans() as plans:
        result_df = JOBS[name](spark, messy)
    assert [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in (*plans, get_physical_plan(result_df))
        if operator in plan
    ] == []
    assert_dataframe_equal(result_df, run_sql_definition(messy, name))


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql_definition_on_stored_activations(
    spark, sample, sample_warehouse, tmp_path_factory, name
):
    expected = run_sql_definition(sample, name)
    assert expected.num_rows > 0
    warehouse_dir = shutil.copytree(
        sample_warehouse, tmp_path_factory.getbasetemp() / name
    )
    assert_dataframe_equal(
        JOBS[name](spark, sample, warehouse_dir=str(warehouse_dir)), expected
    )
