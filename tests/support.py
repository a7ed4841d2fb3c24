"""Shared test helpers for writing raw tables and comparing results against reference SQL."""

import gzip
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dialmart import Warehouse
from dialmart.definitions import build_sql_definition
from dialmart.sources.files import Location
from dialmart.sources.schemas import SCHEMAS

EXPORT_HEADER = ",".join(SCHEMAS["sales_current"].names)

_STOPPED_TABLES: set[str] = set()
_WRITTEN_PLANS: ContextVar[list[str] | None] = ContextVar("written_plans", default=None)


class Sandbox:
    """Raw tables and a warehouse in an isolated directory."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.source_dir = write_sources(base_dir / "raw")
        self.warehouse_dir = str(base_dir / "warehouse")
        self.warehouse = Warehouse(spark, self.source_dir, self.warehouse_dir)

    def deliver(self, **tables: list[dict]) -> None:
        """Append one file to each of the named raw tables."""
        for name, rows in tables.items():
            write_rows(Path(self.source_dir), name, rows)

    def rewrite_last(self, **tables: list[dict]) -> None:
        """Overwrite the latest file of each named raw table in place with the given rows."""
        for name, rows in tables.items():
            latest_file = max(Path(self.source_dir, f"{name}.parquet").iterdir())
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), latest_file
            )

    def run(self, job: Callable[..., DataFrame], **options) -> DataFrame:
        return job(
            self.warehouse.spark,
            self.source_dir,
            warehouse_dir=self.warehouse_dir,
            **options,
        )

    def stored(self, name: str) -> DataFrame:
        return self.warehouse.table(name).read()


def write_rows(source_dir: Path, name: str, rows: list[dict]) -> None:
    """Append `rows` to raw table `name` as one Parquet file. Omitted columns are null."""
    table_dir = Path(source_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), part_file
    )


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables to `source_dir`. Unspecified tables are written empty."""
    for name in SCHEMAS:
        write_rows(source_dir, name, tables.get(name, []))
    return str(source_dir)


def format_export_line(**fields: object) -> str:
    return ",".join(
        str(fields.get(name, "")) for name in SCHEMAS["sales_current"].names
    )


def write_export_file(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def run_sql(source_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB over the raw tables in `source_dir`."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(source_dir: str, name: str) -> pa.Table:
    """Run the SQL definition `name` in DuckDB and return its result."""
    return run_sql(source_dir, build_sql_definition(name))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns, as tuples sorted ascending with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_dataframe_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared with a tolerance."""
    actual = df.toArrow()
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert (
        actual.num_rows == expected.num_rows
    ), f"found {actual.num_rows} rows, expected {expected.num_rows}"
    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in expected.column_names if name not in float_cols]
    actual, expected = (
        t.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for t in (actual, expected)
    )
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        for actual_row, expected_row in zip(
            actual.select(exact_cols).to_pylist(),
            expected.select(exact_cols).to_pylist(),
            strict=True,
        ):
            assert (
                actual_row == expected_row
            ), f"\n   found {actual_row}\nexpected {expected_row}"
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
        )


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return get_physical_plan(df)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's current physical plan without executing it."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_operator_output_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the largest output row count of any operator in its plan."""
    df.toArrow()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        if node.metrics().contains("numOutputRows"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        stack += [node.plan()] if "QueryStage" in node.nodeName() else children
    return max_rows


def sum_plan_metric(df: DataFrame, metric: str) -> int:
    """Execute a DataFrame and sum `metric` across the operators in its plan."""
    df.toArrow()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.metrics().contains(metric):
            total += node.metrics().apply(metric).value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        stack += [node.plan()] if "QueryStage" in node.nodeName() else children
    return total


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    return sum_plan_metric(df, "shuffleRecordsWritten")


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plans of the DataFrames that this thread writes as Parquet within the block."""
    _patch_writer()
    token = _WRITTEN_PLANS.set(plans := [])
    try:
        yield plans
    finally:
        _WRITTEN_PLANS.reset(token)


@cache
def _patch_writer() -> None:
    """Patch the Parquet writer once, permanently, since concurrent tests cannot each patch it."""
    original_parquet = DataFrameWriter.parquet

    def patched_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        if (plans := _WRITTEN_PLANS.get()) is not None:
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    DataFrameWriter.parquet = patched_parquet


@contextmanager
def stopped_before_commit(table: str) -> Iterator[None]:
    """Inject and expect a failure after files for `table` (a name or path) are written but before they are committed."""
    _patch_commits()
    _STOPPED_TABLES.add(table)
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        _STOPPED_TABLES.remove(table)


@cache
def _patch_commits() -> None:
    original_write_once = Location.write_once

    def patched_write_once(location: Location, content: bytes) -> None:
        if any(
            f"/{table.lstrip('/')}/commits/" in location.uri
            for table in set(_STOPPED_TABLES)
        ):
            raise OSError("stopped by the test")
        original_write_once(location, content)

    Location.write_once = patched_write_once
