"""Resumable nightly refresh of the six warehouse tables."""

import json
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from dialmart.functions.dates import today
from dialmart.plans.warehouse.dimensions import store_calendar, store_roster_dimension
from dialmart.plans.warehouse.facts import store_breakdown, store_sales_fact
from dialmart.plans.warehouse.penetration import store_baskets
from dialmart.plans.warehouse.unified import store_unified_sales
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshStep:
    """Refresh definition for one table: its write function, sources, upstream tables and date column."""

    store: Callable[[Warehouse], StoredTable]
    sources: tuple[str, ...]
    after: tuple[str, ...] = ()
    day: str | None = "data_dt"


_CURRENT_SOURCES = ("sales_current", "calls_current")

STEPS = {
    "dim_calendar": RefreshStep(store_calendar, (), day="date"),
    "dim_agent_roster": RefreshStep(
        store_roster_dimension, ("agent_roster_scd",), day=None
    ),
    "sales_unified": RefreshStep(
        store_unified_sales,
        (
            "sales_legacy",
            "calls_legacy",
            *_CURRENT_SOURCES,
            "product_file",
            "agent_roster_scd",
            "queue_portfolio_map",
        ),
    ),
    "penetration_buckets": RefreshStep(
        store_baskets, ("product_map", "agent_roster_scd"), after=("sales_unified",)
    ),
    "fact_sales_daily": RefreshStep(
        store_sales_fact, (*_CURRENT_SOURCES, "product_map", "agent_roster_scd")
    ),
    "product_breakdown_daily": RefreshStep(
        store_breakdown, (*_CURRENT_SOURCES, "product_map")
    ),
}


class RunLog:
    """Log of job outcomes for a refresh run, stored as one JSON file per entry under `refresh_runs/<run id>`."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.run_id = run_id
        self._folder = warehouse.location / "refresh_runs" / run_id

    @classmethod
    def open(cls, warehouse: Warehouse, scope: str) -> "RunLog":
        """Resume the latest run for `scope` if it is unfinished; otherwise start a new one."""
        run_ids = [
            name
            for name in (warehouse.location / "refresh_runs").names()
            if name.startswith(f"{scope}.")
        ]
        if (
            run_ids
            and scope not in (latest_run := cls(warehouse, run_ids[-1])).finished()
        ):
            return latest_run
        return cls(warehouse, f"{scope}.{len(run_ids) + 1:06d}")

    def outcomes(self) -> list[dict]:
        """Return the recorded outcomes, oldest first."""
        return [
            json.loads((self._folder / name).read_bytes())
            for name in self._folder.names()
        ]

    def finished(self) -> set[str]:
        """Return the names of completed jobs, which can be skipped on resume."""
        return {
            outcome["job"]
            for outcome in self.outcomes()
            if outcome["status"] == "finished"
        }

    def run_day(self) -> date:
        """Return the run's original start date, persisting it on the first call so that it survives restarts."""
        if not self.outcomes():
            self.record("run", "started", day=today().isoformat())
        first_outcome = self.outcomes()[0]
        return date.fromisoformat(
            first_outcome.get("day") or first_outcome["at"][: len("yyyy-MM-dd")]
        )

    def record(self, job: str, status: str, **details) -> None:
        """Append a job outcome to the log."""
        outcome = {
            "job": job,
            "status": status,
            "at": datetime.now(UTC).isoformat(timespec="seconds"),
            **details,
        }
        (self._folder / f"{len(self._folder.names()):04d}.json").write_once(
            json.dumps(outcome).encode()
        )


def resolve_dependencies(names: list[str]) -> list[str]:
    """Return the named tables and their upstream dependencies in topological order, without duplicates."""
    return list(
        dict.fromkeys(
            table
            for name in names
            for table in (*resolve_dependencies(STEPS[name].after), name)
        )
    )


def refresh_tables(warehouse: Warehouse, names: list[str], run_log: RunLog) -> None:
    """Refresh the tables not marked as finished in `run_log`. All sources are validated before any write."""
    for source in sorted({source for name in names for source in STEPS[name].sources}):
        warehouse.source(source)
    run_day = run_log.run_day()
    warehouse.rules = replace(
        warehouse.rules, calendar_end=warehouse.rules.calendar_end or run_day
    )
    finished_jobs = run_log.finished()
    for name in names:
        if name in finished_jobs:
            continue
        start_time = time.monotonic()
        try:
            STEPS[name].store(warehouse)
        except Exception as error:
            run_log.record(name, "failed", error=str(error))
            raise
        run_log.record(
            name, "finished", seconds=round(time.monotonic() - start_time, 1)
        )


def describe_tables(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """Return each table's row count and date range, computed from the stored data."""

    def describe_table(name: str) -> DataFrame:
        day = col(STEPS[name].day) if STEPS[name].day else lit(None).cast("date")
        daily_counts = warehouse.table(name).read().groupBy(day.alias("day")).count()
        return daily_counts.select(
            lit(name).alias("table_name"),
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            when(lit(STEPS[name].day is not None), count("day")).alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, names))


def warehouse_refresh(
    spark: SparkSession | None = None,
    source_dir: str | None = None,
    *,
    only: str | None = None,
    run_id: str | None = None,
    **options,
) -> DataFrame:
    """Refresh all warehouse tables, or just the table `only` and its dependencies, and return table statistics.

    Jobs already finished under `run_id` are skipped. Without a `run_id`, the latest run is
    resumed if it was interrupted; otherwise a new run starts.
    """
    if only is not None and only not in STEPS:
        raise ValueError(
            f"no warehouse table is called {only!r}; choose from {', '.join(STEPS)}"
        )
    warehouse = Warehouse(spark, source_dir, **options)
    names = resolve_dependencies([only] if only else list(STEPS))
    run_log = (
        RunLog(warehouse, run_id) if run_id else RunLog.open(warehouse, only or "all")
    )
    refresh_tables(warehouse, names, run_log)
    if not only:
        run_log.record("all", "finished")
    return describe_tables(warehouse, names)
