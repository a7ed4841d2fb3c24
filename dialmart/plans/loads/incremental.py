"""Update the daily sales fact table incrementally instead of rebuilding it."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dialmart.functions.parsing import leading_day
from dialmart.operators.joins import skew_join
from dialmart.operators.running import IncrementalTable
from dialmart.plans.warehouse.facts import (
    FACT_GRAIN,
    build_batch_fact_items,
    count_items,
    get_fact_lineage,
    merge_items,
    filter_reportable_sales,
)
from dialmart.sources.deliveries import DeliveryLedger
from dialmart.sources.feeds import exported_between
from dialmart.sources.schemas import SCHEMAS
from dialmart.sources.warehouse import Warehouse

TABLE = "fact_sales_incremental"


class IncrementalFact:
    """Maintains `fact_sales_incremental`: the daily fact table plus the `last_load` that affected each day."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._running = IncrementalTable(warehouse, TABLE, _build_fact_with_last_load)
        self._ledger = DeliveryLedger(warehouse.table(f"{TABLE}_files"))
        self.table = self._running.result

    def applied_loads(self) -> list[int]:
        """Return the IDs of the loads already applied to the fact table."""
        return self.table.notes().get("loads", [])

    def apply(self, load_id: int, batch_df: DataFrame) -> None:
        """Apply raw rows from the current feed, rewriting only the affected days. Skip loads already applied."""
        applied_ids = self.applied_loads()
        if load_id in applied_ids:
            return
        if load_id <= self._running.last_batch():
            raise ValueError(
                f"load {load_id} is out of order: loads are numbered upwards from 0"
            )
        rules = self._warehouse.rules
        items = build_batch_fact_items(
            self._warehouse, filter_reportable_sales(batch_df, rules), TABLE
        )
        # A day counts as affected even if all of the load's rows for that day are filtered out.
        days = batch_df.select(leading_day("data_dt").alias("data_dt")).distinct()
        state_df = items.unionByName(
            days.filter(col("data_dt") >= rules.fact_start), allowMissingColumns=True
        )
        self._running.absorb(state_df, load_id, loads=[*applied_ids, load_id])

    def catch_up(self, initial_load_filters: Sequence[Column]) -> None:
        """Ingest the unprocessed files of the current feed.

        The first run's data is split into one load per condition in `initial_load_filters`. Each
        later run treats its new files as a single load. Rows cannot be retracted, so the table is
        fully rebuilt if a processed file was modified or deleted, or if the rules have changed.
        """
        listing = self._warehouse.checked_source("sales_current").listing()
        lineage = get_fact_lineage(self._warehouse)
        lineage.append(len(initial_load_filters))
        if self._ledger.table.notes().get(
            "recipe"
        ) != lineage or not self._ledger.is_intact(listing):
            self._running.start_over(loads=[])
            self._ledger.clear()
        if not (new_files := self._ledger.unseen(listing)).isEmpty():
            self._ledger.record(new_files, recipe=lineage)
        reader = self._warehouse.spark.read.schema(SCHEMAS["sales_current"])
        loads = [(1, condition) for condition in initial_load_filters]
        loads += [
            (delivery_id, lit(True))
            for delivery_id in range(2, self._ledger.last() + 1)
        ]
        applied_ids = set(self.applied_loads())
        for load_id, (delivery_id, condition) in enumerate(loads, start=1):
            if load_id not in applied_ids:
                files = [file.pattern for file in self._ledger.files(delivery_id)]
                self.apply(load_id, reader.parquet(*files).filter(condition))


def _build_fact_with_last_load(evidence: DataFrame) -> DataFrame:
    items = merge_items(evidence.filter(col("is_account").isNotNull()), FACT_GRAIN)
    last_loads = evidence.groupBy("data_dt").agg(
        F.max("batch").cast("int").alias("last_load")
    )
    return skew_join(count_items(items, FACT_GRAIN), last_loads, "data_dt")


def fact_sales_incremental(
    spark: SparkSession,
    source_dir: str,
    *,
    load_starts: Sequence[date] = (date(2025, 9, 1), date(2025, 10, 1)),
    **options,
) -> DataFrame:
    """Update the incremental fact table with new files from the current feed.

    On the first run, load 1 is the backlog, including rows with an unparseable export date, and each
    date in `load_starts` starts the next load. Each later run treats its new files as a single load,
    regardless of export date. A sale's call record must be available when the sale is loaded.
    """
    fact = IncrementalFact(Warehouse(spark, source_dir, **options))
    starts = sorted(load_starts)
    ends = [*(start - timedelta(days=1) for start in starts), None]
    backlog_filter, *later_filters = (
        exported_between(first, last)
        for first, last in zip([None, *starts], ends, strict=True)
    )
    fact.catch_up([backlog_filter | ~exported_between(), *later_filters])
    return fact.table.read()
