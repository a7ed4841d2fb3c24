"""Upsert the latest version of each sale record from exports containing duplicates and corrections."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from dialmart.functions.dates import start_of_month
from dialmart.functions.parsing import readable_date
from dialmart.operators.rows import distinct_days, first_per_key, first_per_key_by_day
from dialmart.session import materialized
from dialmart.sources.feeds import exported_between
from dialmart.sources.schemas import SCHEMAS
from dialmart.sources.warehouse import Warehouse

COLUMNS = SCHEMAS["sales_current"].names


def get_latest_records(df: DataFrame) -> DataFrame:
    """Deduplicate by `sale_rec_id`, keeping the latest export and breaking ties by descending column values.

    This is a total ordering, so reordering or replaying loads does not change the result.
    """
    sort_order = [readable_date("file_export_dt").desc(), *_descending_sort_order()]
    return first_per_key(df, ["sale_rec_id"], sort_order, in_key_order=True)


def get_latest_records_by_day(df: DataFrame) -> DataFrame:
    """Return the same rows as `get_latest_records`, clustered by export date."""
    return first_per_key_by_day(
        df,
        "sale_rec_id",
        readable_date("file_export_dt"),
        _descending_sort_order(),
        latest=True,
    )


class RecordStore:
    """Maintains the `sales_records` table, partitioned by the export month of each record's latest version."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            "sales_records", partition_by="export_month", cluster_by="file_export_dt"
        )

    def merge(self, batch_df: DataFrame, **metadata) -> None:
        """Upsert a batch of records in one commit; safe to retry after an interruption.

        Only partitions that contain or receive one of the batch's records are rewritten, and
        only those records are compared; the others pass through unchanged.
        """
        incoming = batch_df.select(
            *COLUMNS,
            start_of_month(readable_date("file_export_dt")).alias("export_month")
        )
        if not self.table.exists():
            self.table.replace_arranged(get_latest_records_by_day(incoming), **metadata)
            return
        with materialized(
            incoming.select("sale_rec_id", "export_month").distinct()
        ) as incoming_keys:
            ids = incoming_keys.select("sale_rec_id")
            matched_keys = (
                self.table.read()
                .join(ids, "sale_rec_id", "semi")
                .select(*incoming_keys.columns)
            )
            affected_months = distinct_days(
                incoming_keys.unionByName(matched_keys), "export_month"
            )
            existing = self.table.read(affected_months)
            latest = get_latest_records(
                existing.join(ids, "sale_rec_id", "semi").unionByName(incoming)
            )
            merged = existing.join(ids, "sale_rec_id", "anti").unionByName(latest)
            self.table.replace_partitions(
                merged.select(*incoming.columns), affected_months, **metadata
            )

    def records(self) -> DataFrame:
        """Return the latest version of every record."""
        return self.table.read().select(*COLUMNS)


def sales_records_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    recent_from: date = date(2025, 7, 1),
    **options
) -> DataFrame:
    """Backfill `sales_records` from the current feed and return it.

    Exports on or after `recent_from` are merged first, so the most queried records are available
    early. Older exports follow, and finally those without a parseable export date.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    store = RecordStore(warehouse)
    feed = warehouse.source("sales_current")
    is_older = exported_between(last=recent_from - timedelta(days=1))
    for load_filter in (
        exported_between(first=recent_from),
        is_older,
        ~exported_between(),
    ):
        store.merge(feed.filter(load_filter))
    return store.records()


def _descending_sort_order() -> list[Column]:
    return [desc(name) for name in sorted(COLUMNS)]
