"""Restate a date range of the daily fact table after its sale records are corrected."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dialmart.functions.dates import date_range
from dialmart.functions.parsing import readable_date
from dialmart.operators.joins import filter_by_keys, skew_join
from dialmart.plans.warehouse.facts import (
    aggregate_daily_sales,
    filter_reportable_sales,
    get_or_build_sales_fact,
)
from dialmart.session import materialized
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse


def get_corrected_rows(feed: DataFrame, first: date, last: date) -> DataFrame:
    """Return raw rows in the date range, excluding any superseded by a later export, even one dated outside it."""
    end_exclusive = last + timedelta(days=1)
    in_range = feed.filter(
        (col("data_dt") >= first.isoformat())
        & (col("data_dt") < end_exclusive.isoformat())
    )
    export_date = readable_date("file_export_dt")
    latest = (
        filter_by_keys(feed, in_range, "sale_rec_id")
        .groupBy("sale_rec_id")
        .agg(F.max(export_date).alias("latest_export"))
    )
    return skew_join(
        in_range,
        latest,
        "sale_rec_id",
        "semi",
        where=export_date.eqNullSafe(col("latest_export")),
    )


def restate_date_range(
    warehouse: Warehouse, fact: StoredTable, first: date, last: date
) -> StoredTable:
    """Overwrite the partitions from `first` through `last` in one commit, leaving all others untouched."""
    if last < first:
        raise ValueError(
            f"the range to restate ends ({last}) before it begins ({first})"
        )
    sales = filter_reportable_sales(
        get_corrected_rows(warehouse.source("sales_current"), first, last),
        warehouse.rules,
    )
    restated_ranges = {
        *map(tuple, fact.notes().get("restated", [])),
        (first.isoformat(), last.isoformat()),
    }
    with materialized(sales) as sales:
        call_legs = filter_by_keys(
            warehouse.source("calls_current"), sales, "connect_rec_id"
        )
        daily_sales = aggregate_daily_sales(warehouse, sales, call_legs)
        return fact.replace_partitions(
            daily_sales, date_range(first, last), restated=sorted(restated_ranges)
        )


def with_restated_flag(fact: StoredTable) -> DataFrame:
    """Return the fact table with a `restated` flag for days restated since the last full build."""
    is_restated = lit(False)
    for first, last in fact.notes().get("restated", []):
        is_restated |= col("data_dt").between(
            date.fromisoformat(first), date.fromisoformat(last)
        )
    return fact.read().withColumn("restated", is_restated)


def fact_sales_restatement(
    spark: SparkSession,
    source_dir: str,
    *,
    first: date = date(2025, 6, 1),
    last: date = date(2025, 6, 30),
    **options,
) -> DataFrame:
    """Restate a range of days in `fact_sales_daily` from each record's latest export, and return the table."""
    warehouse = Warehouse(spark, source_dir, **options)
    return with_restated_flag(
        restate_date_range(warehouse, get_or_build_sales_fact(warehouse), first, last)
    )
