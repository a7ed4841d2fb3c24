"""Feed audits: column profiling, export latency and cross-feed reconciliation."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    length,
    lit,
    posexplode,
    trim,
    when,
)

from dialmart.functions.dates import to_day, start_of_month
from dialmart.functions.measures import sum_if
from dialmart.functions.parsing import is_integer, readable_date
from dialmart.operators.quantiles import with_cumulative_counts, percentile
from dialmart.plans.intake.forms import accepted_lines, parse_forms
from dialmart.session import materialize
from dialmart.sources.feeds import CURRENT, FEEDS, LEGACY, sold_between
from dialmart.sources.warehouse import Warehouse

RECORD_STATUSES = ("legacy_only", "current_only", "matching", "differing")
EXPECTED_EXPORT_DAYS = 1


def compare_records(sales: DataFrame) -> DataFrame:
    """Return a `status` per record and day: present in only one feed, or in both with matching or differing values."""
    record_keys = ("data_dt", "sale_rec_id")
    variants = sales.groupBy(
        *record_keys, "css_product_id", "sold_ban", "orig_agent_id", "order_id"
    ).agg(
        bool_or(col("feed") == LEGACY.name).alias("in_legacy"),
        bool_or(col("feed") == CURRENT.name).alias("in_current"),
    )
    status = (
        when(~bool_or("in_current"), "legacy_only")
        .when(~bool_or("in_legacy"), "current_only")
        .when(bool_and(col("in_legacy") & col("in_current")), "matching")
        .otherwise("differing")
    )
    return variants.groupBy(*record_keys).agg(status.alias("status"))


def feed_cutover_reconciliation(
    spark: SparkSession, source_dir: str, *, first: date = date(2025, 1, 1), **options
) -> DataFrame:
    """Count matching and mismatched records between the two feeds for each day from `first` to the cutover.

    Mismatched records are written to `cutover_exceptions`.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    records = materialize(
        compare_records(
            warehouse.all_sales().filter(sold_between(first, warehouse.rules.cutover))
        )
    )
    warehouse.table("cutover_exceptions").replace(
        records.filter(col("status") != "matching")
    )
    status_counts = [
        count_if(col("status") == status).alias(status) for status in RECORD_STATUSES
    ]
    return records.groupBy("data_dt").agg(*status_counts)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column of the given tables, scanning each table once.

    Values are pre-aggregated before the shuffle and keyed by column index rather than name. String
    checks run once per distinct value.
    """
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        unpivoted_dfs.append(_unpivot_cells(df, first_number=len(column_metadata)))
        column_metadata += [
            (table, name, dtype == "string") for name, dtype in df.dtypes
        ]
    table_name, column_name, is_string = (
        lit(list(field))[col("number")] for field in zip(*column_metadata, strict=True)
    )
    value_counts = (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("number", "value")
        .agg(F.sum("weight").alias("rows"))
    )
    value = col("value")
    profile = value_counts.groupBy("number").agg(
        table_name.alias("table_name"),
        column_name.alias("column_name"),
        F.sum("rows").alias("row_count"),
        sum_if(value.isNull(), "rows").alias("null_count"),
        count(value).alias("distinct_count"),
        when(is_string, sum_if(is_string & (trim(value) == ""), "rows")).alias(
            "blank_count"
        ),
        when(is_string, sum_if(is_string & is_integer(value), "rows")).alias(
            "integer_count"
        ),
        when(is_string, F.max(length(value))).cast("bigint").alias("max_length"),
    )
    return profile.drop("number")


def _unpivot_cells(df: DataFrame, first_number: int) -> DataFrame:
    """Unpivot to one row per cell, cast to string. A zero-weight null row ensures empty tables are still profiled."""
    sentinel_row = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("weight")
    )
    padded = df.withColumn("weight", lit(1)).unionByName(
        sentinel_row, allowMissingColumns=True
    )
    # Adding zero normalises -0.0 to 0.0; they are equal but would cast to different strings.
    string_cols = [
        (col(name) + 0 if dtype == "double" else col(name)).cast("string")
        for name, dtype in df.dtypes
    ]
    unpivoted = padded.select(
        "weight", posexplode(array(*string_cols)).alias("number", "value")
    )
    return unpivoted.withColumn("number", col("number") + first_number)


def feed_column_profile(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Profile every column of the four raw feeds: nulls, distinct values, blanks, integers and maximum length."""
    warehouse = Warehouse(spark, source_dir, **options)
    return profile_columns(
        {
            name: warehouse.source(name)
            for feed in FEEDS
            for name in (feed.sales, feed.calls)
        }
    )


def export_lateness(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Measure export lag in days per feed and month, to determine when a day's data is complete."""
    sales = (
        Warehouse(spark, source_dir, **options)
        .all_sales()
        .withColumn("exported", readable_date("file_export_dt"))
    )
    records = (
        sales.dropna(subset=["data_dt", "exported"])
        .groupBy("feed", "sale_rec_id")
        .agg(
            start_of_month(F.min("data_dt")).alias("month"),
            datediff(F.min("exported"), F.min("data_dt")).alias("lag"),
            (F.min("exported") < F.max("exported")).alias("again"),
        )
    )
    group_keys = ("feed", "month")
    lag_counts = records.groupBy(*group_keys, "lag").agg(
        count("*").alias("count"), count_if("again").alias("again")
    )
    return (
        with_cumulative_counts(lag_counts, group_keys, "lag", col("count"))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("records"),
            sum_if(col("lag") > EXPECTED_EXPORT_DAYS, "count").alias("late_records"),
            F.sum("again").alias("re_exported"),
            percentile("lag", 95).alias("p95_lag"),
            percentile("lag", 99).alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def intake_feed_reconciliation(
    spark: SparkSession, source_dir: str, *, first: date = date(2025, 8, 1), **options
) -> DataFrame:
    """List the orders since `first` that differ between the real-time intake forms and the exported feed."""
    warehouse = Warehouse(spark, source_dir, **options)
    reported = accepted_lines(parse_forms(warehouse.source("intake_messages"))).select(
        "order_id", "product_id", to_day("sold_at").alias("reported_day")
    )
    booked = (
        warehouse.current_sales()
        .filter(sold_between() & (col("order_id") != ""))
        .select(
            "order_id",
            col("css_product_id").alias("product_id"),
            col("data_dt").alias("booked_day"),
        )
    )
    min_dates = [F.min(name).alias(name) for name in ("reported_day", "booked_day")]
    order_lines = (
        reported.unionByName(booked, allowMissingColumns=True)
        .groupBy("order_id", "product_id")
        .agg(*min_dates)
    )

    is_reported = col("reported_day").isNotNull()
    is_booked = col("booked_day").isNotNull()
    status = (
        when(~bool_or(is_booked), "not_booked")
        .when(~bool_or(is_reported), "not_reported")
        .when(bool_or(~is_booked), "products_differ")
    )
    has_product_id = col("product_id").isNotNull().cast("int")
    orders = order_lines.groupBy("order_id").agg(
        status.alias("status"),
        *min_dates,
        F.sum(when(is_reported, has_product_id)).alias("reported_products"),
        F.sum(when(is_booked, has_product_id)).alias("booked_products"),
    )
    return orders.filter(
        col("status").isNotNull() & (coalesce("reported_day", "booked_day") >= first)
    )
