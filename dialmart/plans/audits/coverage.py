"""Feed completeness checks against the date dimension, to find days with missing exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, desc, when

from dialmart.functions.dates import to_day
from dialmart.plans.warehouse.dimensions import build_date_dimension
from dialmart.sources.warehouse import Warehouse


def calendar_feed_coverage(
    spark: SparkSession, source_dir: str, *, weeks: int = 4, **options
) -> DataFrame:
    """List every day of the reporting period, newest first, with its calendar attributes and exported row counts.

    A day's `status` is `no_sales` or `no_calls` if that export is missing, and `thin` if its sales
    row count is below half of `usual_sale_rows`, the mean for that weekday over the preceding `weeks`.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    sales = (
        warehouse.booked_sales()
        .groupBy(col("data_dt").alias("date"))
        .agg(count("*").alias("sale_rows"))
    )
    legs = (
        warehouse.booked_calls()
        .groupBy(to_day("call_start").alias("date"))
        .agg(count("*").alias("call_legs"))
    )
    trailing_window = (
        Window.partitionBy("day_of_week_number").orderBy("date").rowsBetween(-weeks, -1)
    )
    status = (
        when(col("sale_rows") == 0, "no_sales")
        .when(col("call_legs") == 0, "no_calls")
        .when(2 * col("sale_rows") < col("usual_sale_rows"), "thin")
        .otherwise("ok")
    )
    return (
        build_date_dimension(
            warehouse.spark, warehouse.rules.period_start, warehouse.rules.period_end
        )
        .join(sales, "date", "left")
        .join(legs, "date", "left")
        .fillna(0, ["sale_rows", "call_legs"])
        .withColumn("usual_sale_rows", avg("sale_rows").over(trailing_window))
        .withColumn("status", status)
        .orderBy(desc("date"))
    )
