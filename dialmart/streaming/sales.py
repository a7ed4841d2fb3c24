"""Streaming jobs over exported sale records: the daily sales fact and sale-to-call matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from dialmart.functions.dates import to_day, explode_hours, floor_timestamp
from dialmart.functions.parsing import readable_timestamp
from dialmart.functions.sales import is_successful
from dialmart.operators.joins import skew_join
from dialmart.plans.warehouse.facts import (
    FACT_GRAIN,
    build_batch_fact_items,
    count_items,
    merge_items,
    filter_reportable_sales,
)
from dialmart.streaming.runner import LiveWarehouse

MAX_CALL_TO_SALE_DELAY = timedelta(hours=2)


def stream_fact_sales_daily(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Maintain the daily sales fact table, with exact distinct counts, from a stream of sale records."""
    warehouse = LiveWarehouse(spark, source_dir, **options)
    table_name = "live_fact_sales_daily"
    return warehouse.maintain(
        table_name,
        filter_reportable_sales(warehouse.stream("sales_current"), warehouse.rules),
        extract=lambda sales: build_batch_fact_items(warehouse, sales, table_name),
        summarise=lambda items: count_items(merge_items(items, FACT_GRAIN), FACT_GRAIN),
        groups=[column for column in FACT_GRAIN if column != "data_dt"],
    )


def match_sales_to_calls(evidence: DataFrame) -> DataFrame:
    """Left join distinct sales to their successful call legs that started up to `MAX_CALL_TO_SALE_DELAY` earlier."""
    join_keys = ["data_dt", "hour", "connect_rec_id"]
    sales = (
        evidence.filter(col("sold_at").isNotNull())
        .select(*join_keys, "sale_rec_id", "sold_at")
        .distinct()
    )
    legs = (
        evidence.filter(col("call_start").isNotNull())
        .select(*join_keys, "call_start", "queue")
        .distinct()
    )
    within_max_delay = col("sold_at").between(
        col("call_start"), col("call_start") + MAX_CALL_TO_SALE_DELAY
    )
    seconds_to_sale = (
        (col("sold_at") - col("call_start")).cast("bigint").alias("seconds_to_sale")
    )
    return skew_join(sales, legs, join_keys, where=within_max_delay).select(
        "sale_rec_id",
        "connect_rec_id",
        "sold_at",
        "call_start",
        "queue",
        seconds_to_sale,
        "data_dt",
        "hour",
    )


def stream_sale_call_match(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Match streaming sales to streaming calls, regardless of arrival order.

    A stream-stream outer join would need a watermark, which drops late rows, and could never
    retract an unmatched result. Here an unmatched sale is updated once its call arrives.
    """
    warehouse = LiveWarehouse(spark, source_dir, **options)
    sales = (
        warehouse.stream("sales_current")
        .select(
            "sale_rec_id",
            "connect_rec_id",
            readable_timestamp("data_dt").alias("sold_at"),
        )
        .dropna(subset="sold_at")
        .withColumn("hour", floor_timestamp("sold_at", 60))
    )
    # Replicate each leg to every hour bucket in which it could lead to a sale, so the hour can be a join key.
    legs = (
        warehouse.stream("calls_current")
        .filter(is_successful(warehouse.rules))
        .select("connect_rec_id", "call_start", "queue")
        .dropna(subset=["connect_rec_id", "call_start"])
        .withColumn(
            "hour",
            explode_hours(
                col("call_start"), col("call_start") + MAX_CALL_TO_SALE_DELAY
            ),
        )
    )
    matches = warehouse.maintain(
        "live_sale_calls",
        sales.unionByName(legs, allowMissingColumns=True).withColumn(
            "data_dt", to_day("hour")
        ),
        summarise=match_sales_to_calls,
        groups=["hour", "connect_rec_id"],
        slice_of_day=hour("hour"),
    )
    return matches.drop("data_dt", "hour")
