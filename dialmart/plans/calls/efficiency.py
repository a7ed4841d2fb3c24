"""Call efficiency and sales conversion metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from dialmart.functions.dates import to_day, start_of_day, start_of_month
from dialmart.functions.measures import handle_seconds, ratio, sum_amount
from dialmart.functions.sales import is_agent_id, is_core, is_successful
from dialmart.operators.joins import flag_matches
from dialmart.plans.calls.routing import leg_sort_key
from dialmart.sources.warehouse import Warehouse


def fact_calls_efficiency(
    spark: SparkSession | None = None, source_dir: str | None = None, **options
) -> DataFrame:
    """Write call counts, successes, conversions and handle time per day, agent and queue.

    A transferred call counts for every agent and queue that it passed through.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    rules = warehouse.rules
    group_keys = ("data_dt", "agent_id", "queue")
    calls = (
        warehouse.source("calls_current")
        .filter(
            col("connect_rec_id").isNotNull()
            & (col("call_start") >= start_of_day(rules.fact_start))
        )
        .filter(is_agent_id("agent_id"))
        .distinct()
        .withColumn("data_dt", to_day("call_start"))
        .groupBy(*group_keys, "connect_rec_id")
        .agg(
            count("*").alias("legs"),
            bool_or(is_successful(rules)).alias("successful"),
            F.sum(handle_seconds()).alias("seconds"),
        )
    )
    fact = (
        flag_matches(calls, warehouse.source("sales_current"), "connect_rec_id", "sold")
        .groupBy(*group_keys)
        .agg(
            F.sum("legs").alias("legs"),
            count("*").alias("calls"),
            count_if("successful").alias("successful_calls"),
            count_if(col("successful") & col("sold")).alias("selling_calls"),
            F.sum("seconds").alias("handle_seconds"),
        )
        .withColumn("avg_handle_seconds", ratio("handle_seconds", "calls"))
        .withColumn("conversion_rate", ratio("selling_calls", "calls"))
    )
    return (
        warehouse.table("fact_calls_efficiency", partition_by="data_dt")
        .replace(fact)
        .read()
    )


def call_to_revenue_funnel(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Compute the funnel from calls through successes, sales and core sales to revenue, per month and entry queue."""
    warehouse = Warehouse(spark, source_dir, **options)
    calls = (
        warehouse.source("calls_current")
        .dropna(subset="connect_rec_id")
        .groupBy("connect_rec_id")
        .agg(
            F.min(leg_sort_key()).alias("entry"),
            bool_or(is_successful(warehouse.rules)).alias("successful"),
        )
        .filter(col("entry").isNotNull())
    )
    products = (
        warehouse.product_file()
        .groupBy("css_product_id")
        .agg(bool_or(is_core()).alias("core"), F.max("monthly_fee").alias("fee"))
    )
    sold_products = (
        warehouse.current_sales().select("connect_rec_id", "css_product_id").distinct()
    )
    sales = (
        sold_products.join(products, "css_product_id", "left")
        .groupBy("connect_rec_id")
        .agg(
            lit(True).alias("sold"),
            bool_or("core").alias("core"),
            F.sum("fee").alias("fees"),
        )
    )
    successful = col("successful")
    return (
        calls.join(sales, "connect_rec_id", "left")
        .groupBy(
            start_of_month("entry.call_start").alias("month"),
            col("entry.queue").alias("queue"),
        )
        .agg(
            count("*").alias("calls"),
            count_if(successful).alias("successful_calls"),
            count_if(successful & col("sold")).alias("selling_calls"),
            count_if(successful & col("core")).alias("core_calls"),
            sum_amount(when(successful, col("fees"))).alias("revenue"),
        )
        .withColumn("revenue_per_call", ratio("revenue", "calls"))
    )
