"""Audits that explain and reconcile the totals in the daily fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    when,
)

from dialmart.functions.dates import start_of_month
from dialmart.functions.parsing import leading_day
from dialmart.functions.sales import BUSINESS_KEY_COLUMNS, is_agent_id, is_successful
from dialmart.operators.joins import flag_matches, skew_join
from dialmart.plans.warehouse.facts import derive_breakdown, derive_sales_fact
from dialmart.rules import SYSTEM_AGENT
from dialmart.sources.warehouse import Warehouse


def fact_filter_funnel(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count all current feed rows by month and by the first filter, if any, that excludes them from the daily fact."""
    warehouse = Warehouse(spark, source_dir, **options)
    rules = warehouse.rules
    calls = warehouse.source("calls_current").groupBy("connect_rec_id")
    named_products = warehouse.product_map().dropna(subset="prod_name_fr")
    sales = flag_matches(
        warehouse.current_sales(), named_products, "css_product_id", "is_mapped"
    )

    sale_date = leading_day("sale_time")
    pre_call_reason = (
        when(sale_date.isNull(), "bad_day")
        .when(sale_date < rules.fact_start, "too_early")
        .when(~col("vendor_id").eqNullSafe(rules.vendor_id), "other_vendor")
        .when(col("agent_id") == SYSTEM_AGENT, "system_agent")
        .when(col("agent_id").isNull() | ~is_agent_id("agent_id"), "invalid_agent")
    )
    post_call_reason = (
        when(~col("is_mapped"), "unmapped_product")
        .when(
            greatest(*[col(name).isNull() for name in BUSINESS_KEY_COLUMNS]),
            "incomplete_key",
        )
        .otherwise("counted")
    )
    classified = sales.select(
        "sale_rec_id",
        "connect_rec_id",
        start_of_month(sale_date).alias("month"),
        pre_call_reason.alias("before_call"),
        post_call_reason.alias("after_call"),
    )
    call_reason = when(col("successes").isNull(), "no_call").when(
        col("successes") == 0, "unsuccessful_call"
    )
    return (
        skew_join(
            classified,
            calls.agg(count_if(is_successful(rules)).alias("successes")),
            "connect_rec_id",
        )
        .groupBy(
            "month", coalesce("before_call", call_reason, "after_call").alias("outcome")
        )
        .agg(
            count("*").alias("sale_rows"),
            count_distinct("sale_rec_id").alias("records"),
        )
    )


def load_totals_reconciliation(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """List the agent-days where total loads differ between the sales and breakdown fact tables.

    The output includes diagnostics for the common causes: `flag_gap` indicates loads flagged as both
    core and add-on or as neither, and `tenure_buckets` above 1 indicates overlapping roster versions.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    group_keys = ["orig_agent_id", "data_dt"]
    fact = derive_sales_fact(warehouse).select(
        *group_keys,
        "tenure_bucket",
        col("total_loads").alias("in_fact"),
        (col("total_loads") - col("core_sales") - col("non_core_sales")).alias("gap"),
    )
    breakdown = derive_breakdown(warehouse).select(
        *group_keys, col("total_loads").alias("in_breakdown")
    )
    return (
        fact.unionByName(breakdown, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("in_fact").alias("fact_loads"),
            F.sum("in_breakdown").alias("breakdown_loads"),
            (F.sum("in_fact") - F.sum("in_breakdown")).alias("difference"),
            F.sum("gap").alias("flag_gap"),
            count_distinct("tenure_bucket").alias("tenure_buckets"),
        )
        .filter(col("difference") != 0)
    )
