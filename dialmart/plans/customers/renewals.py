"""Contracts that are due for renewal."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, lit, when

from dialmart.functions.dates import month_index
from dialmart.functions.measures import sum_amount
from dialmart.plans.warehouse.activations import read_core_sales
from dialmart.sources.warehouse import Warehouse


def renewal_call_list(
    spark: SparkSession, source_dir: str, *, within_days: int = 90, **options
) -> DataFrame:
    """List core contracts expiring in the `within_days` days after the reporting period, per account and vertical.

    An account is excluded as recently served if it bought a core product in the same vertical in
    the `within_days` days up to the period end.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    period_end = warehouse.rules.period_end
    horizon = timedelta(days=within_days)
    max_term_months = month_index(lit(period_end + horizon)) - month_index("data_dt")
    expiry = when(
        col("term_months").between(1, max_term_months),
        add_months("data_dt", "term_months"),
    )
    is_due = (col("expiry") > period_end) & (col("expiry") <= period_end + horizon)
    return (
        read_core_sales(warehouse)
        .filter(col("data_dt") <= period_end)
        .withColumn("expiry", expiry)
        .groupBy("sold_ban", "prod_lob")
        .agg(
            count_if(is_due).alias("contracts"),
            sum_amount(when(is_due, col("monthly_fee"))).alias("monthly_fees"),
            F.min(when(is_due, col("expiry"))).alias("first_expiry"),
            F.max("data_dt").alias("last_bought"),
        )
        .filter((col("contracts") > 0) & (col("last_bought") <= period_end - horizon))
    )
