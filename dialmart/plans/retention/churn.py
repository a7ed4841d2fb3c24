"""Monthly churn in the active base and survival analysis of sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    least,
    lit,
    product,
)

from dialmart.functions.dates import date_range, start_of_month, shift_month
from dialmart.functions.measures import to_amount, ratio, sum_if
from dialmart.functions.sales import is_core
from dialmart.plans.retention.lifecycle import read_lifecycle
from dialmart.sources.warehouse import Warehouse


def net_sales_bridge(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build a monthly opening-to-closing bridge of each vertical's active base and its monthly fees.

    Activations are pre-aggregated by sale month and cancellation month, so only a few cohort
    rows are exploded across months. Churn is the share of the opening base that is cancelled.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    days = date_range(
        shift_month(warehouse.rules.period_start, 0), warehouse.rules.observed_through
    )
    cohorts = (
        read_lifecycle(warehouse)
        .groupBy(
            "prod_lob",
            start_of_month("data_dt").alias("sold"),
            start_of_month("cancelled_on").alias("ended"),
        )
        .agg(count("*").alias("activations"), F.sum("monthly_fee").alias("fees"))
    )
    month = col("month")
    sale_month = col("sold")
    cancel_month = col("ended")
    filters = {
        "opening": (sale_month < month)
        & (cancel_month.isNull() | (cancel_month >= month)),
        "added": sale_month == month,
        "cancelled": cancel_month == month,
        "closing": (sale_month <= month)
        & (cancel_month.isNull() | (cancel_month > month)),
    }
    counts = {
        name: sum_if(condition, "activations") for name, condition in filters.items()
    }
    return (
        cohorts.withColumn("month", explode(lit([day for day in days if day.day == 1])))
        .groupBy("month", "prod_lob")
        .agg(
            *[counts[name].alias(name) for name in ("opening", "added", "cancelled")],
            (counts["added"] - counts["cancelled"]).alias("net_sales"),
            counts["closing"].alias("closing"),
            ratio(
                sum_if(filters["opening"] & filters["cancelled"], "activations"),
                counts["opening"],
            ).alias("churn_rate"),
            *[
                to_amount(sum_if(condition, "fees")).alias(f"{name}_fees")
                for name, condition in filters.items()
            ],
        )
    )


def activation_survival(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Estimate, per vertical and contract term, the share of core sales that are still active at each age.

    Uses the Kaplan-Meier estimator: a sale that has not been cancelled is right-censored at
    its age on the last observed day.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    censor_date = lit(warehouse.rules.observed_through)
    group_keys = ("prod_lob", "term_months")
    age_counts = (
        read_lifecycle(warehouse)
        .filter(is_core() & (col("data_dt") <= censor_date))
        .groupBy(
            *group_keys,
            datediff(least("cancelled_on", censor_date), "data_dt").alias("age_days"),
        )
        .agg(
            count("*").alias("of_age"),
            count_if(col("cancelled_on") <= censor_date).alias("cancelled"),
        )
    )
    risk_table = age_counts.withColumn(
        "at_risk",
        F.sum("of_age").over(Window.partitionBy(*group_keys).orderBy(desc("age_days"))),
    )
    survival = product(1 - ratio("cancelled", "at_risk")).over(
        Window.partitionBy(*group_keys).orderBy("age_days")
    )
    events = risk_table.filter(col("cancelled") > 0)
    return events.select(
        *group_keys, "age_days", "at_risk", "cancelled", survival.alias("survival")
    )
