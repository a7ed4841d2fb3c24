"""Sales time series: weekly and daily reports, contract revenue schedules and order lead times."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from dialmart.functions.dates import (
    date_range,
    explode_days,
    month_index,
    start_of_month,
)
from dialmart.functions.measures import zero_if_null, ratio, sum_if, sum_amount
from dialmart.functions.parsing import readable_date
from dialmart.operators.joins import skew_join
from dialmart.operators.quantiles import with_cumulative_counts, percentile
from dialmart.plans.warehouse.activations import read_activations
from dialmart.plans.warehouse.dimensions import build_date_dimension
from dialmart.plans.warehouse.facts import get_or_build_sales_fact
from dialmart.sources.warehouse import Warehouse


def fact_weekly_dashboard(
    spark: SparkSession,
    source_dir: str,
    *,
    first: date = date(2025, 7, 1),
    last: date = date(2025, 9, 30),
    **options,
) -> DataFrame:
    """Aggregate the daily fact table from `first` through `last` by week, day type, portfolio and tenure."""
    warehouse = Warehouse(spark, source_dir, **options)
    calendar_keys = ("week_year_key", "day_type")
    date_dim = build_date_dimension(warehouse.spark, first, last).select(
        col("date").alias("data_dt"),
        *calendar_keys,
        count("*").over(Window.partitionBy(*calendar_keys)).alias("days"),
    )
    return (
        skew_join(
            get_or_build_sales_fact(warehouse).read(date_range(first, last)),
            date_dim,
            "data_dt",
            "inner",
        )
        .groupBy(*calendar_keys, "css_portfolio_id", "tenure_bucket")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (
                    "core_sales",
                    "non_core_sales",
                    "total_loads",
                    "core_orders",
                )
            ],
            count_distinct("orig_agent_id").alias("agents"),
            F.max("days").alias("calendar_days"),
        )
        .withColumn("loads_per_day", ratio("total_loads", "calendar_days"))
    )


def build_daily_product_counts(
    activations: DataFrame, first: date, last: date
) -> DataFrame:
    """Return a zero-filled daily `count` for each product with an activation in the date range."""
    counts = (
        activations.filter(col("data_dt").between(first, last))
        .groupBy("css_product_id", "data_dt")
        .count()
    )
    series = counts.groupBy("css_product_id").agg(
        collect_list(struct("data_dt", "count")).alias("days")
    )
    count_maps = series.select("css_product_id", map_from_entries("days").alias("days"))
    return count_maps.withColumn("data_dt", explode_days(lit(first), lit(last))).select(
        "css_product_id",
        "data_dt",
        zero_if_null(try_element_at("days", "data_dt")).alias("count"),
    )


def sales_trend_daily(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build a gap-filled daily series per product over the reporting period, with moving averages."""
    warehouse = Warehouse(spark, source_dir, **options)
    first = warehouse.rules.period_start
    last = warehouse.rules.period_end
    by_day = Window.partitionBy("css_product_id").orderBy("data_dt")
    day_number = datediff("data_dt", lit(first)) + 1
    return build_daily_product_counts(read_activations(warehouse), first, last).select(
        "css_product_id",
        "data_dt",
        col("count").alias("activations"),
        *[
            when(
                day_number >= n, avg("count").over(by_day.rowsBetween(1 - n, 0))
            ).alias(f"avg_{n}d")
            for n in (7, 28)
        ],
        F.sum("count")
        .over(by_day.partitionBy("css_product_id", start_of_month("data_dt")))
        .alias("month_to_date"),
        lag("count", 7).over(by_day).alias("week_ago"),
    )


def contract_revenue_schedule(
    spark: SparkSession,
    source_dir: str,
    *,
    horizon: date = date(2031, 12, 31),
    **options,
) -> DataFrame:
    """Project each sale's monthly fee over its term to show committed revenue and expiries up to `horizon`.

    Sales are pre-aggregated into cohorts by start month and term, so only the cohort rows are exploded.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    cohorts = (
        read_activations(warehouse)
        .filter(col("monthly_fee").isNotNull() & (col("term_months") >= 1))
        .groupBy(col("month").alias("sold"), "prod_lob", "term_months")
        .agg(count("*").alias("count"), F.sum("monthly_fee").alias("fees"))
    )
    min_age = greatest(
        month_index(lit(warehouse.rules.period_start)) - month_index("sold"), lit(0)
    )
    max_age = least(
        month_index(lit(horizon)) - month_index("sold"), col("term_months") - 1
    )
    is_expiring = col("age") == col("term_months") - 1
    return (
        cohorts.filter(min_age <= max_age)
        .withColumn("age", explode(sequence(min_age, max_age)))
        .groupBy(add_months("sold", "age").alias("month"), "prod_lob")
        .agg(
            F.sum("count").alias("contracts"),
            sum_amount("fees").alias("revenue"),
            sum_if(col("age") == 0, "count").alias("starting"),
            sum_if(is_expiring, "count").alias("ending"),
            sum_amount(when(is_expiring, col("fees"))).alias("ending_revenue"),
        )
    )


def order_due_lead_time(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report the lead time in days from sale to due date, by month, portfolio and who chose the due date."""
    group_keys = ("month", "css_portfolio_id", "due_date_driven_by")
    lead_days = col("lead")
    lead_time_counts = (
        Warehouse(spark, source_dir, **options)
        .current_sales()
        .withColumns(
            {
                "month": start_of_month("data_dt"),
                "lead": datediff(readable_date("due_date"), "data_dt"),
            }
        )
        .select(*group_keys, "sale_rec_id", "data_dt", "lead")
        .distinct()
        .groupBy(*group_keys, "lead")
        .agg(count(lead_days).alias("count"), count_if(lead_days >= 0).alias("ahead"))
        .filter(col("count") > 0)
    )
    return (
        with_cumulative_counts(lead_time_counts, group_keys, "lead", col("ahead"))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("lines"),
            sum_if(lead_days < 0, "count").alias("backdated"),
            ratio(F.sum(lead_days * col("ahead")), F.sum("ahead")).alias("mean_days"),
            percentile("lead", 50).alias("median_days"),
            percentile("lead", 90).alias("p90_days"),
            F.max(when(lead_days >= 0, lead_days)).alias("max_days"),
        )
    )
