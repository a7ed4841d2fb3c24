"""Account summaries, cross-sell cohorts and household grouping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from dialmart.functions.dates import month_index, start_of_month
from dialmart.functions.measures import ratio, sum_if, sum_amount
from dialmart.functions.sales import is_core
from dialmart.operators.graphs import connected_components
from dialmart.operators.joins import skew_join
from dialmart.plans.warehouse.activations import read_activations, read_core_sales
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse


def account_overview(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Summarize each account's activations, verticals and fees, with its first and last purchase date and agent."""
    verticals = sort_array(collect_set(when(is_core(), col("prod_lob"))))
    return (
        read_activations(Warehouse(spark, source_dir, **options))
        .groupBy("sold_ban")
        .agg(
            F.min("data_dt").alias("first_day"),
            F.max("data_dt").alias("last_day"),
            count("*").alias("activations"),
            count_if(is_core()).alias("core_sales"),
            array_join(verticals, "+").alias("verticals"),
            size(verticals).alias("vertical_count"),
            sum_amount("monthly_fee").alias("monthly_fees"),
            F.min(struct("data_dt", "agent")).agent.alias("first_agent"),
            F.min(struct(-unix_date("data_dt"), "agent")).agent.alias("last_agent"),
        )
    )


def cross_sell_cohorts(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute the cumulative share of accounts that buy in a second vertical, by cohort month and entry vertical."""
    warehouse = Warehouse(spark, source_dir, **options)
    accounts = (
        read_core_sales(warehouse)
        .dropna(subset="prod_lob")
        .groupBy("sold_ban", "prod_lob")
        .agg(F.min("data_dt").alias("day"))
        .groupBy("sold_ban")
        .agg(sort_array(collect_list(struct("day", "prod_lob"))).alias("verticals"))
    )
    first_vertical = get("verticals", 0)
    second_vertical = get("verticals", 1)
    cohorts = accounts.groupBy(
        start_of_month(first_vertical.day).alias("cohort_month"),
        first_vertical.prod_lob.alias("entry_lob"),
        (month_index(second_vertical.day) - month_index(first_vertical.day)).alias(
            "months_to_cross"
        ),
    ).count()
    cohort_age = month_index(lit(warehouse.rules.period_end)) - month_index(
        "cohort_month"
    )
    return (
        cohorts.filter(cohort_age >= 0)
        .withColumn("months_since", explode(sequence(lit(0), cohort_age)))
        .groupBy("cohort_month", "entry_lob", "months_since")
        .agg(
            F.sum("count").alias("accounts"),
            sum_if(col("months_to_cross") <= col("months_since"), "count").alias(
                "crossed"
            ),
        )
        .withColumn("cross_rate", ratio("crossed", "accounts"))
    )


def account_households(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Group accounts that buy for each other into connected components, keyed by the lowest account number."""
    edges = (
        Warehouse(spark, source_dir, **options)
        .all_sales()
        .select("ban", "sold_ban")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "account")
    # Materialize for accurate size statistics, so the join avoids shuffling a very large household into one partition.
    households = materialize(
        components.groupBy("root").agg(
            F.min("account").alias("household"), count("*").alias("household_size")
        )
    )
    accounts = (
        edges.select(explode(array("ban", "sold_ban")).alias("account"))
        .dropna()
        .distinct()
    )
    return accounts.join(
        skew_join(components, households, "root"), "account", "left"
    ).select(
        "account",
        coalesce("household", "account").alias("household"),
        coalesce("household_size", lit(1)).alias("household_size"),
    )
