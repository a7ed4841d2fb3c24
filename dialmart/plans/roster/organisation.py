"""Reporting hierarchy traversal, supporting arbitrary depth and cycles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, lower

from dialmart.functions.dates import month_ends, start_of_month
from dialmart.functions.measures import zero_if_null
from dialmart.operators.graphs import transitive_closure, aggregate_descendants
from dialmart.operators.joins import flag_matches, skew_join
from dialmart.operators.versions import (
    latest_version_value,
    filter_valid_versions,
    is_valid_on,
)
from dialmart.plans.warehouse.activations import read_core_sales
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse


def get_direct_superiors(roster: DataFrame, as_of_dates: list[date]) -> DataFrame:
    """Return the direct `superior` of each `person` on each `day`, excluding people without one."""
    valid_dates = F.filter(
        lit(as_of_dates).cast("array<date>"), lambda day: is_valid_on(day)
    )
    return (
        filter_valid_versions(roster)
        .withColumn("day", explode(valid_dates))
        .groupBy("day", "person")
        .agg(latest_version_value(lower("sup_id")).alias("superior"))
        .dropna()
    )


def roster_reporting_chain(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return each person's direct and indirect superiors as of the last day of the reporting period."""
    warehouse = Warehouse(spark, source_dir, **options)
    edges = get_direct_superiors(
        warehouse.source("agent_roster_scd"), [warehouse.rules.period_end]
    )
    chains = flag_matches(
        transitive_closure(edges),
        edges.select(col("person").alias("superior")),
        "superior",
        "has_boss",
    )
    return chains.select(
        "person", "superior", "depth", (~col("has_boss")).alias("is_top")
    )


def org_sales_rollup(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Roll up monthly core sales to each leader, including their own, using the month-end hierarchy."""
    warehouse = Warehouse(spark, source_dir, **options)
    as_of_dates = month_ends(warehouse.rules.period_start, warehouse.rules.period_end)
    edges = get_direct_superiors(
        warehouse.source("agent_roster_scd"), as_of_dates
    ).withColumn("month", start_of_month("day"))
    monthly_sales = read_core_sales(warehouse).groupBy(
        "month", col("handler").alias("person")
    )
    monthly_sales = materialize(monthly_sales.agg(count("*").alias("value")))
    rollup = aggregate_descendants(
        skew_join(edges, monthly_sales, ["month", "person"]), scope=["month"]
    )
    team_sizes = (
        edges.filter(col("person") != col("superior"))
        .groupBy("month", "superior")
        .count()
    )
    keys = ["month", "superior"]
    return skew_join(
        skew_join(rollup, team_sizes, keys),
        monthly_sales.withColumnRenamed("person", "superior"),
        keys,
    ).select(
        "month",
        col("superior").alias("leader"),
        "people",
        col("count").alias("direct_reports"),
        "levels",
        (col("total") + zero_if_null("value")).alias("core_sales"),
    )
