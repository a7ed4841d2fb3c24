"""Attribute sales to the handling agent's supervisor and manager as of the sale date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    grouping,
    least,
    lit,
    lower,
    when,
)

from dialmart.functions.measures import zero_if_null, ratio
from dialmart.functions.sales import is_add_on, is_core, tenure_bucket
from dialmart.operators.versions import join_version_as_of
from dialmart.plans.warehouse.activations import read_activations
from dialmart.plans.warehouse.dimensions import leadership_columns
from dialmart.sources.feeds import sold_between
from dialmart.sources.warehouse import Warehouse

LAST_RAMP_WEEK = 26


def sale_leadership_attribution(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Enrich each dated sale in the current feed with supervisor, manager and tenure, without join fan-out."""
    warehouse = Warehouse(spark, source_dir, **options)
    sales = warehouse.current_sales().filter(sold_between())
    sales = sales.select(
        "sale_rec_id", "data_dt", "agent_id", lower("agent_id").alias("person")
    )
    roster = warehouse.source("agent_roster_scd")
    return (
        join_version_as_of(
            sales, roster, "agent_roster_key", *leadership_columns(), "lob_start_dt"
        )
        .withColumns(
            {
                "versions": zero_if_null("versions"),
                "tenure_bucket": tenure_bucket("data_dt"),
            }
        )
        .drop("person", "lob_start_dt")
    )


def leadership_rollup_monthly(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Roll up monthly activations from agent to supervisor, manager and company level."""
    warehouse = Warehouse(spark, source_dir, **options)
    attributed = join_version_as_of(
        read_activations(warehouse).withColumn("person", col("handler")),
        warehouse.source("agent_roster_scd"),
        lower("mgr_id").alias("manager"),
        lower("sup_id").alias("supervisor"),
    )
    hierarchy = ("month", "manager", "supervisor", "handler")
    level = (
        when(grouping("manager") == 1, "all")
        .when(grouping("supervisor") == 1, "manager")
        .when(grouping("handler") == 1, "supervisor")
        .otherwise("agent")
    )
    totals = attributed.groupingSets(
        [hierarchy[: depth + 1] for depth in range(len(hierarchy))], *hierarchy
    ).agg(
        level.alias("level"),
        count_if(is_core()).alias("core_sales"),
        count_if(is_add_on()).alias("non_core_sales"),
        count_distinct("sold_ban").alias("accounts"),
    )
    return totals.select(
        "month", "level", *hierarchy[1:], "core_sales", "non_core_sales", "accounts"
    )


def tenure_ramp_curve(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute core sales per selling day by program and tenure week; week 26 includes all later weeks."""
    warehouse = Warehouse(spark, source_dir, **options)
    selling_days = (
        read_activations(warehouse)
        .groupBy(col("handler").alias("person"), "data_dt")
        .agg(count_if(is_core()).alias("core"))
    )
    tenure_days = datediff("data_dt", "lob_start_dt")
    return (
        join_version_as_of(
            selling_days,
            warehouse.source("agent_roster_scd"),
            "program",
            "lob_start_dt",
        )
        .filter(tenure_days >= 0)
        .groupBy(
            "program",
            least(floor(tenure_days / 7), lit(LAST_RAMP_WEEK))
            .cast("int")
            .alias("tenure_week"),
        )
        .agg(
            count_distinct("person").alias("agents"),
            count("*").alias("selling_days"),
            F.sum("core").alias("core_sales"),
        )
        .withColumn("core_per_day", ratio("core_sales", "selling_days"))
    )
