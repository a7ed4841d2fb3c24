"""Tiered commission: monthly statements per agent and commission cost per team."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_if,
    last_day,
    lower,
    struct,
)

from dialmart.functions.dates import start_of_month
from dialmart.functions.measures import to_amount, zero_if_null, ratio, sum_amount
from dialmart.functions.sales import is_core
from dialmart.operators.joins import skew_join
from dialmart.operators.versions import (
    END,
    START,
    latest_version_value,
    filter_valid_versions,
)
from dialmart.plans.incentives.targets import get_payable_targets
from dialmart.plans.warehouse.activations import read_activations
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse

AGENT_MONTH = ["agent", "month"]


def count_monthly_core_sales(activations: DataFrame) -> DataFrame:
    """Count the `core_sales` credited to each agent per month."""
    monthly_groups = activations.filter(is_core()).groupBy(
        "agent", start_of_month("data_dt").alias("month")
    )
    return monthly_groups.agg(count("*").alias("core_sales"))


def build_commission_statements(
    monthly_sales: DataFrame, targets: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Build one statement per payable target, applying the matching tier's rate to all of the month's core sales.

    Tier bounds are compared using integer arithmetic, so rounding cannot change the tier. If
    tiers overlap, the most recently added one (highest `tier_id`) is used.
    """
    sales = col("core_sales")
    target = col("core_target").cast("bigint")

    def matches_tier(tier: Column) -> Column:
        return (tier.lo_pct * target <= 100 * sales) & (
            tier.hi_pct.isNull() | (100 * sales < tier.hi_pct * target)
        )

    tier_struct = struct("tier_id", "lo_pct", "hi_pct", "rate")
    plan_tiers = tiers.groupBy("pay_plan").agg(collect_list(tier_struct).alias("tiers"))
    with_sales = targets.join(monthly_sales, AGENT_MONTH, "left").withColumn(
        "core_sales", zero_if_null("core_sales")
    )
    with_tier = skew_join(with_sales, plan_tiers, "pay_plan").withColumn(
        "tier", array_max(F.filter("tiers", matches_tier))
    )
    return with_tier.select(
        *AGENT_MONTH,
        "pay_plan",
        "core_target",
        "core_sales",
        ratio(sales, target).alias("attainment"),
        "tier.tier_id",
        to_amount(sales * col("tier.rate")).alias("commission"),
    )


def derive_statements(warehouse: Warehouse) -> DataFrame:
    """Build commission statements from the current activations, targets and tiers."""
    targets = get_payable_targets(warehouse.source("agent_targets"))
    return build_commission_statements(
        count_monthly_core_sales(read_activations(warehouse)),
        targets,
        warehouse.source("commission_tiers"),
    )


def commission_monthly(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write each agent's monthly commission to `commission_statements`.

    The table is fully overwritten, so reruns are idempotent. Agents with sales but no payable
    target are written to `commission_without_target`.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    monthly_sales = materialize(count_monthly_core_sales(read_activations(warehouse)))
    targets = get_payable_targets(warehouse.source("agent_targets"))
    warehouse.table("commission_without_target").replace(
        monthly_sales.join(targets, AGENT_MONTH, "anti")
    )
    statements = build_commission_statements(
        monthly_sales, targets, warehouse.source("commission_tiers")
    )
    return warehouse.table("commission_statements").replace(statements).read()


def team_target_attainment(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report monthly target, sales and commission cost per team, using each agent's latest supervisor that month."""
    warehouse = Warehouse(spark, source_dir, **options)
    agent_months = get_payable_targets(warehouse.source("agent_targets")).select(
        col("agent").alias("person"), "month"
    )
    overlaps_month = (col(START) <= last_day("month")) & (col(END) > col("month"))
    teams = (
        skew_join(
            agent_months,
            filter_valid_versions(warehouse.source("agent_roster_scd")),
            "person",
            "inner",
            where=overlaps_month,
        )
        .groupBy(col("person").alias("agent"), "month")
        .agg(latest_version_value(lower("sup_id")).alias("supervisor"))
    )
    return (
        derive_statements(warehouse)
        .join(teams, AGENT_MONTH, "left")
        .groupBy("month", "supervisor")
        .agg(
            count("*").alias("agents"),
            count_if(col("core_sales") >= col("core_target")).alias("agents_on_target"),
            F.sum("core_target").alias("team_target"),
            F.sum("core_sales").alias("team_sales"),
            ratio(F.sum("core_sales"), F.sum("core_target")).alias("attainment"),
            sum_amount("commission").alias("commission_cost"),
        )
    )
