"""Monthly sales targets, their revision history, and each agent's pacing against them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, greatest, last_day, lower, struct

from dialmart.functions.dates import to_day, explode_days, start_of_month
from dialmart.functions.measures import zero_if_null, ratio
from dialmart.plans.warehouse.activations import read_core_sales
from dialmart.sources.warehouse import Warehouse


def get_target_revisions(targets: DataFrame) -> DataFrame:
    """Return all target revisions with non-null keys, adding normalized `agent` and `month` columns."""
    valid_targets = targets.dropna(subset=["agent_id", "target_month"])
    return valid_targets.withColumns(
        {"agent": lower("agent_id"), "month": start_of_month("target_month")}
    )


def latest_revision() -> Column:
    """Return an aggregate that selects the latest revision, as a struct ordered by `set_at`, then `target_id`."""
    return F.max(struct("set_at", "target_id", "pay_plan", "core_target"))


def get_effective_targets(targets: DataFrame) -> DataFrame:
    """Return the latest `pay_plan` and `core_target` for each agent and month."""
    latest = (
        get_target_revisions(targets)
        .groupBy("agent", "month")
        .agg(latest_revision().alias("latest"))
    )
    return latest.select("agent", "month", "latest.pay_plan", "latest.core_target")


def get_payable_targets(targets: DataFrame) -> DataFrame:
    """Return the effective targets with a positive `core_target`, which is required to measure attainment."""
    return get_effective_targets(targets).filter(col("core_target") > 0)


def target_pacing_daily(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compare each day's month-to-date core sales with the target in effect on that day."""
    warehouse = Warehouse(spark, source_dir, **options)
    revisions = get_target_revisions(warehouse.source("agent_targets"))
    agent_day_keys = ["agent", "month", "data_dt"]
    agent_months = revisions.select("agent", "month").distinct()
    date_spine = agent_months.withColumn(
        "data_dt", explode_days(col("month"), last_day("month"))
    )
    revisions_by_day = revisions.withColumn(
        "data_dt", greatest(to_day("set_at"), "month")
    ).groupBy(*agent_day_keys)
    daily_sales = read_core_sales(warehouse).groupBy(*agent_day_keys).count()

    month_to_date_window = Window.partitionBy("agent", "month").orderBy("data_dt")
    pacing = (
        date_spine.join(
            revisions_by_day.agg(latest_revision().alias("revision")),
            agent_day_keys,
            "left",
        )
        .join(daily_sales, agent_day_keys, "left")
        .select(
            "agent",
            "data_dt",
            F.max("revision")
            .over(month_to_date_window)
            .core_target.alias("core_target"),
            zero_if_null(F.sum("count").over(month_to_date_window)).alias(
                "core_to_date"
            ),
        )
    )
    elapsed_days = dayofmonth("data_dt").cast("bigint")
    scaled_sales = col("core_to_date") * dayofmonth(last_day("data_dt"))
    is_on_track = scaled_sales >= col("core_target") * elapsed_days
    return pacing.withColumns(
        {"projected": ratio(scaled_sales, elapsed_days), "on_track": is_on_track}
    )
