"""Compare commission costs under proposed and actual targets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialmart.functions.dates import shift_month
from dialmart.functions.measures import to_amount
from dialmart.plans.incentives.commission import AGENT_MONTH, derive_statements
from dialmart.plans.models.target_setting import STARTER_PLAN, store_proposals
from dialmart.plans.warehouse.activations import activations_origin, store_activations
from dialmart.sources.warehouse import Warehouse


def target_plan_costing(
    spark: SparkSession,
    source_dir: str,
    *,
    month: date | None = None,
    starter_plan: str = STARTER_PLAN,
    **options
) -> DataFrame:
    """Backtest each agent's commission under the targets proposed for `month` (default: the last reporting month).

    The proposals use no sales from that month. They are written to `trial_agent_targets`, which the
    commission run reads in place of the actual targets. The actual targets, the stored statements
    and next month's proposals are left unchanged.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    month = shift_month(month or warehouse.rules.period_end, 0)
    if not warehouse.holds("sales_activations", activations_origin):
        store_activations(warehouse)
    store_proposals(
        warehouse, month, starter_plan, "trial_target_proposals", "trial_agent_targets"
    )
    proposed, actual = (
        derive_statements(scenario).filter(col("month") == month)
        for scenario in (
            warehouse.reading(agent_targets="trial_agent_targets"),
            warehouse,
        )
    )
    actual = actual.select(
        *AGENT_MONTH,
        col("core_target").alias("set_target"),
        col("commission").alias("paid"),
    )
    return proposed.join(actual, AGENT_MONTH, "left").select(
        *AGENT_MONTH,
        "pay_plan",
        col("core_target").alias("proposed_target"),
        "core_sales",
        "tier_id",
        col("commission").alias("proposed_commission"),
        "set_target",
        to_amount("paid").alias("set_commission"),
        to_amount(col("commission") - to_amount("paid")).alias("difference"),
    )
