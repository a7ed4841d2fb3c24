"""Commission chargebacks for early cancellations, and the resulting payout ledger."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit

from dialmart.functions.dates import start_of_month
from dialmart.functions.measures import to_amount, sum_amount
from dialmart.functions.sales import is_core
from dialmart.operators.joins import skew_join
from dialmart.plans.incentives.commission import (
    AGENT_MONTH,
    count_monthly_core_sales,
    build_commission_statements,
)
from dialmart.plans.incentives.targets import get_payable_targets
from dialmart.plans.retention.lifecycle import read_lifecycle
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse


def get_statements_and_chargebacks(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the monthly statements and a chargeback at the tier rate for each commissioned sale cancelled early."""
    columns = (
        "core_sales_id",
        "agent",
        "data_dt",
        "core_sale",
        "cancellation_id",
        "cancelled_on",
        "days_active",
    )
    core_sales = materialize(
        read_lifecycle(warehouse).filter(is_core()).select(*columns)
    )
    targets = get_payable_targets(warehouse.source("agent_targets"))
    tiers = warehouse.source("commission_tiers")
    statements = materialize(
        build_commission_statements(
            count_monthly_core_sales(core_sales), targets, tiers
        )
    )
    rates = statements.filter(col("commission") > 0).join(
        tiers.select("tier_id", "rate"), "tier_id"
    )
    early_cancellations = core_sales.filter(
        col("days_active") <= warehouse.rules.grace_days
    )
    return statements, skew_join(
        early_cancellations.withColumn("month", start_of_month("data_dt")),
        rates,
        AGENT_MONTH,
        "inner",
    ).select(
        "core_sales_id",
        "agent",
        col("month").alias("sale_month"),
        start_of_month("cancelled_on").alias("chargeback_month"),
        "cancellation_id",
        "days_active",
        "tier_id",
        to_amount("rate").alias("chargeback"),
    )


def build_payout_ledger(statements: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Build each agent's monthly payout ledger, carrying debt forward.

    An agent's cumulative payout equals the running maximum of their balance (floored at zero),
    so two window aggregates replace a month-by-month loop.
    """
    earnings = statements.select(*AGENT_MONTH, "commission")
    deductions = chargebacks.select(
        "agent", col("chargeback_month").alias("month"), "chargeback"
    )
    monthly_groups = earnings.unionByName(deductions, allowMissingColumns=True).groupBy(
        *AGENT_MONTH
    )
    running_window = Window.partitionBy("agent").orderBy("month")
    net_earnings = col("earned") - col("charged_back")
    ledger = (
        monthly_groups.agg(
            sum_amount("commission").alias("earned"),
            sum_amount("chargeback").alias("charged_back"),
        )
        .withColumn("balance", F.sum(net_earnings).over(running_window))
        .withColumn(
            "closing_debt",
            to_amount(
                greatest(F.max("balance").over(running_window), lit(0)) - col("balance")
            ),
        )
        .withColumn("opening_debt", to_amount(lag("closing_debt").over(running_window)))
    )
    payout = to_amount(net_earnings - col("opening_debt") + col("closing_debt")).alias(
        "payout"
    )
    return ledger.select(
        *AGENT_MONTH, "earned", "charged_back", "opening_debt", payout, "closing_debt"
    )


def commission_chargebacks(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write a chargeback for the commission earned on each core sale cancelled within `grace_days`.

    Chargebacks do not change the statements or their tiers. The table is fully overwritten, so
    reruns are idempotent.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    _, chargebacks = get_statements_and_chargebacks(warehouse)
    return warehouse.table("commission_chargebacks").replace(chargebacks).read()


def commission_payout_ledger(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write each agent's monthly payout: commission minus chargebacks, with any shortfall carried forward."""
    warehouse = Warehouse(spark, source_dir, **options)
    return (
        warehouse.table("commission_payout_ledger")
        .replace(build_payout_ledger(*get_statements_and_chargebacks(warehouse)))
        .read()
    )
