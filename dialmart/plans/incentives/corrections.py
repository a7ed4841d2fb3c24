"""Commission reconciliation: recompute statements to find differences between amounts paid and owed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, struct

from dialmart.functions.dates import to_day
from dialmart.functions.measures import to_amount
from dialmart.operators.joins import skew_join
from dialmart.plans.incentives.commission import (
    AGENT_MONTH,
    derive_statements,
    count_monthly_core_sales,
    build_commission_statements,
)
from dialmart.plans.incentives.targets import get_payable_targets
from dialmart.plans.warehouse.activations import (
    COLUMNS,
    derive_activations,
    build_keyed_sales,
    deduplicate_sales,
)
from dialmart.session import materialize
from dialmart.sources.feeds import ORDER_LINE_KEYS, exported_between
from dialmart.sources.warehouse import Warehouse


def recompute_statements(
    warehouse: Warehouse, sales: DataFrame, targets: DataFrame
) -> DataFrame:
    """Recompute commission statements from the given booked sales and target revisions."""
    monthly_sales = count_monthly_core_sales(derive_activations(warehouse, sales))
    return build_commission_statements(
        monthly_sales,
        get_payable_targets(targets),
        warehouse.source("commission_tiers"),
    )


def find_commission_differences(paid: DataFrame, owed: DataFrame) -> DataFrame:
    """Return the agent-months where paid and owed commission differ, treating a missing statement as 0.00."""
    paid_amount = to_amount("then.commission")
    owed_amount = to_amount("now.commission")
    return (
        paid.alias("then")
        .join(owed.alias("now"), AGENT_MONTH, "full")
        .filter(paid_amount != owed_amount)
        .select(
            *AGENT_MONTH,
            col("then.core_sales").alias("closed_sales"),
            col("now.core_sales").alias("final_sales"),
            col("then.core_target").alias("closed_target"),
            col("now.core_target").alias("final_target"),
            paid_amount.alias("paid"),
            owed_amount.alias("owed"),
            to_amount(owed_amount - paid_amount).alias("adjustment"),
        )
    )


def commission_true_up(
    spark: SparkSession, source_dir: str, *, closed: date = date(2025, 8, 31), **options
) -> DataFrame:
    """Compute commission adjustments from late-arriving exports and revised targets for months through `closed`.

    A snapshot of the statements as of the close date is written once to `commission_closed_<day>`
    and never overwritten. Adjustments are written separately to `commission_adjustments_<day>`.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    is_closed = last_day("month") <= closed
    snapshot_table = warehouse.table(f"commission_closed_{closed:%Y%m%d}")
    if not snapshot_table.exists():
        sales = warehouse.booked_sales().filter(exported_between(last=closed))
        targets = warehouse.source("agent_targets").filter(to_day("set_at") <= closed)
        snapshot_table.replace(
            recompute_statements(warehouse, sales, targets).filter(is_closed)
        )
    adjustments = find_commission_differences(
        snapshot_table.read(), derive_statements(warehouse).filter(is_closed)
    )
    return (
        warehouse.table(f"commission_adjustments_{closed:%Y%m%d}")
        .replace(adjustments)
        .read()
    )


def filter_first_credited_sales(sales: DataFrame) -> DataFrame:
    """Drop sales that credit an order line to anyone but its first agent, breaking ties by lowest agent id."""
    agent = col("agent")
    order_line_groups = sales.filter(col("order_id") != "").groupBy(*ORDER_LINE_KEYS)
    multi_agent_lines = order_line_groups.agg(
        F.min(struct("data_dt", agent)).agent.alias("first_agent"),
        (F.min(agent) < F.max(agent)).alias("is_contested"),
    ).filter("is_contested")
    return skew_join(
        sales,
        multi_agent_lines,
        ORDER_LINE_KEYS,
        "anti",
        where=agent != col("first_agent"),
    )


def double_credit_clawback(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Compute monthly commission adjustments from crediting each multi-agent order line to its first agent only."""
    warehouse = Warehouse(spark, source_dir, **options)
    keyed_sales = build_keyed_sales(
        warehouse.booked_sales(),
        warehouse.all_calls(),
        warehouse.product_file(),
        warehouse.rules,
    )
    # Only payable sales count when determining an order line's first agent.
    payable_sales = materialize(
        keyed_sales.dropna(subset="core_sales_id").select(*COLUMNS, "order_id")
    )
    targets = get_payable_targets(warehouse.source("agent_targets"))
    tiers = warehouse.source("commission_tiers")
    paid, owed = (
        build_commission_statements(
            count_monthly_core_sales(deduplicate_sales(sales)), targets, tiers
        )
        for sales in (payable_sales, filter_first_credited_sales(payable_sales))
    )
    return find_commission_differences(paid, owed).select(
        *AGENT_MONTH,
        col("closed_sales").alias("credited_sales"),
        col("final_sales").alias("rightful_sales"),
        "paid",
        "owed",
        "adjustment",
    )
