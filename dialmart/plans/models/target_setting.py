"""Propose next month's core-sales targets from each agent's history, tenure, peers and seasonality.

A target is the agent's pace (sales per day) times their rostered days in the month times a seasonal
factor. New agents' days are down-weighted by a ramp factor that reflects their typically lower sales.
Pace is based on the last three months and is shrunk towards the program's pace when history is short.
Peer baselines use the median throughout, so that a shared login does not inflate every target.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    least,
    lit,
    lower,
    percentile_approx,
    upper,
    when,
)

from dialmart.functions.dates import start_of_day, shift_month
from dialmart.functions.measures import zero_if_null, ratio, sum_if
from dialmart.functions.sales import TENURE_BUCKETS, is_lowercase_agent_id
from dialmart.operators.joins import flag_matches, skew_join
from dialmart.operators.rows import first_per_key, assign_sequential_ids
from dialmart.operators.versions import (
    END,
    START,
    split_by_tenure,
    build_timeline,
    filter_valid_versions,
    is_valid_on,
)
from dialmart.plans.incentives.targets import get_payable_targets
from dialmart.plans.warehouse.activations import read_core_sales
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse

# Periods used by a proposal, as [start, end) month offsets from the target month.
PERIOD_MONTH_OFFSETS = {
    "target": (0, 1),
    "recent": (-3, 0),
    "year": (-12, 0),
    "season": (-12, -11),
    "run_up": (-15, -12),
}

# Sales counts at which an agent's own pace and last year's seasonality, respectively, get 50% weight.
_PRIOR_SALES, _PRIOR_SEASON_SALES = 10, 200
_MIN_RAMP_DAYS = 14

STARTER_PLAN = "ramp"


def aggregate_agent_history(
    intervals: DataFrame, core_sales: DataFrame, month: date, history_start: date
) -> DataFrame:
    """Sum rostered days and core sales per person and tenure bucket for each period in `PERIOD_MONTH_OFFSETS`.

    Days before `history_start` are excluded because the roster history starts before the sales data.
    """
    daily_sales = (
        core_sales.filter(col("data_dt") < month)
        .groupBy(col("agent").alias("person"), "data_dt")
        .count()
    )
    day_aggs, sales_aggs = [], []
    for name, offsets in PERIOD_MONTH_OFFSETS.items():
        start, end = (
            lit(max(shift_month(month, offset), history_start)) for offset in offsets
        )
        overlap = datediff(least(END, end), greatest(START, start))
        day_aggs.append(sum_if(overlap > 0, overlap).alias(f"{name}_days"))
        sales_aggs.append(
            sum_if((col("data_dt") >= start) & (col("data_dt") < end), "count").alias(
                f"{name}_sales"
            )
        )
    keys = ["person", "tenure_bucket"]
    sales = (
        skew_join(
            daily_sales, intervals, "person", "inner", where=is_valid_on("data_dt")
        )
        .groupBy(*keys)
        .agg(*sales_aggs)
    )
    return intervals.groupBy(*keys).agg(*day_aggs).join(sales, keys, "left").fillna(0)


def ramp_factor(history: DataFrame) -> Column:
    """Return the median pace of a row's `tenure_bucket` relative to the most tenured bucket, capped at 1."""
    eligible = history.filter(
        (col("year_days") >= _MIN_RAMP_DAYS) & (col("year_sales") > 0)
    )
    pace = dict(
        eligible.groupBy("tenure_bucket")
        .agg(_median(ratio("year_sales", "year_days")))
        .collect()
    )
    *ramp_buckets, tenured_bucket = (name for name, _ in TENURE_BUCKETS)
    factor = lit(1.0)
    for bucket in ramp_buckets:
        if bucket in pace and tenured_bucket in pace:
            factor = when(
                col("tenure_bucket") == bucket,
                min(pace[bucket] / pace[tenured_bucket], 1.0),
            ).otherwise(factor)
    return factor


def compute_seasonal_factor(history: DataFrame) -> float:
    """Return last year's ratio of the target month's pace to the prior three months', shrunk towards 1 at low volume."""
    columns = ("season_sales", "season_days", "run_up_sales", "run_up_days")
    sales, days, baseline_sales, baseline_days = history.agg(
        *[F.sum(name) for name in columns]
    ).first()
    if not baseline_sales:
        return 1.0
    return (sales + _PRIOR_SEASON_SALES) / (
        days * baseline_sales / baseline_days + _PRIOR_SEASON_SALES
    )


def get_selling_staff(
    intervals: DataFrame, history: DataFrame, month: date
) -> DataFrame:
    """Return the agents rostered in `month`, with their `program`, recent sales and tenure-weighted days.

    Supervisors are excluded unless they have recent sales.
    """
    factor = ramp_factor(history)
    totals = history.groupBy("person").agg(
        F.sum("recent_sales").alias("recent_sales"),
        *[
            F.sum(factor * col(name)).alias(name)
            for name in ("recent_days", "target_days")
        ],
    )
    active = intervals.filter((col(START) < shift_month(month, 1)) & (col(END) > month))
    assignments = first_per_key(active, ["person"], [asc(START)]).select(
        "person", "program", "tenure_bucket"
    )
    staff = flag_matches(
        totals.join(assignments, "person"),
        active.select(col("boss").alias("person")),
        "person",
        "leads",
    )
    return staff.filter(
        is_lowercase_agent_id("person") & (~col("leads") | (col("recent_sales") > 0))
    )


def credibility_weighted_pace() -> Column:
    """Blend agent and peer sales per weighted day, basing credibility on the greater of actual and expected sales."""
    agent_pace = zero_if_null(ratio("recent_sales", "recent_days"))
    peer_pace = zero_if_null("peer_pace")
    agent_weight = greatest("recent_sales", peer_pace * col("recent_days"))
    return (agent_pace * agent_weight + peer_pace * _PRIOR_SALES) / (
        agent_weight + _PRIOR_SALES
    )


def propose_targets(warehouse: Warehouse, month: date) -> DataFrame:
    """Return one proposed target per agent, with supporting metrics, for the month that starts on `month`."""
    versions = filter_valid_versions(warehouse.source("agent_roster_scd")).withColumn(
        "boss", lower("sup_id")
    )
    intervals = materialize(
        split_by_tenure(build_timeline(versions, "program", "lob_start_dt", "boss"))
    )
    history = materialize(
        aggregate_agent_history(
            intervals, read_core_sales(warehouse), month, warehouse.rules.period_start
        )
    )
    targets = get_payable_targets(warehouse.source("agent_targets")).withColumnRenamed(
        "agent", "person"
    )
    past_targets = targets.filter(col("month") < month)
    latest_targets = first_per_key(past_targets, ["person"], [desc("month")]).drop(
        "month"
    )
    staff = materialize(
        get_selling_staff(intervals, history, month).join(
            latest_targets, "person", "left"
        )
    )

    peer_paces = staff.groupBy("program").agg(
        _median(ratio("recent_sales", "recent_days")).alias("peer_pace")
    )
    pace = credibility_weighted_pace()
    seasonal_factor = lit(compute_seasonal_factor(history))
    return skew_join(staff, peer_paces, "program", nulls_match=True).select(
        col("person").alias("agent"),
        lit(month).alias("target_month"),
        greatest(F.round(pace * col("target_days") * seasonal_factor), lit(1))
        .cast("int")
        .alias("core_target"),
        "pay_plan",
        col("core_target").alias("previous_target"),
        "program",
        "tenure_bucket",
        "recent_sales",
        pace.alias("pace"),
        "peer_pace",
        col("target_days").alias("effective_days"),
        seasonal_factor.alias("season"),
    )


def to_target_rows(
    proposals: DataFrame, targets: DataFrame, month: date, starter_plan: str
) -> DataFrame:
    """Convert proposals to new `agent_targets` rows, with `set_at` on the day before the month starts."""
    max_id = targets.agg(F.max("target_id")).first()[0] or 0
    return assign_sequential_ids(proposals, "agent", "target_id", after=max_id).select(
        "target_id",
        upper("agent").alias("agent_id"),
        "target_month",
        "core_target",
        coalesce("pay_plan", lit(starter_plan)).alias("pay_plan"),
        start_of_day(month - timedelta(days=1)).alias("set_at"),
    )


def store_proposals(
    warehouse: Warehouse,
    month: date,
    starter_plan: str,
    proposals_table: str,
    targets: str,
) -> DataFrame:
    """Write proposals to `proposals_table` with their metrics, and to the `targets` table in the `agent_targets` schema."""
    proposals = (
        warehouse.table(proposals_table)
        .replace(propose_targets(warehouse, month))
        .read()
    )
    warehouse.table(targets).replace(
        to_target_rows(
            proposals, warehouse.source("agent_targets"), month, starter_plan
        )
    )
    return proposals


def dynamic_target_setting(
    spark: SparkSession,
    source_dir: str,
    *,
    month: date | None = None,
    starter_plan: str = STARTER_PLAN,
    **options,
) -> DataFrame:
    """Propose each agent's core-sales target for `month` (default: the month after the reporting period).

    The proposals and their supporting metrics are written to `target_proposals`. They are also
    written to `proposed_agent_targets` in the schema that the commission run reads; agents keep
    their latest pay plan, and those without one get `starter_plan`.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    month = (
        shift_month(month, 0) if month else shift_month(warehouse.rules.period_end, 1)
    )
    return store_proposals(
        warehouse, month, starter_plan, "target_proposals", "proposed_agent_targets"
    )


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)
