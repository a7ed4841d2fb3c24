"""Audit and compact the roster's validity intervals, and derive daily headcount from them.

Versions are grouped by date before any window function is applied, so window partition size is
bounded by the distinct dates even if the roster is heavily skewed towards one id.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    lower,
    struct,
    when,
)

from dialmart.functions.dates import explode_days
from dialmart.operators.joins import skew_join
from dialmart.operators.versions import (
    END,
    START,
    assign_period_numbers,
    split_by_tenure,
    build_timeline,
    filter_valid_versions,
)
from dialmart.sources.warehouse import Warehouse


def roster_interval_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """List the versions that would drop or double-count sales: gaps, overlaps, empty intervals and null bounds."""
    roster = Warehouse(spark, source_dir, **options).source("agent_roster_scd")
    versions = roster.dropna(subset="agent_id").withColumn("agent", lower("agent_id"))
    start, end = col(START), col(END)
    preceding = (
        Window.partitionBy("agent")
        .orderBy(START, "first_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        versions.filter(start < end)
        .groupBy("agent", START, END)
        .agg(F.min("agent_roster_key").alias("first_key"))
        .withColumn("reach", F.max(END).over(preceding))
    )
    # Duplicates of an interval rank after its first occurrence, which overlaps them completely.
    max_prior_end = when(
        col("agent_roster_key") == col("first_key"), col("reach")
    ).when(start < end, end)
    problem = (
        when(start.isNull() | end.isNull(), "null_bound")
        .when(end <= start, "empty")
        .when(start < max_prior_end, "overlap")
        .when(start > max_prior_end, "gap")
    )
    days = when(
        max_prior_end.isNotNull(), F.abs(datediff(least(max_prior_end, end), start))
    )
    audited = skew_join(versions, intervals, ["agent", START, END]).withColumns(
        {"problem": problem, "days": days}
    )
    return audited.select("agent_roster_key", "agent", "problem", "days").dropna(
        subset="problem"
    )


def roster_history_compaction(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Merge adjacent or overlapping versions with the same assignment into one period."""
    versions = filter_valid_versions(
        Warehouse(spark, source_dir, **options).source("agent_roster_scd")
    ).withColumns(
        {
            "agent": col("person"),
            "supervisor": lower("sup_id"),
            "manager": lower("mgr_id"),
        }
    )
    assignment_keys = ("agent", "supervisor", "manager", "program", "location")
    intervals = versions.groupBy(*assignment_keys, START).agg(
        F.max(END).alias(END),
        count("*").alias("versions"),
        F.min("agent_roster_key").alias("first_key"),
    )
    return (
        assign_period_numbers(intervals, assignment_keys)
        .groupBy(*assignment_keys, "period")
        .agg(
            F.min("first_key").alias("first_key"),
            F.min(START).alias(START),
            F.max(END).alias(END),
            F.sum("versions").alias("versions"),
        )
        .select("first_key", *assignment_keys, START, END, "versions")
    )


def compute_headcount_changes(roster: DataFrame) -> DataFrame:
    """Compute the net headcount `change` and `joined` count per `seat` (program, location, tenure) and `since` date."""
    assignment = struct("program", "location", "tenure_bucket").alias("seat")
    intervals = split_by_tenure(
        build_timeline(
            filter_valid_versions(roster), "program", "location", "lob_start_dt"
        )
    )
    is_contiguous = (
        lag(END)
        .over(Window.partitionBy("person").orderBy(START))
        .eqNullSafe(col(START))
    )
    start_event = struct(
        col(START).alias("since"), lit(1).alias("change"), col("is_new").alias("joins")
    )
    end_event = struct(
        col(END).alias("since"), lit(-1).alias("change"), lit(False).alias("joins")
    )
    return (
        intervals.withColumn("is_new", ~is_contiguous)
        .select(assignment, inline(array(start_event, end_event)))
        .groupBy("seat", "since")
        .agg(F.sum("change").alias("change"), count_if("joins").alias("joined"))
    )


def roster_headcount_daily(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Count staff and joiners for every day of the reporting period, by program, location and tenure.

    Headcount is a running total of net changes, which avoids exploding to one row per person per day.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    rules = warehouse.rules
    by_day = Window.partitionBy("seat").orderBy("since")
    headcounts = compute_headcount_changes(
        warehouse.source("agent_roster_scd")
    ).withColumns(
        {
            "headcount": F.sum("change").over(by_day),
            "first": greatest("since", lit(rules.period_start)),
            "last": least(
                date_sub(lead("since").over(by_day), 1), lit(rules.period_end)
            ),
        }
    )
    joiners = when(col("data_dt") == col("since"), col("joined")).otherwise(0)
    return (
        headcounts.filter((col("headcount") > 0) & (col("first") <= col("last")))
        .withColumn("data_dt", explode_days(col("first"), col("last")))
        .select("data_dt", "seat.*", "headcount", joiners.alias("joiners"))
    )
