"""Repeat calls, an indicator that the caller's issue was not resolved."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, lit, lower, struct

from dialmart.functions.dates import to_day, start_of_month
from dialmart.functions.measures import ratio
from dialmart.operators.joins import skew_join
from dialmart.rules import WITHHELD_PHONE
from dialmart.sources.warehouse import Warehouse


def calls_from_known_numbers(legs: DataFrame) -> DataFrame:
    """Return one row per call from a known number, with its start time (`began`), `day` and last leg's `agent`."""
    valid_legs = legs.dropna(subset=["connect_rec_id", "call_start"]).filter(
        col("caller_phone") != WITHHELD_PHONE
    )
    negated_start = lit("1970-01-01").cast("timestamp_ntz") - col("call_start")
    latest_leg = F.min(
        struct(
            negated_start, col("agent_id").isNull(), lower("agent_id").alias("agent")
        )
    )
    return valid_legs.groupBy("connect_rec_id", "caller_phone").agg(
        F.min("call_start").alias("began"),
        to_day(F.min("call_start")).alias("day"),
        latest_leg.agent.alias("agent"),
    )


def repeat_call_rate(
    spark: SparkSession, source_dir: str, *, within_days: int = 7, **options
) -> DataFrame:
    """Compute per agent and month how often the same number calls again within `within_days` * 24 hours.

    The window runs over one row per number and day to avoid sorting a skewed partition, since a
    switchboard number can account for a large share of all calls. Every call before a day's last
    counts as repeated; the last is compared with the first call on the number's next active day.
    """
    if within_days < 1:
        raise ValueError("within_days must be at least 1")
    calls = calls_from_known_numbers(
        Warehouse(spark, source_dir, **options).source("calls_current")
    )
    daily_call_bounds = (
        calls.groupBy("caller_phone", "day")
        .agg(F.min("began").alias("first"), F.max("began").alias("last"))
        .withColumn(
            "next",
            lead("first").over(Window.partitionBy("caller_phone").orderBy("day")),
        )
    )
    is_repeated = (col("began") < col("last")) | (
        col("next") <= col("began") + timedelta(days=within_days)
    )
    return (
        skew_join(calls, daily_call_bounds, ["caller_phone", "day"])
        .groupBy(start_of_month("day").alias("month"), "agent")
        .agg(count("*").alias("calls"), count_if(is_repeated).alias("repeated_calls"))
        .withColumn("repeat_rate", ratio("repeated_calls", "calls"))
    )
