"""Predict the probability that a call converts to a sale."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    log2,
    lower,
    sqrt,
    trim,
    upper,
    when,
)

from dialmart.functions.dates import to_day, start_of_month
from dialmart.functions.measures import non_negative, ratio
from dialmart.functions.sales import tenure_bucket
from dialmart.operators.rows import first_per_key
from dialmart.operators.scorecard import fit_scorecard, with_probability
from dialmart.operators.versions import join_version_as_of
from dialmart.rules import HOLDOUT_START
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse

# Agent identity is deliberately excluded, because agents are evaluated against the prediction.
FEATURES = ("queue", "talk_band", "tenure_bucket")


def get_last_call_legs(call_legs: DataFrame) -> DataFrame:
    """Return the last timestamped leg of each call, which is the leg a sale is made on."""
    valid_legs = call_legs.dropna(subset=["connect_rec_id", "call_start"])
    sort_order = [
        desc(name) for name in ("call_start", "talk_seconds", "agent_id", "queue")
    ]
    return first_per_key(valid_legs, ["connect_rec_id"], sort_order)


def build_call_features(warehouse: Warehouse) -> DataFrame:
    """Build one row per call with its `call_day`, final `agent`, features and `converted` label."""
    calls = get_last_call_legs(warehouse.source("calls_current"))
    calls = calls.withColumns(
        {"data_dt": to_day("call_start"), "person": lower("agent_id")}
    )
    converted_calls = (
        warehouse.source("sales_current")
        .select("connect_rec_id", lit(1).alias("converted"))
        .distinct()
    )
    # Bucket talk time on a log scale, with three bands per doubling.
    talk_band = floor(3 * log2(1 + non_negative("talk_seconds"))).cast("string")
    features = join_version_as_of(
        calls, warehouse.source("agent_roster_scd"), "lob_start_dt"
    ).select(
        "connect_rec_id",
        col("data_dt").alias("call_day"),
        col("person").alias("agent"),
        upper(trim("queue")).alias("queue"),
        when(col("talk_seconds") >= 0, talk_band)
        .otherwise("unknown")
        .alias("talk_band"),
        tenure_bucket("data_dt").alias("tenure_bucket"),
    )
    return features.join(converted_calls, "connect_rec_id", "left").fillna(
        0, "converted"
    )


def score_calls(warehouse: Warehouse, first: date) -> DataFrame:
    """Train on calls before `first` and return the remaining calls with their conversion `probability`."""
    calls = materialize(build_call_features(warehouse))
    scorecard = fit_scorecard(
        calls.filter(col("call_day") < first), FEATURES, "converted"
    )
    return with_probability(calls.filter(col("call_day") >= first), scorecard)


def call_conversion_model(
    spark: SparkSession, source_dir: str, *, first: date = HOLDOUT_START, **options
) -> DataFrame:
    """Predict conversion probability for calls on or after `first`, using queue, talk time and agent tenure."""
    calls = score_calls(Warehouse(spark, source_dir, **options), first)
    return calls.select("connect_rec_id", "call_day", "converted", "probability")


def agent_conversion_scorecard(
    spark: SparkSession, source_dir: str, *, first: date = HOLDOUT_START, **options
) -> DataFrame:
    """Compare actual and expected conversions per agent and month, attributing each call to its final agent.

    `z_score` is the difference in standard deviations; an absolute value above 2 is unlikely to be due to chance.
    """
    probability = col("probability")
    conversions = F.sum("converted")
    expected = F.sum(probability)
    return (
        score_calls(Warehouse(spark, source_dir, **options), first)
        .groupBy(start_of_month("call_day").alias("month"), "agent")
        .agg(
            count("*").alias("calls"),
            conversions.alias("conversions"),
            expected.alias("expected_conversions"),
            ratio(
                conversions - expected, sqrt(F.sum(probability * (1 - probability)))
            ).alias("z_score"),
        )
    )
