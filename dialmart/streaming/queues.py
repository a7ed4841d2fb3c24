"""Per-queue call metrics over a one-hour sliding window."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, hour, when

from dialmart.functions.dates import to_day, explode_hours, floor_timestamp
from dialmart.functions.measures import ratio
from dialmart.functions.sales import is_successful
from dialmart.rules import Rules
from dialmart.sources.schemas import SCHEMAS
from dialmart.streaming.runner import LiveWarehouse

WINDOW_MINUTES, SLIDE_MINUTES = 60, 15

_LOOKBACKS = [
    timedelta(minutes=minutes) for minutes in range(0, WINDOW_MINUTES, SLIDE_MINUTES)
]


def queue_windows(evidence: DataFrame, rules: Rules) -> DataFrame:
    """Compute queue metrics for the sliding windows that start in each `hour`.

    Call legs are pre-aggregated per slide interval, so only the partial aggregates are exploded
    into overlapping windows.
    """
    valid_talk_seconds = when(col("talk_seconds") >= 0, col("talk_seconds"))
    slide_totals = (
        evidence.select("hour", *SCHEMAS["calls_current"].names)
        .distinct()
        .groupBy(
            "hour", floor_timestamp("call_start", SLIDE_MINUTES).alias("slide"), "queue"
        )
        .agg(
            count("*").alias("legs"),
            count_if(is_successful(rules)).alias("successes"),
            F.sum(valid_talk_seconds).alias("talk"),
            count(valid_talk_seconds).alias("timed"),
        )
    )
    return (
        slide_totals.withColumn(
            "window_start",
            explode(array(*[col("slide") - offset for offset in _LOOKBACKS])),
        )
        .filter(floor_timestamp("window_start", 60) == col("hour"))
        .groupBy(to_day("hour").alias("data_dt"), "hour", "window_start", "queue")
        .agg(
            F.sum("legs").alias("legs"),
            F.sum("successes").alias("successful_legs"),
            ratio(F.sum("successes"), F.sum("legs")).alias("success_rate"),
            ratio(F.sum("talk"), F.sum("timed")).alias("avg_talk_seconds"),
        )
    )


def stream_queue_efficiency(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Maintain leg counts, success rate and talk time per queue in one-hour windows sliding every 15 minutes."""
    warehouse = LiveWarehouse(spark, source_dir, **options)
    # Replicate each leg to every hour bucket in which one of its windows starts.
    hour_buckets = explode_hours(col("call_start") - _LOOKBACKS[-1], col("call_start"))
    legs = (
        warehouse.stream("calls_current")
        .dropna(subset="call_start")
        .withColumn("hour", hour_buckets)
    )
    windows = warehouse.maintain(
        "live_queue_windows",
        legs.withColumn("data_dt", to_day("hour")),
        summarise=partial(queue_windows, rules=warehouse.rules),
        groups=["hour", "queue"],
        slice_of_day=hour("hour"),
    )
    return windows.drop("data_dt", "hour")
