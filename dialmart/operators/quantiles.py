"""Exact order statistics computed from histograms, to avoid sorting a group's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from dialmart.functions.dates import floor_timestamp
from dialmart.operators.joins import skew_join


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count: Column
) -> DataFrame:
    """Add the running count (`up_to_here`) and group total (`in_group`). Expects one row per group and value."""
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "up_to_here": F.sum(count).over(window.orderBy(value_col)),
            "in_group": F.sum(count).over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate: the smallest value whose cumulative share reaches `percent`."""
    reaches_rank = (col("in_group") > 0) & (
        col("up_to_here") * 100 >= col("in_group") * percent
    )
    return F.min(when(reaches_rank, col(value_col)))


def nth_time(
    events: DataFrame, keys: Sequence[str], time_col: str, rank_col: str
) -> DataFrame:
    """Return each group's event count (`in_group`) and nth event time (`nth_time`, null with fewer than n events).

    `rank_col` holds n and must be one of `keys`. Per-minute counts locate the minute containing the
    nth event, so only the distinct timestamps within that minute are sorted.
    """
    time_counts = (
        events.groupBy(*keys, time_col)
        .count()
        .withColumn("minute", floor_timestamp(time_col, 1))
    )
    minute_counts = time_counts.groupBy(*keys, "minute").agg(
        F.sum("count").alias("count")
    )
    reaches_rank = col("up_to_here") >= col(rank_col)
    target_minutes = (
        with_cumulative_counts(minute_counts, keys, "minute", col("count"))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("in_group"),
            coalesce(F.min(when(reaches_rank, col("minute"))), F.max("minute")).alias(
                "minute"
            ),
            F.min(when(reaches_rank, col("up_to_here") - col("count"))).alias("before"),
        )
    )
    candidate_times = skew_join(
        time_counts, target_minutes, [*keys, "minute"], "inner", nulls_match=True
    )
    running_count = col("before") + F.sum("count").over(
        Window.partitionBy(*keys).orderBy(time_col)
    )
    return (
        candidate_times.withColumn("up_to_here", running_count)
        .groupBy(*keys, "in_group")
        .agg(F.min(when(reaches_rank, col(time_col))).alias("nth_time"))
    )
