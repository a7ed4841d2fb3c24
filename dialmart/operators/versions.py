"""Point-in-time lookups against the SCD Type 2 roster.

A version is valid from its start date (inclusive) to its end date (exclusive). The join key is
`person`, the lower-cased agent ID. A person's versions may overlap; when only one is needed, the
latest start date takes precedence, then the highest roster key. Overlaps are resolved in the roster
before joining to the much larger sales data, so sales are not fanned out and then deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    date_add,
    dense_rank,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    sequence,
    stack,
    struct,
    when,
)

from dialmart.functions.parsing import to_column
from dialmart.functions.sales import TENURE_BUCKETS, tenure_bucket
from dialmart.operators.joins import skew_join
from dialmart.session import materialize

START = "effective_start_date"
END = "effective_end_date"

# An ID with more versions than this is a placeholder: a hot key too large for a single task.
MANY_VERSIONS = 10_000


def filter_valid_versions(roster: DataFrame) -> DataFrame:
    """Keep versions with an agent ID and a non-empty validity interval, replacing `agent_id` with `person`."""
    valid_versions = roster.filter(
        col("agent_id").isNotNull() & (col(START) < col(END))
    )
    return valid_versions.withColumn("person", lower("agent_id")).drop("agent_id")


def is_valid_on(day: Column | str) -> Column:
    """Return whether a version or span is valid on `day`."""
    return (col(START) <= to_column(day)) & (to_column(day) < col(END))


def latest_version_value(value: Column | str) -> Column:
    """Return an aggregate that takes `value` from a group's latest version, breaking ties by highest roster key."""
    return max_by(value, struct(START, "agent_roster_key"))


def build_timeline(versions: DataFrame, *attributes: Column | str) -> DataFrame:
    """Split each person's history into non-overlapping spans at every version boundary.

    Each span has the number of active `versions` and the `attributes` of the latest one. Versions
    with identical dates are aggregated first, so the work per person is bounded by the date range
    even for a heavily skewed ID. The count is a running sum over the boundary dates.
    """
    intervals = versions.groupBy("person", START, END).agg(
        count("*").alias("versions"),
        F.max(
            struct(START, "agent_roster_key", struct(*attributes).alias("attributes"))
        ).alias("claim"),
    )
    boundaries = stack(lit(2), START, "versions", END, -col("versions")).alias(
        "day", "change"
    )
    day_window = Window.partitionBy("person").orderBy("day")
    events = intervals.select("person", "claim", END, boundaries).withColumns(
        {
            "turn": dense_rank().over(day_window) - 1,
            "versions": F.sum("change").over(day_window),
        }
    )
    spans = (
        _max_active_claims(events)
        .withColumn(END, lead("day").over(day_window))
        .filter(col("versions") > 0)
    )
    return spans.select(
        "person", col("day").alias(START), END, "versions", "claim.attributes.*"
    )


def _max_active_claims(events: DataFrame) -> DataFrame:
    """Return the maximum `claim` among the active intervals for each person and boundary `day`.

    To avoid exploding each interval into all its days, boundary days are grouped into aligned blocks
    (`run`) of size 1, 2, 4, ... An interval is assigned to the first and last block of each size that
    it fully contains, and these blocks together cover it. Each day then looks up its one enclosing
    block of each size.
    """
    with_bounds = events.withColumns(
        {
            "last_turn": F.max("turn").over(Window.partitionBy("person")),
            "end_turn": F.max("turn").over(
                Window.partitionBy("person", f"claim.{START}", END)
            ),
        }
    )
    levels = with_bounds.withColumn(
        "level", explode(sequence(lit(0), length(F.bin("last_turn")) - 1))
    )
    current, first, last = map(
        expr, ("turn >> level", "-(-turn >> level)", "(end_turn >> level) - 1")
    )
    blocks = stack(
        lit(3), current, lit(False), first, first <= last, last, first <= last
    ).alias("run", "is_claimed")
    block_max = F.max(when(col("is_claimed"), col("claim"))).over(
        Window.partitionBy("person", "level", "run")
    )
    candidates = (
        levels.select("*", blocks)
        .withColumn("claim", block_max)
        .filter(col("run") == current)
    )
    return candidates.groupBy("person", "day", "versions").agg(
        F.max("claim").alias("claim")
    )


def join_version_as_of(
    df: DataFrame, roster: DataFrame, *attributes: Column | str
) -> DataFrame:
    """As-of join on `person` and `data_dt`, adding the latest active version's `attributes` and the `versions` count.

    The row count is preserved. The added columns are null where no version matches.
    """
    spans = build_timeline(filter_valid_versions(roster), *attributes)
    return skew_join(df, spans, "person", where=is_valid_on("data_dt")).drop(START, END)


def join_all_versions_as_of(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Left join each row to every version valid for its `person` and `data_dt`, adding `agent_roster_key`.

    Spark cannot split skewed partitions on the right side of a left join. Hot keys therefore
    contribute only their distinct intervals to that join, to mark their rows as matched. Their
    versions come from a separate inner join, which Spark can split. With no hot keys, one side of
    the inner join is empty and Spark skips it.
    """
    versions = filter_valid_versions(roster).select(
        "person", START, END, "agent_roster_key"
    )
    is_active = is_valid_on("data_dt")
    hot_keys = materialize(
        versions.groupBy("person").count().filter(col("count") > MANY_VERSIONS)
    )
    key_unless_hot = when(col("count").isNull(), col("agent_roster_key"))
    lookup = (
        skew_join(versions, hot_keys, "person")
        .withColumn("agent_roster_key", key_unless_hot)
        .drop("count")
        .distinct()
    )
    joined = skew_join(df, lookup, "person", where=is_active)
    resolved = joined.filter(col(START).isNull() | col("agent_roster_key").isNotNull())
    hot_matches = skew_join(
        skew_join(df, hot_keys, "person", "semi"),
        versions,
        "person",
        "inner",
        where=is_active,
    )
    return resolved.unionByName(hot_matches).drop(START, END)


def assign_period_numbers(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign the same `period` number to adjacent or overlapping intervals (gaps and islands).

    `intervals` must have one row per key and start date.
    """
    window = Window.partitionBy(*keys).orderBy(START)
    max_previous_end = F.max(END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("after_gap", col(START) > max_previous_end)
    return flagged.withColumn("period", count_if("after_gap").over(window)).drop(
        "after_gap"
    )


def split_by_tenure(versions: DataFrame) -> DataFrame:
    """Split versions at tenure bucket boundaries and label each segment with its `tenure_bucket`."""
    boundaries = [
        least(greatest(date_add("lob_start_dt", days), START), END)
        for _, days in TENURE_BUCKETS
    ]
    segments = arrays_zip(
        array(START, *boundaries).alias(START), array(*boundaries, END).alias(END)
    )
    exploded = versions.select(*versions.drop(START, END).columns, inline(segments))
    return exploded.filter(col(START) < col(END)).withColumn(
        "tenure_bucket", tenure_bucket(START)
    )


def tenure_periods(roster: DataFrame) -> DataFrame:
    """Merge roster versions into maximal contiguous periods per `person` and `tenure_bucket`."""
    keys = ("person", "tenure_bucket")
    intervals = (
        split_by_tenure(filter_valid_versions(roster))
        .groupBy(*keys, START)
        .agg(F.max(END).alias(END))
    )
    periods = assign_period_numbers(intervals, keys).groupBy(*keys, "period")
    return periods.agg(F.min(START).alias(START), F.max(END).alias(END)).drop("period")
