"""Call-level aggregations used to enrich and filter sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    size,
    struct,
    when,
)

from dialmart.functions.sales import is_successful
from dialmart.operators.joins import skew_join
from dialmart.rules import Rules

# Call IDs are only unique within a feed.
CALL_KEY = ("feed", "connect_rec_id")


def call_context(calls: DataFrame) -> DataFrame:
    """Return one row per call with its distinct `queues` and its `outcomes` (release codes with leg counts).

    Legs are pre-aggregated before the shuffle, so a call's cost scales with its queues and codes
    rather than its leg count. Queues are wrapped in a struct because `collect_set` drops nulls.
    """
    leg_counts = calls.groupBy(*CALL_KEY, "queue", "call_release_code").agg(
        count("*").alias("legs")
    )
    return leg_counts.groupBy(*CALL_KEY).agg(
        collect_set(struct("queue")).alias("queues"),
        collect_list(struct("call_release_code", "legs")).alias("outcomes"),
    )


def successful_calls(calls: DataFrame, rules: Rules) -> DataFrame:
    """Return all distinct `queues` and the successful `codes` of each call with a successful leg. Expects one feed."""
    summary = calls.groupBy("connect_rec_id").agg(
        collect_set(struct("queue")).alias("queues"),
        collect_set(when(is_successful(rules), col("call_release_code"))).alias(
            "codes"
        ),
    )
    return summary.filter(size("codes") > 0)


def successful_sales(sales: DataFrame, calls: DataFrame, rules: Rules) -> DataFrame:
    """Return the sales whose call has a successful leg."""
    return skew_join(
        sales,
        calls.filter(is_successful(rules)).select(*CALL_KEY).distinct(),
        CALL_KEY,
        "semi",
    )
