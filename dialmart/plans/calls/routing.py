"""Call routing metrics by entry queue and closing queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from dialmart.functions.dates import start_of_month
from dialmart.functions.measures import ratio
from dialmart.sources.warehouse import Warehouse


def leg_sort_key() -> Column:
    """Return a struct that orders call legs by `call_start`, then by `queue` with nulls last."""
    return when(
        col("call_start").isNotNull(),
        struct("call_start", col("queue").isNull(), "queue"),
    )


def call_routing_monthly(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count monthly calls by entry queue and closing queue, to show how transfers affect conversion.

    A call counts as transferred if its legs have different start times, and as selling if any sale references it.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    legs = warehouse.source("calls_current").dropna(
        subset=["connect_rec_id", "call_start"]
    )
    calls = legs.groupBy("connect_rec_id").agg(
        F.min(leg_sort_key()).alias("entry"), F.max(leg_sort_key()).alias("exit")
    )
    converted_calls = (
        warehouse.source("sales_current")
        .select("connect_rec_id", lit(True).alias("sold"))
        .distinct()
    )
    return (
        calls.join(converted_calls, "connect_rec_id", "left")
        .groupBy(
            start_of_month("entry.call_start").alias("month"),
            col("entry.queue").alias("entry_queue"),
            col("exit.queue").alias("closing_queue"),
        )
        .agg(
            count("*").alias("calls"),
            count_if(col("exit.call_start") > col("entry.call_start")).alias(
                "transferred_calls"
            ),
            count("sold").alias("selling_calls"),
        )
        .withColumn("conversion_rate", ratio("selling_calls", "calls"))
    )
