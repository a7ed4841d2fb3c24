"""Approximate handle time percentiles for call legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from dialmart.functions.dates import start_of_month
from dialmart.functions.measures import handle_seconds
from dialmart.sources.warehouse import Warehouse

PERCENTILES = (50, 90, 99)

# The relative rank error of each estimate is at most 1 / ACCURACY.
ACCURACY = 2000


def approx_handle_time_quantiles(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Estimate median and tail handle time per queue and month, including calls before and after the cutover."""
    legs = Warehouse(spark, source_dir, **options).booked_calls()
    quantiles = percentile_approx(
        handle_seconds(), [percentile / 100 for percentile in PERCENTILES], ACCURACY
    )
    return (
        legs.filter(col("talk_seconds") >= 0)
        .groupBy(start_of_month("call_start").alias("month"), "queue")
        .agg(
            count("*").alias("legs"),
            *[
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(PERCENTILES)
            ],
        )
    )
