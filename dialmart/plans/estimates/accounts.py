"""Approximate distinct account counts and heavy-hitter detection for non-customer accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
    when,
)

from dialmart.functions.dates import explode_days
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

# The frequent-items sketch's error is at most 3.5 * rows / sketch size; this factor keeps it under half the threshold.
_SKETCH_SIZE_FACTOR = 8
_MERGE_GROUPS = 256


def store_account_summaries(warehouse: Warehouse) -> StoredTable:
    """Overwrite `account_summaries` with one mergeable HLL sketch of purchasing accounts per portfolio and day."""
    sales = warehouse.booked_sales().dropna(subset=["css_portfolio_id", "sold_ban"])
    daily_groups = sales.groupBy("css_portfolio_id", "data_dt")
    sketches = daily_groups.agg(
        count("*").alias("sale_rows"),
        hll_sketch_agg("sold_ban", HLL_LG_CONFIG_K).alias("sketch"),
    )
    return warehouse.table("account_summaries").replace(sketches)


def estimate_distinct_accounts(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each portfolio's distinct `accounts` over an inclusive date range by merging the daily sketches."""
    portfolio_groups = sketches.filter(
        col("data_dt").between(start_date, end_date)
    ).groupBy("css_portfolio_id")
    return portfolio_groups.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts")
    )


def estimate_rolling_accounts(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct accounts for each sketch's date and for the rolling window of `days` days ending on it."""
    is_window_end = col("data_dt") == col("window_end")
    return (
        sketches.withColumn(
            "window_end", explode_days(col("data_dt"), date_add("data_dt", days - 1))
        )
        .groupBy("css_portfolio_id", "window_end")
        .agg(
            F.max(when(is_window_end, col("sale_rows"))).alias("sale_rows"),
            F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias(
                "accounts_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"accounts_{days}d"),
        )
        .dropna(subset="sale_rows")
        .withColumnRenamed("window_end", "data_dt")
    )


def approx_rolling_accounts(
    spark: SparkSession, source_dir: str, *, days: int = 30, **options
) -> DataFrame:
    """Write the daily account sketches and estimate each portfolio's distinct accounts per day and over `days` days."""
    return estimate_rolling_accounts(
        store_account_summaries(Warehouse(spark, source_dir, **options)).read(), days
    )


def find_heavy_hitter_accounts(sales: DataFrame, one_row_in: int) -> DataFrame:
    """Return every account with at least 1 / `one_row_in` of a feed's rows, and none below half that threshold.

    Each task builds a frequent-items sketch, which never underestimates counts. Only sketches are
    shuffled, and they are merged in two stages so that no single task receives them all.
    """
    sketch_size = _SKETCH_SIZE_FACTOR * one_row_in
    feed_sketches = (
        sales.dropna(subset="sold_ban")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("feed", "merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(sold_ban, {sketch_size})").alias("sketch"),
        )
        .groupBy("feed")
        .agg(
            F.sum("rows").alias("feed_rows"),
            expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        )
    )
    # At most 2 * one_row_in accounts can each reach half the threshold.
    candidates = feed_sketches.select(
        "feed",
        "feed_rows",
        inline(expr(f"approx_top_k_estimate(sketch, {2 * one_row_in})")),
    )
    return candidates.filter(col("count") * one_row_in >= col("feed_rows")).select(
        "feed",
        col("item").alias("sold_ban"),
        "feed_rows",
        col("count").alias("estimated_rows"),
    )


def approx_heavy_accounts(
    spark: SparkSession, source_dir: str, *, one_row_in: int = 5000, **options
) -> DataFrame:
    """Detect each feed's dealer and placeholder accounts in a single pass, without exact per-account counts."""
    return find_heavy_hitter_accounts(
        Warehouse(spark, source_dir, **options).all_sales(), one_row_in
    )
