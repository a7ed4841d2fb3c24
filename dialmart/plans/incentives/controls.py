"""Sales attribution checks that run before commission is paid."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    sha2,
    sort_array,
    struct,
    unix_date,
    when,
)

from dialmart.functions.measures import ratio, sum_if
from dialmart.operators.rows import top_n_per_key
from dialmart.plans.warehouse.activations import read_core_sales
from dialmart.sources.warehouse import Warehouse


def agent_credit_handoffs(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count per person and month the core sales they closed themselves, handed off, or closed for another agent."""
    pair_counts = (
        read_core_sales(Warehouse(spark, source_dir, **options))
        .groupBy("month", "agent", "handler")
        .count()
    )
    participants = pair_counts.withColumn(
        "person", explode(array_distinct(array("agent", "handler")))
    )
    is_credited = col("person") == col("agent")
    is_closer = col("person").eqNullSafe(col("handler"))
    other_closer = when(
        ~is_closer & col("handler").isNotNull(), struct(-col("count"), "handler")
    )
    return (
        participants.dropna(subset="person")
        .groupBy("month", "person")
        .agg(
            sum_if(is_credited & is_closer, "count").alias("own_sales"),
            sum_if(~is_closer, "count").alias("closed_by_others"),
            sum_if(~is_credited, "count").alias("closed_for_others"),
            F.min(other_closer).handler.alias("top_closer"),
        )
    )


def agent_day_outliers(
    spark: SparkSession,
    source_dir: str,
    *,
    lookback_days: int = 56,
    least_history: int = 5,
    least_sales: int = 8,
    factor: int = 4,
    **options,
) -> DataFrame:
    """Flag days on which an agent's core sales exceed `factor` times their median over recent days with sales.

    Uses the lower median. A day is skipped if it has fewer than `least_sales` sales, or if fewer
    than `least_history` of the preceding `lookback_days` days had sales.
    """
    core_sales = read_core_sales(Warehouse(spark, source_dir, **options))
    daily_sales = core_sales.groupBy("agent", "data_dt").agg(
        count("*").alias("core_sales")
    )
    lookback_window = (
        Window.partitionBy("agent")
        .orderBy(unix_date("data_dt"))
        .rangeBetween(-lookback_days, -1)
    )
    eligible_days = (
        daily_sales.withColumn(
            "history", collect_list("core_sales").over(lookback_window)
        )
        .withColumn("history_days", F.size("history").cast("bigint"))
        .filter(
            (col("history_days") >= least_history) & (col("core_sales") >= least_sales)
        )
    )
    median_index = ((col("history_days") - 1) / 2).cast("int")
    return (
        eligible_days.withColumn(
            "usual_sales", get(sort_array("history"), median_index)
        )
        .filter(col("core_sales") > factor * col("usual_sales"))
        .withColumn("ratio", ratio("core_sales", "usual_sales"))
        .drop("history")
    )


def commission_audit_sample(
    spark: SparkSession, source_dir: str, *, size: int = 3, **options
) -> DataFrame:
    """Draw a stratified audit sample of up to `size` core sales per agent and month, with sampling weights.

    Rows are selected by a hash of the business key, so the sample is reproducible.
    """
    stratum_keys = ["agent", "month"]
    sales = read_core_sales(Warehouse(spark, source_dir, **options)).select(
        "core_sales_id",
        *stratum_keys,
        "sale_rec_id",
        "data_dt",
        sha2("core_sales_id", 256).alias("digest"),
    )
    stratum_sizes = sales.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    weight = ratio("stratum_size", least("stratum_size", lit(size))).alias("weight")
    sample = top_n_per_key(sales, stratum_keys, [asc("digest")], size, "pick").join(
        stratum_sizes, stratum_keys
    )
    return sample.select(
        "core_sales_id",
        *stratum_keys,
        "sale_rec_id",
        "data_dt",
        "pick",
        "stratum_size",
        weight,
    )
