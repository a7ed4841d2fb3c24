"""Add-on attach rates, time to attach, and affinity with core products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    sort_array,
    unix_date,
    when,
)

from dialmart.functions.dates import start_of_month
from dialmart.functions.measures import ratio, sum_if
from dialmart.functions.sales import is_add_on, is_core
from dialmart.plans.warehouse.activations import read_activations
from dialmart.sources.warehouse import Warehouse


def attach_rate_daily(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute the share of accounts with a core sale that also bought an add-on, per day, agent and portfolio."""
    group_keys = ("data_dt", "agent", "css_portfolio_id")
    return (
        read_activations(Warehouse(spark, source_dir, **options))
        .groupBy(*group_keys, "sold_ban")
        .agg(count_if(is_core()).alias("core"), count_if(is_add_on()).alias("add_ons"))
        .filter(col("core") > 0)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("core_accounts"),
            count_if(col("add_ons") > 0).alias("attached_accounts"),
            F.sum("add_ons").alias("attached_add_ons"),
        )
        .withColumn("attach_rate", ratio("attached_accounts", "core_accounts"))
    )


def follow_up_attach(
    spark: SparkSession, source_dir: str, *, within_days: int = 30, **options
) -> DataFrame:
    """Count core sales with an add-on on the same day, or in the next `within_days` days, which daily rates miss.

    Activations are aggregated by account, day and vertical, and a window in descending date order
    finds the next add-on. This avoids joining core sales to add-ons.
    """
    daily_purchases = (
        read_activations(Warehouse(spark, source_dir, **options))
        .groupBy("sold_ban", "data_dt", "prod_lob")
        .agg(
            count_if(is_core()).alias("core"),
            F.min(when(is_add_on(), col("data_dt"))).alias("add_on_day"),
        )
        .withColumn("day_number", unix_date("data_dt"))
    )
    descending_window = Window.partitionBy("sold_ban").orderBy(desc("day_number"))
    later_days_window = descending_window.rangeBetween(Window.unboundedPreceding, -1)
    attach_delays = daily_purchases.withColumns(
        {
            "attached": F.min("add_on_day")
            .over(descending_window)
            .eqNullSafe(col("data_dt")),
            "wait": datediff(F.min("add_on_day").over(later_days_window), "data_dt"),
        }
    )
    has_follow_up = col("wait") <= within_days
    return (
        attach_delays.filter(col("core") > 0)
        .groupBy(start_of_month("data_dt").alias("month"), "prod_lob")
        .agg(
            F.sum("core").alias("core_sales"),
            sum_if(col("attached"), "core").alias("same_day"),
            sum_if(has_follow_up, "core").alias("followed_up"),
            sum_if(has_follow_up & ~col("attached"), "core").alias("only_later"),
            ratio(
                sum_if(has_follow_up, col("wait") * col("core")),
                sum_if(has_follow_up, "core"),
            ).alias("avg_days"),
        )
    )


def product_pair_affinity(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute attach rate and lift for each core product and add-on bought by one account on the same day.

    Each basket is reduced to sets of core and add-on product ids, which are bounded by the catalog
    size even for high-volume dealers. Identical baskets are counted before the sets are exploded.
    A null appended to each set acts as a wildcard, so the same aggregation yields per-product totals.
    """
    product_id = col("css_product_id")
    wildcard = lit(None).cast("bigint")
    filters = {"cores": is_core(), "add_ons": is_add_on()}
    basket_counts = (
        read_activations(Warehouse(spark, source_dir, **options))
        .groupBy("sold_ban", "data_dt")
        .agg(
            *[
                sort_array(collect_set(when(cond, product_id))).alias(name)
                for name, cond in filters.items()
            ]
        )
        .groupBy(*filters)
        .count()
    )
    pair_counts = (
        basket_counts.withColumn(
            "core_product", explode(array_append("cores", wildcard))
        )
        .withColumn("add_on_product", explode(array_append("add_ons", wildcard)))
        .groupBy("core_product", "add_on_product")
        .agg(F.sum("count").alias("both_baskets"))
    )

    def get_subtotal(value_col: str, per: str, over: str):
        return F.max(when(col(over).isNull(), col(value_col))).over(
            Window.partitionBy(per)
        )

    return (
        pair_counts.withColumn(
            "core_baskets",
            get_subtotal("both_baskets", per="core_product", over="add_on_product"),
        )
        .withColumn(
            "add_on_baskets",
            get_subtotal("both_baskets", per="add_on_product", over="core_product"),
        )
        .withColumn(
            "all_baskets",
            get_subtotal("core_baskets", per="add_on_product", over="core_product"),
        )
        .filter(col("core_product") != col("add_on_product"))
        .withColumn("attach_rate", ratio("both_baskets", "core_baskets"))
        .withColumn("lift", col("attach_rate") / ratio("add_on_baskets", "all_baskets"))
        .drop("all_baskets")
    )
