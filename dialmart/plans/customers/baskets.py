"""Basket size distribution and frequent product bundles."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
)

from dialmart.functions.dates import start_of_month
from dialmart.functions.measures import zero_if_null, ratio
from dialmart.functions.sales import EMPTY_BASKET, MAX_BASKET_SIZE
from dialmart.operators.joins import skew_join
from dialmart.plans.warehouse.penetration import derive_baskets
from dialmart.session import materialize, get_shuffle_partitions
from dialmart.sources.warehouse import Warehouse


def penetration_mix_monthly(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report each supervisor's monthly basket size distribution and share of multi-product baskets."""
    buckets = [*(f"{size}p" for size in range(1, MAX_BASKET_SIZE + 1)), EMPTY_BASKET]
    non_empty_count = count_if(col("product_count") > 0)
    return (
        derive_baskets(Warehouse(spark, source_dir, **options))
        .groupBy(start_of_month("data_dt").alias("month"), "flm_name")
        .agg(
            count("*").alias("baskets"),
            *[
                count_if(col("activation_bucket") == name).alias(
                    f"baskets_{name.lower()}"
                )
                for name in buckets
            ],
            ratio(count_if(col("product_count") > 1), non_empty_count).alias(
                "multi_play_rate"
            ),
            ratio(F.sum("product_count"), non_empty_count).alias("products_per_basket"),
        )
    )


def frequent_bundles(
    spark: SparkSession,
    source_dir: str,
    *,
    min_orders: int = 5,
    one_order_in: int = 1000,
    **options,
) -> DataFrame:
    """Find all multi-product itemsets in at least `min_orders` orders and with support of at least 1 / `one_order_in`.

    FP-growth mines the itemsets without enumerating each order's subsets. An order's items are
    distinct reporting names, so their count is bounded by the size of the product map.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    named_products = warehouse.product_map().dropna(subset="prod_name_fr")
    order_lines = (
        warehouse.current_sales()
        .filter(col("order_id") != "")
        .join(named_products, "css_product_id")
    )
    order_items = order_lines.groupBy("order_id").agg(
        sort_array(collect_set("prod_name_fr")).alias("items")
    )
    orders = materialize(order_items.select("items"))

    is_bundle = F.size("items") > 1
    order_count, bundle_count = orders.agg(count("*"), count_if(is_bundle)).first()
    bundled_orders = orders.filter(is_bundle)
    min_freq = max(min_orders, math.ceil(order_count / one_order_in))
    # Subtract 0.5 so that FPGrowth's internal rounding cannot raise the minimum frequency.
    fp_growth = FPGrowth(
        minSupport=(min_freq - 0.5) / max(bundle_count, min_freq),
        numPartitions=get_shuffle_partitions(spark),
    )
    frequent_itemsets = fp_growth.fit(bundled_orders).freqItemsets.filter(
        is_bundle & (col("freq") >= min_freq)
    )
    exact_match_counts = bundled_orders.groupBy("items").count()
    return skew_join(
        frequent_itemsets.withColumn("items", sort_array("items")),
        exact_match_counts,
        "items",
    ).select(
        array_join("items", " + ").alias("bundle"),
        F.size("items").alias("item_count"),
        col("freq").alias("orders"),
        zero_if_null("count").alias("exact_orders"),
        ratio("freq", lit(order_count)).alias("support"),
    )
