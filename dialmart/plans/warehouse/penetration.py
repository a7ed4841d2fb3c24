"""Basket sizes: the number of tier-1 home products sold per account, agent and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count_distinct, desc, lit, lower

from dialmart.functions.sales import (
    basket_bucket,
    full_name,
    is_core,
    is_successful,
    is_tier_one,
)
from dialmart.operators.calls import successful_sales
from dialmart.operators.joins import skew_join
from dialmart.operators.versions import filter_valid_versions, is_valid_on
from dialmart.rules import Rules
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse

BASKET_KEYS = ("agent_id", "data_dt", "sold_ban", "css_portfolio_id")


def compute_basket_sizes(
    core_sales: DataFrame, product_map: DataFrame, roster: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate successful core sales to one row per basket and agent roster version valid on the sale date.

    Basket size does not depend on the roster version, so the roster is joined after aggregation.
    """
    tier_one_products = product_map.filter(is_tier_one(rules)).select(
        "css_product_id", "prod_name_fr"
    )
    baskets = (
        core_sales.join(tier_one_products, "css_product_id")
        .groupBy(*BASKET_KEYS)
        .agg(
            count_distinct(concat("prod_name_fr", "ffh_order_id")).alias(
                "product_count"
            )
        )
        .withColumn("person", lower("agent_id"))
    )
    return skew_join(
        baskets,
        filter_valid_versions(roster),
        "person",
        "inner",
        where=is_valid_on("data_dt"),
    ).select(
        full_name("sup_").alias("flm_name"),
        "agent_roster_key",
        *BASKET_KEYS,
        "product_count",
        basket_bucket("product_count").alias("activation_bucket"),
        lit(1).alias("sale_flag"),
    )


def derive_baskets(warehouse: Warehouse) -> DataFrame:
    """Derive baskets directly from the raw feeds, filtering to tier-1 core products before any shuffle."""
    rules = warehouse.rules
    product_map = warehouse.product_map()
    core_products = warehouse.product_file().filter(is_core())
    eligible_products = core_products.join(
        product_map.filter(is_tier_one(rules)), "css_product_id", "semi"
    )
    sales = warehouse.booked_sales().join(eligible_products, "css_product_id", "semi")
    core_sales = successful_sales(sales, warehouse.all_calls(), rules)
    return compute_basket_sizes(
        core_sales, product_map, warehouse.source("agent_roster_scd"), rules
    )


def store_baskets(warehouse: Warehouse) -> StoredTable:
    """Overwrite `penetration_buckets` with baskets computed from the stored `sales_unified` table."""
    core_sales = (
        warehouse.table("sales_unified")
        .read()
        .filter(is_core() & is_successful(warehouse.rules))
    )
    baskets = compute_basket_sizes(
        core_sales,
        warehouse.product_map(),
        warehouse.source("agent_roster_scd"),
        warehouse.rules,
    )
    return warehouse.table("penetration_buckets").replace(_sort_by_date_desc(baskets))


def penetration_buckets(
    spark: SparkSession | None = None, source_dir: str | None = None, **options
) -> DataFrame:
    """Return each agent's daily baskets with their size bucket (1p to 4p) and supervisor, sorted by date descending.

    The `excluded_products` and `success_codes` options control which sales are included.
    """
    return _sort_by_date_desc(derive_baskets(Warehouse(spark, source_dir, **options)))


def _sort_by_date_desc(baskets: DataFrame) -> DataFrame:
    # Adding the account to the sort key lets the range partitioner split the skewed daily rows of a shared login.
    return baskets.orderBy(desc("data_dt"), "agent_roster_key", "sold_ban")
