"""Legacy and current sales in one table, enriched with business key, product, call and roster version."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline_outer, lit, lower

from dialmart.functions.dates import start_of_month
from dialmart.functions.sales import business_key
from dialmart.operators.calls import CALL_KEY, call_context
from dialmart.operators.joins import skew_join
from dialmart.operators.rows import split_copies_into_blocks, repeat_rows
from dialmart.operators.versions import join_all_versions_as_of
from dialmart.rules import Rules
from dialmart.sources.feeds import FEEDS, align_raw_schema, order_id, sale_day
from dialmart.sources.schemas import SCHEMAS
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse

# The columns that fully determine a sale's matching call and roster versions.
_ENRICHMENT_JOIN_KEYS = (*CALL_KEY, "agent_id", "data_dt")

_SALE_COLUMNS = SCHEMAS["sales_legacy"].names
_MATCH_COLUMNS = ("queue", "agent_roster_key", "call_release_code")


def unify_sales(
    sales: DataFrame, calls: DataFrame, roster: DataFrame, queue_map: DataFrame
) -> DataFrame:
    """Enrich conformed sales, returning each combination of matches with its row count in `copies`.

    Each sale fans out by distinct call queue, call leg, roster version and queue-map row. Calls and
    roster versions are looked up per distinct call, agent and day, so the wide sales rows are shuffled
    only once for all lookups. Identical rows from the fan-out are counted rather than materialized.
    """
    queue_counts = queue_map.groupBy(
        col("portfolio_id").alias("css_portfolio_id"), "queue"
    ).count()

    lookup_keys = (
        sales.select(*_ENRICHMENT_JOIN_KEYS)
        .distinct()
        .withColumn("person", lower("agent_id"))
    )
    lookup = skew_join(
        join_all_versions_as_of(lookup_keys, roster).drop("person"),
        call_context(calls),
        CALL_KEY,
    )
    enriched = skew_join(
        sales, lookup, _ENRICHMENT_JOIN_KEYS, "inner", nulls_match=True
    )
    exploded = enriched.select("*", inline_outer("queues")).select(
        "*", inline_outer("outcomes")
    )
    return exploded.join(queue_counts, ["css_portfolio_id", "queue"], "left").select(
        *_SALE_COLUMNS,
        "sold_phone_text",
        *_MATCH_COLUMNS,
        (coalesce("legs", lit(1)) * coalesce("count", lit(1))).alias("copies"),
    )


def with_products(
    unified_sales: DataFrame, products: DataFrame, rules: Rules
) -> DataFrame:
    """Left join unified sales to every matching product row and add the business key."""
    enriched = unified_sales.withColumn("order_id", order_id()).join(
        products, "css_product_id", "left"
    )
    key = business_key("prod_name", rules.key_separator).alias("core_sales_id")
    return enriched.select(
        *_SALE_COLUMNS,
        key,
        "prod_lob",
        "prod_name",
        "core_sale",
        *_MATCH_COLUMNS,
        "copies",
    )


def store_unified_sales(warehouse: Warehouse) -> StoredTable:
    """Overwrite `sales_unified` (partitioned by `month`) and `sales_undated` (raw rows without a parseable date)."""
    undated_sales = [
        align_raw_schema(
            warehouse.source(feed.sales).filter(sale_day(feed).isNull()), feed
        )
        for feed in FEEDS
    ]
    unified_sales = unify_sales(
        warehouse.booked_sales(),
        warehouse.all_calls(),
        warehouse.source("agent_roster_scd"),
        warehouse.source("queue_portfolio_map"),
    )

    def expand_blocks(blocks: DataFrame) -> DataFrame:
        enriched = with_products(blocks, warehouse.product_file(), warehouse.rules)
        return repeat_rows(
            enriched.withColumn("month", start_of_month("data_dt")), "copies"
        )

    warehouse.table("sales_undated").replace(
        reduce(DataFrame.unionByName, undated_sales)
    )
    table = warehouse.table("sales_unified", partition_by="month", cluster_by="data_dt")
    return table.replace_unfolded(
        split_copies_into_blocks(unified_sales, "copies", "block"),
        "block",
        expand_blocks,
    )


def sales_unified(
    spark: SparkSession | None = None, source_dir: str | None = None, **options
) -> DataFrame:
    """Consolidate the legacy and current feeds into one stored table.

    The `cutover` option is the last date read from the legacy feed.
    """
    return (
        store_unified_sales(Warehouse(spark, source_dir, **options))
        .read()
        .drop("month")
    )
