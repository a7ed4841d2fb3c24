"""Activations: successful sales deduplicated across exports, call legs and feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, lower, when

from dialmart.functions.dates import start_of_month
from dialmart.functions.sales import BUSINESS_KEY_COLUMNS, business_key, is_core
from dialmart.operators.calls import successful_sales
from dialmart.operators.rows import first_per_key, first_per_key_by_day
from dialmart.rules import Rules
from dialmart.session import materialized
from dialmart.sources.feeds import FEEDS
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse

COLUMNS = (
    "core_sales_id",
    "data_dt",
    "sale_rec_id",
    "agent",
    "handler",
    "sold_ban",
    "css_portfolio_id",
    "css_product_id",
    "vendor_id",
    "term_months",
    "prod_lob",
    "prod_name",
    "core_sale",
    "unit_weight",
    "monthly_fee",
)

# Keep the earliest record per key; the remaining columns are tie-breakers that make the result deterministic.
_DEDUP_ORDER_COLUMNS = (*COLUMNS[1:3], *sorted(COLUMNS[3:]), "order_id")


def build_keyed_sales(
    sales: DataFrame, calls: DataFrame, products: DataFrame, rules: Rules
) -> DataFrame:
    """Join successful sales to products and add the business key, which is null if any component is missing."""
    key = business_key("prod_name", rules.key_separator)
    enriched = successful_sales(sales, calls, rules).join(
        products, "css_product_id", "left"
    )
    return enriched.withColumns(
        {
            "core_sales_id": key,
            "agent": lower("orig_agent_id"),
            "handler": lower("agent_id"),
        }
    )


def deduplicate_sales(keyed_sales: DataFrame) -> DataFrame:
    """Deduplicate sales to one activation per business key. `agent` is credited with the sale; `handler` closed it."""
    return first_per_key(
        _filter_complete_keys(keyed_sales),
        ["core_sales_id"],
        _dedup_sort_order(),
        in_key_order=True,
    )


def deduplicate_sales_by_day(keyed_sales: DataFrame) -> DataFrame:
    """Return the same rows as `deduplicate_sales`, clustered by day."""
    return first_per_key_by_day(
        _filter_complete_keys(keyed_sales),
        "core_sales_id",
        col("data_dt"),
        _dedup_sort_order(),
    )


def derive_activations(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Derive activations from `sales` using the warehouse's calls, products and rules."""
    return deduplicate_sales(
        build_keyed_sales(
            sales, warehouse.all_calls(), warehouse.product_file(), warehouse.rules
        )
    )


def read_activations(warehouse: Warehouse, with_order_id: bool = False) -> DataFrame:
    """Return activations with a `month` column for downstream jobs.

    The stored `sales_activations` table is reused if it was built with the same rules and source files
    (compared by name, size and modification time). Otherwise activations are derived from the feeds.
    """
    if warehouse.holds("sales_activations", activations_origin):
        activations = warehouse.table("sales_activations").read()
    else:
        activations = derive_activations(
            warehouse, warehouse.booked_sales()
        ).withColumn("month", start_of_month("data_dt"))
    return activations if with_order_id else activations.drop("order_id")


def read_core_sales(warehouse: Warehouse) -> DataFrame:
    """Return the activations of core products."""
    return read_activations(warehouse).filter(is_core())


def store_activations(warehouse: Warehouse) -> StoredTable:
    """Overwrite `sales_activations` (partitioned by `month`) and `sales_without_key`."""
    lineage = activations_origin(warehouse)
    sales = build_keyed_sales(
        warehouse.booked_sales(),
        warehouse.all_calls(),
        warehouse.product_file(),
        warehouse.rules,
    )
    null_columns = concat_ws(
        ",",
        *[
            when(col(name).isNull(), name)
            for name in (*BUSINESS_KEY_COLUMNS, "prod_name")
        ]
    )
    with materialized(
        sales.select(*COLUMNS, "order_id", "feed", null_columns.alias("missing"))
    ) as sales:
        warehouse.table("sales_without_key").replace(
            sales.filter(col("core_sales_id").isNull()).drop("core_sales_id")
        )
        table = warehouse.table(
            "sales_activations", partition_by="month", cluster_by="data_dt"
        )
        return table.replace_arranged(
            deduplicate_sales_by_day(sales).withColumn(
                "month", start_of_month("data_dt")
            ),
            origin=lineage,
        )


def sales_activations(
    spark: SparkSession | None = None, source_dir: str | None = None, **options
) -> DataFrame:
    """Store one row per activation for downstream jobs.

    Successful sales with an incomplete business key cannot be counted. They are quarantined in
    `sales_without_key`, where `missing` lists the null key columns.
    """
    return (
        store_activations(Warehouse(spark, source_dir, **options))
        .read()
        .select(*COLUMNS)
    )


def activations_origin(warehouse: Warehouse) -> list:
    """Return the source fingerprint and rules that activations depend on, for use as commit metadata."""
    rules = warehouse.rules
    fingerprint = warehouse.fingerprint(
        "product_file", *[name for feed in FEEDS for name in (feed.sales, feed.calls)]
    )
    return [
        fingerprint,
        rules.cutover.isoformat(),
        sorted(rules.success_codes),
        rules.key_separator,
    ]


def _filter_complete_keys(keyed_sales: DataFrame) -> DataFrame:
    return keyed_sales.filter(col("core_sales_id").isNotNull()).select(
        *COLUMNS, "order_id"
    )


def _dedup_sort_order() -> list[Column]:
    return [asc_nulls_last(name) for name in _DEDUP_ORDER_COLUMNS]
