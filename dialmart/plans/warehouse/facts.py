"""The two daily sales fact tables used by dashboards.

Both count distinct *loads* (business keys built from the product's reporting name) and distinct
ordering accounts. By default, Spark expands every row once per distinct aggregate. To avoid this,
rows are deduplicated into *items*, each a load or an account, and aggregated with regular counts.
Items from different runs can be merged, which keeps incremental and streaming counts exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    when,
)

from dialmart.functions.parsing import leading_day, readable_integer
from dialmart.functions.sales import (
    UNKNOWN_TENURE,
    business_key,
    is_add_on,
    is_agent_id,
    is_core,
)
from dialmart.operators.calls import successful_calls
from dialmart.operators.joins import skew_join
from dialmart.operators.versions import tenure_periods, is_valid_on
from dialmart.rules import Rules
from dialmart.session import materialized
from dialmart.sources.feeds import order_id
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse

_SALE_GRAIN = ("orig_agent_id", "data_dt", "css_portfolio_id")
_SHARED_GRAIN = (*_SALE_GRAIN, "queue", "call_release_code")
FACT_GRAIN = (*_SHARED_GRAIN, "tenure_bucket")
BREAKDOWN_GRAIN = (*_SHARED_GRAIN, "product_text", "prod_name")

FACT_SOURCES = ("sales_current", "calls_current", "product_map", "agent_roster_scd")

# Call IDs are sequential, so IDs that differ only in their trailing characters are stored in the same bucket.
_SHELVES, _SHELF_CHARACTERS = 1 << 14, 3

# Sales expanded into items are far larger in memory than on disk, so use several aggregation tasks per input split.
_COUNTING_TASKS_PER_SPLIT = 4


def filter_reportable_sales(raw_sales: DataFrame, rules: Rules) -> DataFrame:
    """Filter the raw current feed to sales in the fact period with the configured vendor and a valid agent ID."""
    reportable_sales = raw_sales.filter(
        (col("data_dt") >= rules.fact_start.isoformat())
        & (readable_integer("vendor_id") == rules.vendor_id)
        & is_agent_id("agent_id")
    )
    return reportable_sales.select(
        leading_day("data_dt").alias("data_dt"),
        lower("agent_id").alias("person"),
        order_id().alias("order_id"),
        readable_integer("css_product_id").alias("css_product_id"),
        col("css_product_id").alias("product_text"),
        col("sold_phone_num").alias("sold_phone_text"),
        "connect_rec_id",
        "orig_agent_id",
        "css_portfolio_id",
        "sold_ban",
    ).filter(col("data_dt").isNotNull())


def join_successful_calls(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Inner join sales to the output of `successful_calls`, adding each call's `queues` and `codes`."""
    return skew_join(sales, calls, "connect_rec_id", "inner")


def with_tenure(sales: DataFrame, tenures: DataFrame) -> DataFrame:
    """Add `tenure_bucket`, with one row for each of the agent's `tenure_periods` valid on the sale date."""
    return skew_join(sales, tenures, "person", where=is_valid_on("data_dt")).fillna(
        UNKNOWN_TENURE, "tenure_bucket"
    )


def repartition_by_sale_grain(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Repartition sales by agent, day and portfolio before exploding them into lines and items.

    Both fact grains include these keys, so items are deduplicated and counted without another
    shuffle. The partition count scales with the feed size, which bounds the items per task.
    """
    num_splits = warehouse.source("sales_current").rdd.getNumPartitions()
    num_partitions = max(
        num_splits * _COUNTING_TASKS_PER_SPLIT,
        warehouse.spark.sparkContext.defaultParallelism,
    )
    return sales.repartition(num_partitions, *_SALE_GRAIN)


def build_sale_lines(sales: DataFrame, product_map: DataFrame) -> DataFrame:
    """Join sales to the product map and explode each call's queues and successful release codes."""
    enriched = sales.join(product_map, "css_product_id", "left")
    return enriched.select("*", inline("queues")).withColumn(
        "call_release_code", explode("codes")
    )


def get_distinct_items(
    lines: DataFrame, grain: Sequence[str], rules: Rules
) -> DataFrame:
    """Return the distinct loads and ordering accounts per group; a null item preserves groups with neither."""
    is_core_order = is_core() & col("css_portfolio_id").isin(
        *rules.core_order_portfolios
    )
    account_flags = when(is_core_order, lit([False, True])).otherwise(lit([False]))
    load_key = business_key("prod_name_fr", rules.key_separator)
    item = when(col("is_account"), col("sold_ban").cast("string")).otherwise(load_key)
    items = lines.withColumn("is_account", explode(account_flags)).select(
        *grain,
        "is_account",
        item.alias("item"),
        is_core().alias("core"),
        is_add_on().alias("add_on"),
    )
    return merge_items(items, grain)


def merge_items(items: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Deduplicate items and combine their flags. The product map can mark a load as both core and add-on."""
    return items.groupBy(*grain, "is_account", "item").agg(
        bool_or("core").alias("core"), bool_or("add_on").alias("add_on")
    )


def count_items(items: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate distinct items into the four fact measures at the given grain."""
    is_load = col("item").isNotNull() & ~col("is_account")
    return items.groupBy(*grain).agg(
        count_if(is_load & col("core")).alias("core_sales"),
        count_if(is_load & col("add_on")).alias("non_core_sales"),
        count_if(is_load).alias("total_loads"),
        count_if(col("item").isNotNull() & col("is_account")).alias("core_orders"),
    )


def build_fact_items(warehouse: Warehouse, enriched_sales: DataFrame) -> DataFrame:
    """Build daily fact items from reportable sales already joined to calls and tenures."""
    return get_distinct_items(
        build_sale_lines(enriched_sales, warehouse.product_map()),
        FACT_GRAIN,
        warehouse.rules,
    )


def aggregate_daily_sales(
    warehouse: Warehouse, sales: DataFrame, call_legs: DataFrame
) -> DataFrame:
    """Aggregate reportable sales into the daily fact. `call_legs` must include all legs of their calls."""
    return derive_sales_fact(
        warehouse,
        join_successful_calls(sales, successful_calls(call_legs, warehouse.rules)),
    )


def build_batch_fact_items(
    warehouse: Warehouse, sales: DataFrame, table_name: str
) -> DataFrame:
    """Run `build_fact_items` for one incremental load or micro-batch of `table_name`.

    Call and tenure summaries are cached in `<table_name>_calls` and `<table_name>_tenures` and rebuilt
    when their inputs change. Each batch reads only the buckets (`shelf`) that contain its calls.
    """
    calls = warehouse.table(f"{table_name}_calls", cluster_by="shelf")
    tenures = warehouse.table(f"{table_name}_tenures")
    lineage = [
        warehouse.fingerprint("calls_current", "agent_roster_scd"),
        sorted(warehouse.rules.success_codes),
    ]
    if calls.notes().get("origin") != lineage:
        tenures.replace(tenure_periods(warehouse.source("agent_roster_scd")))
        call_summary = successful_calls(
            warehouse.source("calls_current"), warehouse.rules
        )
        calls.replace(call_summary.withColumn("shelf", _call_bucket()), origin=lineage)
    bucket_ids = ", ".join(
        str(bucket_id)
        for (bucket_id,) in sales.select(_call_bucket()).distinct().collect()
    )
    sales_with_calls = join_successful_calls(
        sales, calls.read().filter(f"shelf IN ({bucket_ids or 'NULL'})")
    )
    return build_fact_items(warehouse, with_tenure(sales_with_calls, tenures.read()))


def read_sales_with_calls(warehouse: Warehouse) -> DataFrame:
    """Return the input to both facts: the current feed's reportable sales joined to successful calls."""
    sales = filter_reportable_sales(warehouse.source("sales_current"), warehouse.rules)
    return join_successful_calls(
        sales, successful_calls(warehouse.source("calls_current"), warehouse.rules)
    )


def derive_sales_fact(
    warehouse: Warehouse, called: DataFrame | None = None
) -> DataFrame:
    """Derive the daily fact from `called`, which defaults to the output of `read_sales_with_calls`.

    `total_loads` counts each load once, regardless of its core or add-on flag.
    """
    sales = read_sales_with_calls(warehouse) if called is None else called
    enriched_sales = with_tenure(
        sales, tenure_periods(warehouse.source("agent_roster_scd"))
    )
    return count_items(
        build_fact_items(
            warehouse, repartition_by_sale_grain(warehouse, enriched_sales)
        ),
        FACT_GRAIN,
    )


def derive_breakdown(
    warehouse: Warehouse, called: DataFrame | None = None
) -> DataFrame:
    """Derive the per-product fact. `total_loads` is core plus add-on loads, so unflagged loads are excluded."""
    rules = warehouse.rules
    sales = read_sales_with_calls(warehouse) if called is None else called
    lines = build_sale_lines(
        repartition_by_sale_grain(warehouse, sales), warehouse.product_map()
    )
    return (
        count_items(get_distinct_items(lines, BREAKDOWN_GRAIN, rules), BREAKDOWN_GRAIN)
        .withColumn("total_loads", col("core_sales") + col("non_core_sales"))
        .withColumnsRenamed(
            {"product_text": "css_product_id", "core_orders": "core_order"}
        )
    )


def store_sales_fact(
    warehouse: Warehouse, called: DataFrame | None = None
) -> StoredTable:
    """Replace `fact_sales_daily` in full, restated days included."""
    fact = warehouse.table("fact_sales_daily", partition_by="data_dt")
    return fact.replace(
        derive_sales_fact(warehouse, called),
        restated=[],
        built_by=get_fact_lineage(warehouse),
    )


def get_or_build_sales_fact(warehouse: Warehouse) -> StoredTable:
    """The stored `fact_sales_daily`, built first unless the warehouse holds one from these sources and rules."""
    fact = warehouse.table("fact_sales_daily", partition_by="data_dt")
    return (
        fact
        if fact.notes().get("built_by") == get_fact_lineage(warehouse)
        else store_sales_fact(warehouse)
    )


def get_fact_lineage(warehouse: Warehouse) -> list:
    """Return the source locations and rules that a daily fact depends on, for use as commit metadata."""
    rules = warehouse.rules
    sources = [warehouse.address(name) for name in FACT_SOURCES]
    codes = sorted(rules.success_codes)
    portfolios = sorted(rules.core_order_portfolios)
    return [
        sources,
        rules.fact_start.isoformat(),
        rules.vendor_id,
        codes,
        portfolios,
        rules.key_separator,
    ]


def store_breakdown(
    warehouse: Warehouse, called: DataFrame | None = None
) -> StoredTable:
    """Fully overwrite `product_breakdown_daily`."""
    breakdown = warehouse.table("product_breakdown_daily", partition_by="data_dt")
    return breakdown.replace(derive_breakdown(warehouse, called))


def store_facts(warehouse: Warehouse) -> dict[str, StoredTable]:
    """Fully overwrite both facts from one shared sales-to-calls join and return the tables keyed by name."""
    with materialized(read_sales_with_calls(warehouse)) as sales_with_calls:
        return {
            "fact_sales_daily": store_sales_fact(warehouse, sales_with_calls),
            "product_breakdown_daily": store_breakdown(warehouse, sales_with_calls),
        }


def fact_sales_daily(
    spark: SparkSession | None = None, source_dir: str | None = None, **options
) -> DataFrame:
    """Store distinct sales counts per credited agent, day, portfolio, queue, release code and tenure."""
    return store_sales_fact(Warehouse(spark, source_dir, **options)).read()


def product_breakdown_daily(
    spark: SparkSession | None = None, source_dir: str | None = None, **options
) -> DataFrame:
    """Store distinct sales counts per credited agent, day, portfolio, queue, release code and product."""
    return store_breakdown(Warehouse(spark, source_dir, **options)).read()


def _call_bucket() -> Column:
    return pmod(
        F.hash(left("connect_rec_id", length("connect_rec_id") - _SHELF_CHARACTERS)),
        lit(_SHELVES),
    )
