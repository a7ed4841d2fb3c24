"""Referential integrity audits of sales against calls, product lists, the roster and the queue map."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    lower,
    struct,
    when,
)

from dialmart.functions.dates import start_of_month
from dialmart.functions.measures import zero_if_null, ratio
from dialmart.operators.calls import CALL_KEY
from dialmart.operators.joins import flag_matches, skew_join
from dialmart.operators.versions import join_version_as_of
from dialmart.sources.warehouse import Warehouse


def sale_reference_gaps(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count sales with a missing or ambiguous call, product or roster version, per feed and month."""
    warehouse = Warehouse(spark, source_dir, **options)
    sales = warehouse.booked_sales().withColumn("person", lower("agent_id"))
    flagged = flag_matches(
        sales, warehouse.product_file(), "css_product_id", "has_product"
    )
    flagged = join_version_as_of(
        flagged, warehouse.source("agent_roster_scd"), "agent_roster_key"
    )
    flagged = flag_matches(flagged, warehouse.all_calls(), CALL_KEY, "has_call")
    has_call = col("has_call")
    has_product = col("has_product")
    version_count = zero_if_null("versions")
    return flagged.groupBy("feed", start_of_month("data_dt").alias("month")).agg(
        count("*").alias("sale_rows"),
        count_if(~has_call).alias("no_call"),
        count_if(~has_product).alias("no_product"),
        count_if(version_count == 0).alias("no_roster"),
        count_if(version_count > 1).alias("many_roster"),
        count_if(has_call & has_product & (version_count == 1)).alias("clean_rows"),
    )


def call_fanout_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Measure the join fan-out that call queues and legs cause in `sales_unified`, without materialising it."""
    warehouse = Warehouse(spark, source_dir, **options)
    sales = warehouse.booked_sales().groupBy(*CALL_KEY).agg(count("*").alias("rows"))
    calls = (
        warehouse.all_calls()
        .groupBy(*CALL_KEY)
        .agg(count_distinct(struct("queue")).alias("queues"), count("*").alias("legs"))
    )
    fanout = (
        skew_join(sales, calls, CALL_KEY)
        .groupBy(
            "feed",
            zero_if_null("queues").alias("queues"),
            zero_if_null("legs").alias("legs"),
        )
        .agg(F.sum("rows").alias("sale_rows"))
        .withColumn(
            "joined_rows",
            col("sale_rows") * greatest(col("queues") * col("legs"), lit(1)),
        )
    )
    extra_rows = col("joined_rows") - col("sale_rows")
    return fanout.withColumn(
        "inflation_share",
        ratio(extra_rows, F.sum(extra_rows).over(Window.partitionBy("feed"))),
    )


def queue_portfolio_coverage(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Compare the queues mapped to each portfolio with the queues that actually sold it."""
    warehouse = Warehouse(spark, source_dir, **options)
    join_keys = ["portfolio_id", "queue"]
    sales = warehouse.source("sales_current").withColumnRenamed(
        "css_portfolio_id", "portfolio_id"
    )
    queues = (
        warehouse.source("calls_current").select("connect_rec_id", "queue").distinct()
    )
    grouped_sales = (
        skew_join(sales, queues, "connect_rec_id", "inner")
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
    )
    mappings = (
        warehouse.source("queue_portfolio_map")
        .dropna()
        .groupBy(*join_keys)
        .agg(count("*").alias("map_rows"))
    )
    status = (
        when(col("map_rows") == 0, "unmapped")
        .when(col("records") == 0, "unused")
        .otherwise("mapped")
    )
    coverage = grouped_sales.agg(count_distinct("sale_rec_id").alias("records")).join(
        mappings, join_keys, "full"
    )
    return coverage.fillna(0, ["records", "map_rows"]).withColumn("status", status)


def product_catalog_drift(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report mismatches between the product file and product map, with the affected sale record count per product."""
    warehouse = Warehouse(spark, source_dir, **options)
    common_cols = ("css_product_id", "core_sale", "prod_name")
    file_products = warehouse.product_file().select(
        *common_cols, lit(True).alias("in_file")
    )
    map_products = warehouse.product_map().select(
        *common_cols, lit(False).alias("in_file")
    )
    catalog = (
        file_products.unionByName(map_products)
        .groupBy("css_product_id")
        .agg(
            count_if("in_file").alias("file_rows"),
            count_if(~col("in_file")).alias("map_rows"),
            count_distinct(struct("core_sale")).alias("flags"),
            count_distinct(struct("prod_name")).alias("names"),
        )
    )
    sale_counts = (
        warehouse.current_sales()
        .groupBy("css_product_id")
        .agg(count_distinct("sale_rec_id").alias("records"))
    )
    status = (
        when(col("file_rows").isNull(), "unknown")
        .when(col("map_rows") == 0, "not_in_map")
        .when(col("file_rows") == 0, "not_in_file")
        .when(col("flags") > 1, "flag_conflict")
        .when(col("names") > 1, "name_conflict")
        .otherwise("ok")
    )
    count_cols = [
        zero_if_null(name).alias(name) for name in ("file_rows", "map_rows", "records")
    ]
    products = catalog.join(sale_counts, "css_product_id", "full").dropna(
        subset="css_product_id"
    )
    return products.select(
        col("css_product_id").alias("product_id"), *count_cols, status.alias("status")
    )
