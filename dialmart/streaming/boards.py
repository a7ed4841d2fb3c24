"""Live dashboard aggregates over order forms: hourly sales, basket sizes and progress towards targets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, when

from dialmart.functions.dates import to_day, floor_timestamp, start_of_month
from dialmart.functions.measures import zero_if_null
from dialmart.functions.sales import basket_bucket, is_core, is_tier_one
from dialmart.operators.joins import skew_join
from dialmart.operators.quantiles import nth_time
from dialmart.plans.incentives.targets import get_payable_targets
from dialmart.plans.intake.forms import accepted_lines, parse_forms
from dialmart.streaming.ingest import is_late
from dialmart.streaming.runner import LiveWarehouse

# Monthly progress is hash-bucketed by agent, so a micro-batch only touches the buckets of the agents it contains.
NUM_AGENT_BUCKETS = 256


def parse_order_lines(messages: DataFrame) -> DataFrame:
    """Parse a micro-batch into accepted order lines with the join key `css_product_id`, without deduplicating."""
    lines = accepted_lines(parse_forms(messages))
    return lines.withColumnRenamed("product_id", "css_product_id").withColumn(
        "data_dt", to_day("sold_at")
    )


def hourly_evidence(messages: DataFrame) -> DataFrame:
    """Extract the state needed for hourly sales: on-time order lines and the IDs of late messages."""
    return parse_order_lines(messages).select(
        "data_dt",
        floor_timestamp("sold_at", 60).alias("hour_start"),
        "vertical",
        when(is_late(), col("message_id")).alias("late_message"),
        *[
            when(~is_late(), col(name)).alias(name)
            for name in ("order_id", "line_no", "quantity")
        ],
    )


def hourly_sales(evidence: DataFrame) -> DataFrame:
    """Aggregate sales by hour and vertical, deduplicating order lines by keeping the maximum quantity."""
    group_keys = ("data_dt", "hour_start", "vertical")
    deduped_lines = evidence.groupBy(
        *group_keys, "late_message", "order_id", "line_no"
    ).agg(F.max("quantity").alias("quantity"))
    return deduped_lines.groupBy(*group_keys).agg(
        count_distinct("order_id").alias("orders"),
        count("order_id").alias("lines"),
        zero_if_null(F.sum("quantity")).alias("units"),
        count("late_message").alias("late_messages"),
    )


def stream_intake_hourly_sales(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Maintain order and unit totals by sale hour and vertical; late forms count only towards `late_messages`."""
    warehouse = LiveWarehouse(spark, source_dir, **options)
    hourly_df = warehouse.maintain(
        "live_hourly_sales",
        warehouse.stream("intake_messages"),
        extract=hourly_evidence,
        summarise=hourly_sales,
        groups=["hour_start", "vertical"],
    )
    return hourly_df.drop("data_dt")


def basket_evidence(messages: DataFrame, tier_one: DataFrame) -> DataFrame:
    """Extract the order lines for tier-1 products that have a non-null agent and account."""
    lines = (
        parse_order_lines(messages)
        .dropna(subset=["agent", "sold_ban"])
        .join(tier_one, "css_product_id")
    )
    return lines.select(
        "data_dt", "agent", "sold_ban", "order_id", "prod_name_fr", "sold_at"
    )


def basket_buckets(evidence: DataFrame) -> DataFrame:
    """Compute each basket's size, bucket and latest sale time from its tier-1 products."""
    baskets = evidence.groupBy("data_dt", "agent", "sold_ban").agg(
        count_distinct("order_id", "prod_name_fr").alias("product_count"),
        F.max("sold_at").alias("last_sold_at"),
    )
    bucket = basket_bucket("product_count").alias("activation_bucket")
    return baskets.select(
        "data_dt", "agent", "sold_ban", "product_count", bucket, "last_sold_at"
    )


def stream_basket_buckets(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Maintain the basket size bucket (1p to 4p) per account, agent and day as orders arrive."""
    warehouse = LiveWarehouse(spark, source_dir, **options)
    tier_one = warehouse.product_map().filter(is_core() & is_tier_one(warehouse.rules))
    return warehouse.maintain(
        "live_baskets",
        warehouse.stream("intake_messages"),
        extract=partial(basket_evidence, tier_one=tier_one),
        summarise=basket_buckets,
        groups=["agent", "sold_ban"],
    )


def target_evidence(messages: DataFrame, core_products: DataFrame) -> DataFrame:
    """Extract core sales with a non-null agent, setting `data_dt` to the first day of the sale month."""
    lines = (
        parse_order_lines(messages)
        .dropna(subset="agent")
        .join(core_products, "css_product_id", "semi")
    )
    return lines.select(
        start_of_month("sold_at").alias("data_dt"),
        "agent",
        "order_id",
        "css_product_id",
        "sold_at",
    )


def target_progress(evidence: DataFrame, targets: DataFrame) -> DataFrame:
    """Count core sales per agent and month (`data_dt`), and find the time of the sale that met the target."""
    deduped_sales = evidence.groupBy(
        "data_dt", "agent", "order_id", "css_product_id"
    ).agg(F.min("sold_at").alias("sold_at"))
    monthly_targets = targets.select(
        "agent", col("month").alias("data_dt"), "core_target"
    )
    progress_df = nth_time(
        skew_join(deduped_sales, monthly_targets, ["agent", "data_dt"], "inner"),
        monthly_targets.columns,
        "sold_at",
        "core_target",
    )
    return progress_df.withColumnsRenamed(
        {"in_group": "core_sales", "nth_time": "reached_at"}
    )


def stream_target_reached(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Maintain each agent's monthly core sales and the time they met their target; late forms can move that time earlier."""
    warehouse = LiveWarehouse(spark, source_dir, **options)
    progress_df = warehouse.maintain(
        "live_target_progress",
        warehouse.stream("intake_messages"),
        extract=partial(
            target_evidence, core_products=warehouse.product_file().filter(is_core())
        ),
        summarise=partial(
            target_progress,
            targets=get_payable_targets(warehouse.source("agent_targets")),
        ),
        groups=["agent"],
        slice_of_day=pmod(F.hash("agent"), lit(NUM_AGENT_BUCKETS)),
    )
    return progress_df.withColumnRenamed("data_dt", "month")
