"""Match activations to their cancellations, as input for net sales, churn and chargebacks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, datediff, struct

from dialmart.operators.joins import skew_join
from dialmart.plans.warehouse.activations import activations_origin, read_activations
from dialmart.sources.feeds import ORDER_LINE_KEYS
from dialmart.sources.warehouse import Warehouse

_SALE_COLUMNS = (
    "core_sales_id",
    "order_id",
    "data_dt",
    "agent",
    "sold_ban",
    "css_product_id",
    "prod_lob",
    "core_sale",
    "term_months",
    "monthly_fee",
    "handler",
)


def match_cancellations(activations: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Match each activation to the earliest cancellation of its order line on or after the sale date.

    Ties are broken by the lowest id. Cancellations are first deduplicated to one per order line and
    day, which bounds the candidates per activation by the number of days. The join does not fan out.
    """
    valid = cancellations.filter(
        (col("order_id") != "") & col("cancelled_on").isNotNull()
    )
    first_notice = F.min(struct("cancelled_on", "cancellation_id", "reason")).alias(
        "notice"
    )
    by_day = valid.groupBy(*ORDER_LINE_KEYS, "cancelled_on").agg(first_notice)
    by_line = by_day.groupBy(*ORDER_LINE_KEYS).agg(
        collect_list("notice").alias("notices")
    )
    earliest_match = array_min(
        F.filter("notices", lambda notice: notice.cancelled_on >= col("data_dt"))
    )
    joined = skew_join(activations, by_line, ORDER_LINE_KEYS).withColumn(
        "ending", earliest_match
    )
    days_active = datediff("ending.cancelled_on", "data_dt").alias("days_active")
    return joined.select(
        *_SALE_COLUMNS,
        "ending.cancellation_id",
        "ending.cancelled_on",
        "ending.reason",
        days_active
    )


def read_lifecycle(warehouse: Warehouse) -> DataFrame:
    """Read the stored lifecycle table if it is up to date; otherwise recompute the lifecycle."""
    if warehouse.holds("activation_lifecycle", _get_lineage):
        return warehouse.table("activation_lifecycle").read()
    return _derive_lifecycle(warehouse)


def activation_lifecycle(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write each activation with its cancellation date, if any.

    Cancellations that match no activation, such as those for unknown orders or dated before the
    sale, are written to `cancellations_unmatched`.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    lineage = _get_lineage(warehouse)
    lifecycle = (
        warehouse.table("activation_lifecycle")
        .replace(_derive_lifecycle(warehouse), origin=lineage)
        .read()
    )
    order_lines = (
        lifecycle.filter(col("order_id") != "")
        .groupBy(*ORDER_LINE_KEYS)
        .agg(F.min("data_dt").alias("first_sold"))
    )
    is_after_sale = col("cancelled_on") >= col("first_sold")
    unmatched = skew_join(
        _read_cancellations(warehouse),
        order_lines,
        ORDER_LINE_KEYS,
        "anti",
        where=is_after_sale,
    ).distinct()
    warehouse.table("cancellations_unmatched").replace(unmatched)
    return lifecycle.drop("handler")


def _read_cancellations(warehouse: Warehouse) -> DataFrame:
    return warehouse.source("cancellations").withColumnRenamed(
        "product_id", "css_product_id"
    )


def _derive_lifecycle(warehouse: Warehouse) -> DataFrame:
    return match_cancellations(
        read_activations(warehouse, with_order_id=True), _read_cancellations(warehouse)
    )


def _get_lineage(warehouse: Warehouse) -> list:
    return [*activations_origin(warehouse), warehouse.fingerprint("cancellations")]
