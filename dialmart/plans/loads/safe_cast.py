"""Safely cast the sales feeds, quarantining invalid rows instead of failing the job."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from dialmart.functions.parsing import readable_date
from dialmart.session import materialized
from dialmart.sources.feeds import FEEDS, Feed, sale_day, cast_numeric_columns
from dialmart.sources.warehouse import Warehouse

# The reports cannot use a row if any of these columns fails to parse.
REQUIRED_COLUMNS = ("data_dt", "css_product_id", "vendor_id")


class RowCountMismatchError(RuntimeError):
    """Raised when the accepted and quarantined row counts do not sum to the input row count."""


def cast_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast a feed's columns, adding the failed columns as `problems`, an `accepted` flag and the `raw` strings."""
    casts = {
        "data_dt": sale_day(feed),
        "due_date": readable_date("due_date"),
        "file_export_dt": readable_date("file_export_dt"),
        **cast_numeric_columns(raw_df),
    }
    cast_failed = {
        name: value.isNull() & col(name).isNotNull() for name, value in casts.items()
    }
    cast_failed["data_dt"] = casts["data_dt"].isNull()
    return raw_df.select(
        lit(feed.name).alias("feed"),
        col("sale_rec_id").cast("string"),
        *[value.alias(name) for name, value in casts.items()],
        concat_ws(
            ",", *[when(cast_failed[name], name) for name in sorted(cast_failed)]
        ).alias("problems"),
        (~reduce(or_, (cast_failed[name] for name in REQUIRED_COLUMNS))).alias(
            "accepted"
        ),
        struct(
            *[col(name).cast("string").alias(name) for name in raw_df.columns]
        ).alias("raw"),
    )


def sales_safe_cast(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Cast both feeds into `sales_typed`, write invalid rows to `sales_quarantine`, and return all rows.

    Each feed is read and cast once, and neither table is replaced unless the row counts reconcile.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    feeds = {feed: warehouse.source(feed.sales) for feed in FEEDS}
    typed_df = reduce(
        DataFrame.unionByName,
        [cast_feed(raw_df, feed) for feed, raw_df in feeds.items()],
    )
    # This count reads only Parquet footers. An `Observation` would make the session unusable for Spark ML models.
    input_count = reduce(
        DataFrame.union, [raw_df.select() for raw_df in feeds.values()]
    ).count()
    with materialized(
        typed_df.withColumn("raw", when(~col("accepted"), col("raw")))
    ) as output_df:
        if (output_count := output_df.dropna(subset="accepted").count()) != input_count:
            raise RowCountMismatchError(
                f"{input_count} rows were read but {output_count} accepted or quarantined"
            )
        quarantine_table = warehouse.table("sales_quarantine").replace(
            output_df.filter(~col("accepted"))
        )
        typed_table = warehouse.table("sales_typed").replace(
            output_df.filter("accepted").drop("raw")
        )
    return typed_table.read().unionByName(quarantine_table.read().drop("raw"))
