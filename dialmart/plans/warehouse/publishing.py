"""Publish stored tables as Spark catalog views, so dashboards and SQL clients can query them without this package."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, count, inline, lit, struct, when

from dialmart.functions.measures import zero_if_null, sum_if
from dialmart.plans.reports.executive import store_overview
from dialmart.plans.warehouse.dimensions import store_roster_dimension
from dialmart.plans.warehouse.facts import store_facts
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse


def store_reporting_tables(warehouse: Warehouse) -> dict[str, StoredTable]:
    """Overwrite the four reporting tables and return them keyed by name."""
    return {
        **store_facts(warehouse),
        "dim_agent_roster": store_roster_dimension(warehouse),
        "executive_overview_monthly": store_overview(warehouse),
    }


def publish_view(table: StoredTable, view_name: str) -> None:
    """Create or update the permanent view `view_name` (`database.table`) over the table's current snapshot.

    No data is copied. Altering the view is an atomic catalog update, so readers see either the previous
    snapshot or this one. Later commits are not visible until they are published.
    """
    spark = table.location.spark
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {table.as_sql()}"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column in one scan. Doubles get a null distinct count."""
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype != "double").alias("is_exact"),
            (
                when(df[name].isNotNull(), "")
                if dtype == "double"
                else df[name].cast("string")
            ).alias("value"),
        )
        for name, dtype in df.dtypes
    ]
    value_counts = (
        df.select(inline(array(*column_structs)))
        .groupBy("column_name", "is_exact", "value")
        .count()
    )
    metadata_rows = [(name, dtype != "double") for name, dtype in df.dtypes]
    column_metadata = df.sparkSession.createDataFrame(
        metadata_rows, "column_name string, is_exact boolean"
    ).coalesce(1)
    return (
        value_counts.unionByName(column_metadata, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            zero_if_null(F.sum("count")).alias("row_count"),
            sum_if(col("value").isNull(), "count").alias("null_count"),
            when(bool_and("is_exact"), count("value")).alias("distinct_count"),
        )
    )


def warehouse_publish(
    spark: SparkSession, source_dir: str, *, database: str = "default", **options
) -> DataFrame:
    """Rebuild the four reporting tables, publish them in `database`, and return column profiles of the views.

    Nothing is published until all four are stored, so a failed build leaves the existing views unchanged.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    tables = store_reporting_tables(warehouse)
    warehouse.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    profiles = []
    for name, table in tables.items():
        publish_view(table, f"{database}.{name}")
        profile = profile_columns(warehouse.spark.table(f"{database}.{name}"))
        profiles.append(profile.select(lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)
