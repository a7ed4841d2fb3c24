"""Calendar and agent roster dimensions shared by all verticals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    desc,
    format_string,
    lit,
    month,
    quarter,
    when,
    year,
)

from dialmart.functions.dates import (
    SATURDAY,
    SUNDAY,
    month_year_label,
    quarter_year_label,
    sunday_week_number,
    today,
)
from dialmart.functions.sales import full_name, is_agent_id
from dialmart.operators.versions import END, START
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build one row per day from `start_date` to `end_date` inclusive, with attributes for dashboard filters."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    day = col("date")
    return days.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date")
    ).withColumns(
        {
            "year": year(day),
            "month_number": month(day),
            "month_name": date_format(day, "MMMM"),
            "quarter_number": quarter(day),
            "quarter_label": format_string("Q%d", quarter(day)),
            "week_of_year": sunday_week_number(day),
            "week_year_key": format_string("%d-%d", sunday_week_number(day), year(day)),
            "week_of_month": format_string("W%d", ceil(dayofmonth(day) / 7)),
            "day_of_week_number": dayofweek(day),
            "day_name": date_format(day, "EEEE"),
            "day_of_year": dayofyear(day),
            "day_type": when(
                dayofweek(day).isin(SATURDAY, SUNDAY), "Weekend"
            ).otherwise("Weekday"),
            "month_year_label": month_year_label(day),
            "quarter_year_label": quarter_year_label(day),
        }
    )


def leadership_columns() -> list:
    """Return the ID and full name columns for a roster version's supervisor and manager."""
    return [
        col("sup_id").alias("supervisor_id"),
        full_name("sup_").alias("supervisor_full_name"),
        col("mgr_id").alias("manager_id"),
        full_name("mgr_").alias("manager_full_name"),
    ]


def build_roster_dimension(roster: DataFrame) -> DataFrame:
    """Return roster versions that have a valid agent ID, with full names and denormalized leadership columns."""
    return roster.filter(is_agent_id("agent_id")).select(
        "agent_roster_key",
        "agent_id",
        full_name().alias("agent_full_name"),
        *leadership_columns(),
        "program",
        "location",
        START,
        END,
    )


def store_calendar(warehouse: Warehouse) -> StoredTable:
    """Overwrite `dim_calendar` with dates through `rules.calendar_end`, which defaults to today."""
    rules = warehouse.rules
    end_date = rules.calendar_end or today()
    return warehouse.table("dim_calendar").replace(
        build_date_dimension(warehouse.spark, rules.calendar_start, end_date)
    )


def store_roster_dimension(warehouse: Warehouse) -> StoredTable:
    """Overwrite `dim_agent_roster`."""
    return warehouse.table("dim_agent_roster").replace(
        build_roster_dimension(warehouse.source("agent_roster_scd"))
    )


def dim_calendar(
    spark: SparkSession | None = None, source_dir: str | None = None, **options
) -> DataFrame:
    """Store the calendar dimension and return it sorted by date descending."""
    return (
        store_calendar(Warehouse(spark, source_dir, **options))
        .read()
        .orderBy(desc("date"))
    )


def dim_agent_roster(
    spark: SparkSession | None = None, source_dir: str | None = None, **options
) -> DataFrame:
    """Store and return the roster dimension, which tracks each agent's supervisor and manager over time."""
    return store_roster_dimension(Warehouse(spark, source_dir, **options)).read()
