"""Executive reports that compare sales across verticals using common measures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from dialmart.functions.dates import month_index, month_year_label, quarter_year_label
from dialmart.functions.measures import to_amount, zero_if_null, ratio, sum_amount
from dialmart.functions.sales import is_core
from dialmart.operators.rollups import rollup_with_distinct
from dialmart.plans.warehouse.activations import read_activations, read_core_sales
from dialmart.rules import VERTICALS
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse

_DISTINCT_COUNT_COLUMNS = {"accounts": "sold_ban", "agents": "agent"}


def unified_sales_units(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Sum product-weighted standard units per agent and month, with one column per vertical."""
    lob = col("prod_lob")
    weight = col("unit_weight")
    vertical_filters = {name: lob == code for name, code in VERTICALS.items()}
    vertical_filters["other"] = lob.isNull() | ~lob.isin(*VERTICALS.values())
    return (
        read_activations(Warehouse(spark, source_dir, **options))
        .groupBy("month", "agent")
        .agg(
            count("*").alias("activations"),
            *[
                sum_amount(when(condition, weight)).alias(f"{name}_units")
                for name, condition in vertical_filters.items()
            ],
            sum_amount(weight).alias("total_units"),
            count_if(weight.isNull()).alias("unweighted"),
        )
    )


def store_overview(warehouse: Warehouse) -> StoredTable:
    """Rebuild and overwrite the `executive_overview_monthly` table."""
    measures = {
        "activations": lit(1),
        "core_sales": is_core().cast("int"),
        "units": col("unit_weight"),
        "new_revenue": col("monthly_fee"),
    }
    totals = rollup_with_distinct(
        read_activations(warehouse),
        ["month", "prod_lob"],
        [0, 1],
        measures,
        _DISTINCT_COUNT_COLUMNS,
    )
    is_total = col("rolled_up") == 1
    month_revenue = F.max(when(is_total, col("new_revenue"))).over(
        Window.partitionBy("month")
    )
    overview = totals.select(
        "month",
        is_total.alias("is_total"),
        "prod_lob",
        month_year_label("month").alias("month_year_label"),
        "activations",
        "core_sales",
        *_DISTINCT_COUNT_COLUMNS,
        to_amount("units").alias("units"),
        to_amount("new_revenue").alias("new_revenue"),
        ratio("new_revenue", month_revenue).alias("revenue_share"),
    )
    return warehouse.table("executive_overview_monthly").replace(overview)


def executive_overview_monthly(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write monthly sales volume, distinct accounts and agents, units and new revenue, per vertical and in total."""
    return store_overview(Warehouse(spark, source_dir, **options)).read()


def distinct_sales_cube(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count distinct accounts and agents for each combination of dashboard filters, as these counts are non-additive.

    `rolled_up` is a bitmask of the unfiltered dimensions: 8 for the quarter, 4 for the
    vendor, 2 for the portfolio and 1 for the vertical.
    """
    activations = read_activations(Warehouse(spark, source_dir, **options))
    dimensions = ["quarter_year_label", "vendor_id", "css_portfolio_id", "prod_lob"]
    return rollup_with_distinct(
        activations.withColumn("quarter_year_label", quarter_year_label("data_dt")),
        dimensions,
        range(2 ** len(dimensions)),
        {"activations": lit(1), "core_sales": is_core().cast("int")},
        _DISTINCT_COUNT_COLUMNS,
    )


def sales_growth_monthly(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute month-over-month and year-over-year growth in core sales per vendor and vertical."""
    series_keys = ("vendor_id", "prod_lob")
    core_sales = read_core_sales(Warehouse(spark, source_dir, **options))
    monthly_sales = core_sales.groupBy("month", *series_keys).agg(
        count("*").alias("core_sales")
    )
    by_month = Window.partitionBy(*series_keys).orderBy(month_index("month"))
    lagged_sales = {
        period: zero_if_null(
            F.sum("core_sales").over(by_month.rangeBetween(-lag_months, -lag_months))
        )
        for period, lag_months in (("month", 1), ("year", 12))
    }
    growth = monthly_sales.withColumns(
        {f"previous_{period}": sales for period, sales in lagged_sales.items()}
    )
    for period in lagged_sales:
        previous_sales = col(f"previous_{period}")
        growth = growth.withColumn(
            f"{period}_growth",
            ratio(col("core_sales") - previous_sales, previous_sales),
        )
    return growth
