"""Top-down forecast of daily core sales per product.

Most products have too few sales to model individually, so the company total is forecast and
then allocated to products by their recent share of sales.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_format,
    datediff,
    dayofweek,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from dialmart.functions.measures import zero_if_null, ratio
from dialmart.plans.reports.series import build_daily_product_counts
from dialmart.plans.warehouse.activations import read_core_sales
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse

BASELINE_DAYS = 28
TREND_DAYS = 364
SHARE_HALF_LIFE_DAYS = 56

# Treat the centre as closed when a day's sales fall below this share of the weekday average,
# provided that average is high enough to rule out random variation.
_CLOSED_SHARE, _LEAST_USUAL_SALES = 0.2, 25


def forecast_daily_totals(series: DataFrame, last_known: date) -> DataFrame:
    """Forecast total `expected` sales across all products for each day after `last_known`.

    Fits a linear trend per weekday over the past year. Closed days are excluded from the fit
    and are assumed to recur on the same calendar date.
    """
    day = col("data_dt")
    weekday_window = Window.partitionBy(dayofweek("data_dt"))
    totals = series.groupBy("data_dt").agg(
        F.sum(when(day <= last_known, col("count"))).alias("total")
    )
    weekday_avg = avg("total").over(weekday_window)
    days = totals.withColumn(
        "closed",
        (weekday_avg >= _LEAST_USUAL_SALES)
        & (col("total") < _CLOSED_SHARE * weekday_avg),
    )

    offset = datediff(day, lit(last_known))
    y_train = when(~col("closed") & (offset > -TREND_DAYS), col("total"))
    trend = (
        regr_intercept(y_train, offset).over(weekday_window)
        + regr_slope(y_train, offset).over(weekday_window) * offset
    )
    holiday_avg = avg(when(col("closed"), col("total"))).over(
        Window.partitionBy(date_format(day, "MM-dd"))
    )
    expected = greatest(coalesce(holiday_avg, trend, weekday_avg), lit(0.0))
    return days.select("data_dt", expected.alias("expected")).filter(day > last_known)


def forecast_products(series: DataFrame, last_known: date) -> DataFrame:
    """Forecast daily sales per product after `last_known` from history up to that date. The series must have no gaps."""
    age_days = datediff(lit(last_known), "data_dt")
    product_window = Window.partitionBy("css_product_id")
    observed_sales = when(age_days >= 0, col("count"))
    products = series.withColumns(
        {
            "ever_sold": F.sum(observed_sales).over(product_window) > 0,
            "baseline": F.sum(when(age_days < BASELINE_DAYS, observed_sales)).over(
                product_window
            )
            / BASELINE_DAYS,
            "weight": F.sum(
                observed_sales * F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS)
            ).over(product_window),
        }
    )
    share = zero_if_null(
        ratio("weight", F.sum("weight").over(Window.partitionBy("data_dt")))
    )
    return (
        products.filter("ever_sold")
        .join(forecast_daily_totals(series, last_known), "data_dt")
        .withColumns({"actual": col("count"), "forecast": share * col("expected")})
        .select("css_product_id", "data_dt", "actual", "baseline", "forecast")
    )


def sales_forecast_daily(
    spark: SparkSession, source_dir: str, *, days: int = 28, **options
) -> DataFrame:
    """Forecast each product's core sales for the last `days` days of the reporting period from earlier data.

    The output also includes the `actual` count and a `baseline`, the mean of the last four observed
    weeks. To forecast future dates, set `period_end` to `days` days after the last export.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    first = warehouse.rules.period_start
    last = warehouse.rules.period_end
    series = materialize(
        build_daily_product_counts(read_core_sales(warehouse), first, last)
    )
    return forecast_products(series, last_known=last - timedelta(days=days))
