"""Conforms the legacy and current feeds to a common schema."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index

from dialmart.functions.parsing import readable_date, readable_integer

# Numeric columns that the current feed delivers as strings.
NUMERIC_COLUMNS = ("css_product_id", "vendor_id", "phone1", "sold_phone_num")

# Business key of one product on one order, regardless of the credited agent.
ORDER_LINE_KEYS = ("order_id", "sold_ban", "css_product_id")


@dataclass(frozen=True)
class Feed:
    """A source system: its sales and calls tables, and the date/time separator in its sale timestamps."""

    name: str
    sales: str
    calls: str
    time_separator: str


LEGACY = Feed("legacy", "sales_legacy", "calls_legacy", time_separator=":")
CURRENT = Feed("current", "sales_current", "calls_current", time_separator=" ")
FEEDS = (LEGACY, CURRENT)


def sale_day(feed: Feed) -> Column:
    """Parse the sale date from the raw `data_dt` column, returning null if it is invalid."""
    return readable_date(substring_index("data_dt", feed.time_separator, 1))


def order_id() -> Column:
    """Return the wireless order ID, falling back to the home order ID."""
    return coalesce("wls_order_id", "ffh_order_id")


def cast_numeric_columns(raw_df: DataFrame) -> dict[str, Column]:
    """Return an integer expression for each numeric column, parsing those delivered as strings."""
    dtypes = dict(raw_df.dtypes)
    return {
        name: readable_integer(name) if dtypes[name] == "string" else col(name)
        for name in NUMERIC_COLUMNS
    }


def conform_sales(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast a feed's sale date and numeric columns, keeping every row; unparseable values become null.

    Adds `feed`, `order_id`, and two raw values that are still needed downstream:
    `sale_time` and `sold_phone_text`.
    """
    return raw_df.withColumns(
        {
            **cast_numeric_columns(raw_df),
            "data_dt": sale_day(feed),
            "feed": lit(feed.name),
            "order_id": order_id(),
            "sale_time": col("data_dt"),
            "sold_phone_text": col("sold_phone_num").cast("string"),
        }
    )


def align_raw_schema(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the `feed` name and cast the columns whose type differs between feeds to string."""
    string_cols = {
        name: col(name).cast("string") for name in ("sale_rec_id", *NUMERIC_COLUMNS)
    }
    return raw_df.withColumns({**string_cols, "feed": lit(feed.name)})


def sold_between(first: date | None = None, last: date | None = None) -> Column:
    """Return whether a conformed sale has a valid sale date within the inclusive bounds."""
    return _date_string_between("sale_time", first, last) & col("data_dt").isNotNull()


def exported_between(first: date | None = None, last: date | None = None) -> Column:
    """Return whether a sale has a valid export date within the inclusive bounds; never null."""
    return (
        _date_string_between("file_export_dt", first, last)
        & readable_date("file_export_dt").isNotNull()
    )


def is_from_system_of_record(cutover: date) -> Column:
    """Return whether a conformed sale comes from the feed that was the system of record on its sale date."""
    from_legacy = (col("feed") == LEGACY.name) & sold_between(last=cutover)
    from_current = (col("feed") == CURRENT.name) & sold_between(
        first=cutover + timedelta(days=1)
    )
    return from_legacy | from_current


def _date_string_between(
    col_name: str, first: date | None, last: date | None
) -> Column:
    """Build a range filter on an ISO-date-prefixed string. Unlike a parsed-date filter, it allows Parquet row group skipping."""
    in_range = lit(True)
    if first:
        in_range &= col(col_name) >= first.isoformat()
    if last:
        in_range &= col(col_name) < (last + timedelta(days=1)).isoformat()
    return in_range
