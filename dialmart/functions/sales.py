"""Sales domain expressions: business keys, flags and buckets."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, datediff, least, lit, when

from dialmart.functions.parsing import to_column
from dialmart.rules import VERTICALS, Rules

# Tenure buckets as (label, minimum days in the line of business).
TENURE_BUCKETS = (("1 MONTH", 0), ("2 MONTHS", 30), ("VET", 60))
UNKNOWN_TENURE = "UNKNOWN"
MAX_BASKET_SIZE = 4
EMPTY_BASKET = "Other"

# Business key columns of a conformed sale, in order. The product name is appended last.
BUSINESS_KEY_COLUMNS = ("order_id", "orig_agent_id", "sold_ban", "sold_phone_text")


def business_key(product_name_col: str, separator: str = "") -> Column:
    """Build the key that identifies an activation across exports and feeds; null if any component is null."""
    key_parts = [col(part).cast("string") for part in BUSINESS_KEY_COLUMNS]
    if separator:
        key_parts = [concat(part, lit(separator)) for part in key_parts]
    return concat(*key_parts, product_name_col)


def is_agent_id(agent_id: Column | str) -> Column:
    """Return whether a raw id is an uppercase X followed by six digits."""
    return to_column(agent_id).rlike(r"^X[0-9]{6}\z")


def is_lowercase_agent_id(agent_id: Column | str) -> Column:
    """Return whether a lowercased id is an x followed by six digits."""
    return to_column(agent_id).rlike(r"^x[0-9]{6}\z")


def is_successful(rules: Rules) -> Column:
    """Return whether a call leg's release code is one of the success codes."""
    return col("call_release_code").isin(*rules.success_codes)


def is_core() -> Column:
    """Return whether a product is a core product. A null flag means neither core nor add-on."""
    return col("core_sale") == 1


def is_add_on() -> Column:
    """Return whether a product is an add-on."""
    return col("core_sale") == 0


def is_tier_one(rules: Rules) -> Column:
    """Return whether a mapped product is bundled under home services and not excluded by name."""
    name = col("prod_name_fr")
    return (
        (col("bundle_lob") == VERTICALS["home"])
        & name.isNotNull()
        & ~name.isin(*rules.excluded_products)
    )


def tenure_bucket(as_of_date: Column | str) -> Column:
    """Bucket a roster version by the agent's tenure in their line of business on `as_of_date`."""
    tenure_days = datediff(as_of_date, "lob_start_dt")
    bucket = lit(UNKNOWN_TENURE)
    for label, min_days in TENURE_BUCKETS:
        bucket = when(tenure_days >= min_days, label).otherwise(bucket)
    return bucket


def basket_bucket(product_count: Column | str) -> Column:
    """Bucket a product count as `1p` to `4p`, where `4p` means four or more."""
    size = least(to_column(product_count), lit(MAX_BASKET_SIZE))
    return when(size > 0, concat(size.cast("string"), lit("p"))).otherwise(EMPTY_BASKET)


def full_name(prefix: str = "") -> Column:
    """Concatenate the roster's first and last name columns with the given `prefix`; null if either is null."""
    return concat(f"{prefix}first_name", lit(" "), f"{prefix}last_name")
