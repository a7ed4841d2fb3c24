"""Business rules shared by the jobs. Every job accepts any field of `Rules` as a keyword argument."""

from dataclasses import dataclass
from datetime import date

SYSTEM_AGENT = "SYS"
WITHHELD_PHONE = 1000000000
OPEN_END_DATE = date(9999, 1, 1)

# Default train/holdout split: models train on earlier dates and score from this date onward.
HOLDOUT_START = date(2025, 8, 1)

# Line-of-business code of each vertical.
VERTICALS = {"mobility": "WLS", "home": "FFH", "security": "SHS", "health": "HLT"}

# Reporting names of the devices and streaming packs that never count as a tier-1 activation.
NON_TIER_ONE_PRODUCTS = (
    "Main Handset",
    "Main Tablet",
    "Main BYOD Handset",
    "Main BYOD Tablet",
    "Value Handset",
    "Value Tablet",
    "Value BYOD Handset",
    "Value BYOD Tablet",
    "Stream Pack",
)


@dataclass(frozen=True)
class Rules:
    """Configurable business rules that determine which sales are counted.

    Attributes:
        cutover: last date on which the legacy feed, rather than the current feed, is the system of record.
        fact_start: start date of the daily facts.
        vendor_id: the call-centre vendor that the daily sales facts report on.
        success_codes: release codes that indicate a successful call.
        core_order_portfolios: portfolios in which an ordering account counts as a core order.
        excluded_products: reporting names of products excluded from tier-1 baskets.
        key_separator: delimiter between business key components. Existing keys use none; a delimiter
            that appears in no component, such as `|`, prevents key collisions between different sales.
        calendar_start: start date of the calendar dimension.
        calendar_end: inclusive end date of the calendar dimension; defaults to the run's start date in UTC.
        period_start: start date of the reporting period covered by gap-filled time series.
        period_end: inclusive end date of that period, and the as-of date for snapshots such as the reporting chain.
        grace_days: clawback window; a sale cancelled within this many days loses its commission.
        observed_through: last date for which cancellation data is available.
    """

    cutover: date = date(2025, 3, 31)
    fact_start: date = date(2025, 1, 1)
    vendor_id: int = 2
    success_codes: tuple[int, ...] = (100, 104)
    core_order_portfolios: tuple[int, ...] = (192, 193)
    excluded_products: tuple[str, ...] = NON_TIER_ONE_PRODUCTS
    key_separator: str = ""
    calendar_start: date = date(2024, 1, 1)
    calendar_end: date | None = None
    period_start: date = date(2024, 7, 1)
    period_end: date = date(2025, 9, 30)
    grace_days: int = 30
    observed_through: date = date(2025, 10, 31)
