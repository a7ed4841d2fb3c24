"""Test the reports on handcrafted rows against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from dialmart.plans.audits.coverage import calendar_feed_coverage
from dialmart.plans.calls.efficiency import fact_calls_efficiency
from dialmart.plans.calls.routing import call_routing_monthly
from dialmart.plans.customers.attach import attach_rate_daily
from dialmart.plans.customers.renewals import renewal_call_list
from dialmart.plans.reports.executive import executive_overview_monthly
from tests.records import AGENT, leg, product, make_sale
from tests.support import collect_sorted_rows

DAY = date(2025, 6, 10)


@pytest.fixture
def shop(sandbox):
    """Seed the sandbox with a successful call, a core home product at 50.00 and a mobile add-on at 10.00."""
    add_on = product(
        2,
        core_sale=0,
        prod_lob="WLS",
        monthly_fee=Decimal(10),
        unit_weight=Decimal("0.25"),
    )
    sandbox.deliver(calls_current=[leg()], product_file=[product(1), add_on])
    return sandbox


def test_attach_rate_counts_add_ons_only_with_same_day_core_sale(shop):
    add_ons = [
        make_sale(n, css_product_id="2", sold_ban=ban)
        for n, ban in ((3, 70), (4, 70), (5, 72))
    ]
    shop.deliver(
        sales_current=[
            make_sale(1),
            make_sale(2, sold_ban=71),
            make_sale(6, "2025-06-11", css_product_id="2", sold_ban=71),
        ]
    )
    shop.deliver(sales_current=add_ons)
    assert collect_sorted_rows(shop.run(attach_rate_daily)) == [
        (DAY, "x000001", 192, 2, 1, 2, 0.5)
    ]


def test_overview_counts_distinct_accounts_across_verticals(shop):
    shop.deliver(
        sales_current=[
            make_sale(1),
            make_sale(2, css_product_id="2"),
            make_sale(3, css_product_id="2", sold_ban=71),
        ]
    )
    overview_df = shop.run(executive_overview_monthly).drop("month", "month_year_label")
    assert collect_sorted_rows(overview_df) == [
        (False, "FFH", 1, 1, 1, 1, 0, 50, 5 / 7),
        (False, "WLS", 2, 0, 2, 1, Decimal("0.50"), 20, 2 / 7),
        (True, None, 3, 1, 2, 1, Decimal("0.50"), 70, 1),
    ]


def test_transferred_call_counts_in_each_queue_and_routes_from_first_to_last(shop):
    first_leg_start = datetime(2025, 6, 10, 9)
    first_leg = leg(
        queue="CARE",
        call_release_code=7,
        call_start=first_leg_start,
        talk_seconds=-1,
        hold_seconds=30,
    )
    shop.deliver(
        sales_current=[make_sale()],
        calls_current=[leg(), first_leg, leg(connect_rec_id="C2", wrap_seconds=100)],
    )
    assert collect_sorted_rows(shop.run(fact_calls_efficiency)) == [
        (DAY, AGENT, "CARE", 1, 1, 0, 0, 30, 30, 0),
        (DAY, AGENT, "HOME", 2, 2, 2, 1, 1300, 650, 0.5),
    ]
    routes = collect_sorted_rows(shop.run(call_routing_monthly).drop("month"))
    assert routes == [("CARE", "HOME", 1, 1, 1, 1), ("HOME", "HOME", 1, 0, 0, 0)]


def test_coverage_flags_volume_below_weekday_baseline_and_missing_feeds(shop):
    days = ["2025-06-03"] * 3 + ["2025-06-10"]
    shop.deliver(sales_current=[make_sale(*pair) for pair in enumerate(days)])
    coverage = shop.run(
        calendar_feed_coverage, period_start=date(2025, 6, 3), period_end=DAY
    ).collect()
    assert [day.status for day in coverage] == ["thin", *["no_sales"] * 6, "no_calls"]
    assert (coverage[0].usual_sale_rows, coverage[0].day_name) == (3, "Tuesday")


def test_renewals_exclude_recent_buyers_and_contracts_outside_window(shop):
    terms = {1: 4, 2: 6, 3: 7, 4: 3}
    recent_buyer_sales = [
        make_sale(5, sold_ban=71, term_months=4),
        make_sale(6, "2025-07-03", sold_ban=71),
    ]
    shop.deliver(
        sales_current=[
            *(make_sale(sale_id, term_months=term) for sale_id, term in terms.items()),
            *recent_buyer_sales,
        ]
    )
    assert collect_sorted_rows(shop.run(renewal_call_list)) == [
        (70, "FFH", 2, 100, date(2025, 10, 10), DAY)
    ]
