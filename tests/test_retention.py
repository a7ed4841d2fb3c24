"""Test cancellations, chargebacks and churn on handcrafted rows with known results."""

from datetime import date

import pytest

from dialmart.plans.incentives.chargebacks import (
    commission_chargebacks,
    commission_payout_ledger,
)
from dialmart.plans.retention.churn import activation_survival, net_sales_bridge
from dialmart.plans.retention.lifecycle import activation_lifecycle, read_lifecycle
from tests.records import cancellation, leg, product, make_sale, target, tier
from tests.support import collect_sorted_rows


@pytest.fixture
def shop(sandbox):
    """Seed four sales on 10 June at 10.00 commission each, three of them cancelled after 0, 30 and 31 days."""
    sandbox.deliver(
        sales_current=[make_sale(sale_id) for sale_id in (1, 2, 3, 4)],
        cancellations=[
            cancellation(1, "2025-06-10"),
            cancellation(2, "2025-07-10"),
            cancellation(3, "2025-07-11"),
        ],
        calls_current=[leg()],
        product_file=[product()],
        agent_targets=[target()],
        commission_tiers=[tier()],
    )
    return sandbox


def test_earliest_cancellation_on_or_after_sale_applies_to_all_order_lines(shop):
    second_line = make_sale(5, ffh_order_id="F2", sold_phone_num="556")
    later_cancellation = cancellation(0, "2025-08-01", order_id="F2")
    unmatched = [
        cancellation(4, "2025-06-09"),
        cancellation(6, "2025-06-20", order_id="f4"),
    ]
    shop.deliver(
        sales_current=[second_line],
        cancellations=[later_cancellation, *unmatched, *unmatched],
    )
    lifecycle_df = shop.run(activation_lifecycle)
    assert collect_sorted_rows(
        lifecycle_df, "order_id", "cancellation_id", "days_active"
    ) == [
        ("F1", 1, 0),
        ("F2", 2, 30),
        ("F2", 2, 30),
        ("F3", 3, 31),
        ("F4", None, None),
    ]
    assert collect_sorted_rows(
        shop.stored("cancellations_unmatched"), "cancellation_id"
    ) == [(4,), (6,)]
    assert read_lifecycle(shop.warehouse).inputFiles() == lifecycle_df.inputFiles()
    shop.deliver(cancellations=[cancellation(7, "2025-09-01", order_id="F4")])
    assert read_lifecycle(shop.warehouse).filter("cancelled_on IS NULL").isEmpty()


def test_chargebacks_apply_within_grace_period_and_debt_carries_forward(shop):
    assert collect_sorted_rows(
        shop.run(commission_chargebacks), "days_active", "chargeback"
    ) == [(0, 10), (30, 10)]
    shop.deliver(
        sales_current=[
            make_sale(5, "2025-09-01"),
            *(make_sale(sale_id, "2025-10-01") for sale_id in (6, 7, 8)),
        ],
        agent_targets=[
            target(month, target_month=date(2025, month, 1)) for month in (9, 10)
        ],
    )
    ledger = collect_sorted_rows(shop.run(commission_payout_ledger, grace_days=31))
    assert [(month.month, *amounts) for _, month, *amounts in ledger] == [
        (6, 40, 10, 0, 30, 0),
        (7, 0, 20, 0, 0, 20),
        (9, 10, 0, 20, 0, 10),
        (10, 30, 0, 10, 20, 0),
    ]


def test_net_sales_bridge_computes_churn_against_opening_base(shop):
    bridge = collect_sorted_rows(shop.run(net_sales_bridge))
    assert len(bridge) == 16
    assert [row[2:] for row in bridge[11:14]] == [
        (0, 4, 1, 3, 3, None, 0, 200, 50, 150),
        (3, 0, 2, -2, 1, 2 / 3, 150, 0, 100, 50),
        (1, 0, 0, 0, 1, 0, 50, 0, 0, 50),
    ]


def test_survival_right_censors_recent_sales(shop):
    shop.deliver(sales_current=[make_sale(5, "2025-10-01"), make_sale(6, "2025-11-01")])
    shop.deliver(cancellations=[cancellation(5, "2025-11-01")])
    assert collect_sorted_rows(
        shop.run(activation_survival), "age_days", "at_risk", "survival"
    ) == [
        (0, 5, pytest.approx(0.8)),
        (30, 4, pytest.approx(0.6)),
        (31, 2, pytest.approx(0.3)),
    ]
