"""Test commission calculations and pre-payout checks on handcrafted rows with known results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from dialmart.plans.incentives.commission import commission_monthly
from dialmart.plans.incentives.controls import agent_day_outliers
from dialmart.plans.incentives.corrections import (
    commission_true_up,
    double_credit_clawback,
)
from dialmart.plans.incentives.leaderboard import agent_leaderboard
from dialmart.plans.warehouse.activations import sales_activations
from tests.records import leg, product, make_sale, target, tier
from tests.support import collect_sorted_rows


@pytest.fixture
def floor(sandbox):
    """Return a sandbox with commission tiers of 10.00 per sale below target and 15.00 at or above target."""
    tiers = [tier(1, 0, 100, "10.00"), tier(2, 100, None, "15.00")]
    sandbox.deliver(
        calls_current=[leg()], product_file=[product()], commission_tiers=tiers
    )
    return sandbox


def test_commission_is_idempotent_and_reports_agents_without_target(floor):
    floor.deliver(
        sales_current=[
            make_sale(1),
            make_sale(2),
            make_sale(3, orig_agent_id="X000002"),
        ],
        agent_targets=[
            target(1, core_target=9),
            target(2),
            target(3, agent_id="X000002", core_target=0),
        ],
    )
    for _ in range(2):
        floor.run(commission_monthly)
    assert collect_sorted_rows(
        floor.stored("commission_statements"), "agent", "tier_id", "commission"
    ) == [("x000001", 2, 30)]
    assert collect_sorted_rows(floor.stored("commission_without_target")) == [
        ("x000002", date(2025, 6, 1), 1)
    ]


def test_commission_reflects_overwritten_source_file(floor):
    floor.deliver(sales_current=[make_sale(1)], agent_targets=[target()])
    floor.run(sales_activations)
    floor.rewrite_last(sales_current=[make_sale(1), make_sale(2)])
    assert collect_sorted_rows(floor.run(commission_monthly), "commission") == [(30,)]


def test_true_up_does_not_modify_closed_statements(floor):
    floor.deliver(
        sales_current=[make_sale(1), make_sale(2, file_export_dt="2025-09-01")],
        agent_targets=[target()],
    )
    assert collect_sorted_rows(
        floor.run(commission_true_up), "paid", "owed", "adjustment"
    ) == [(10, 30, 20)]

    floor.deliver(
        sales_current=[make_sale(3)],
        agent_targets=[target(2, core_target=None, set_at=datetime(2025, 9, 2))],
    )
    assert collect_sorted_rows(
        floor.run(commission_true_up), "paid", "owed", "final_sales"
    ) == [(10, 0, None)]
    assert collect_sorted_rows(
        floor.stored("commission_closed_20250831"), "commission"
    ) == [(Decimal("10.00"),)]


def test_double_credit_clawback_can_lower_commission_tier(floor):
    second_agent = "X000002"
    duplicate_sale = make_sale(
        2, "2025-06-12", ffh_order_id="F1", orig_agent_id=second_agent
    )
    floor.deliver(
        sales_current=[
            make_sale(1),
            duplicate_sale,
            make_sale(3, orig_agent_id=second_agent),
        ],
        agent_targets=[target(1), target(2, agent_id=second_agent)],
    )
    assert collect_sorted_rows(floor.run(double_credit_clawback)) == [
        ("x000002", date(2025, 6, 1), 2, 1, 30, 10, -20)
    ]


def test_uncredited_sales_on_same_order_line_do_not_trigger_clawback(floor):
    failed_sale = make_sale(1, connect_rec_id="dropped")
    missing_key_sale = make_sale(2, ffh_order_id="F1", sold_phone_num=None)
    valid_sale = make_sale(3, "2025-06-12", ffh_order_id="F1", orig_agent_id="X000002")
    floor.deliver(
        sales_current=[failed_sale, missing_key_sale, valid_sale],
        agent_targets=[target(1), target(2, agent_id="X000002")],
    )
    assert floor.run(double_credit_clawback).count() == 0


def test_leaderboard_ranks_ties_equally_and_shows_previous_rank_outside_top_n(floor):
    agents_by_day = {"2025-05-10": "1112223", "2025-06-10": "3344412"}
    sales = [
        (day, f"X00000{agent}")
        for day, agents in agents_by_day.items()
        for agent in agents
    ]
    floor.deliver(
        sales_current=[
            make_sale(n, day, orig_agent_id=agent)
            for n, (day, agent) in enumerate(sales)
        ]
    )
    leaderboard = collect_sorted_rows(
        floor.run(agent_leaderboard, places=2),
        "month",
        "place",
        "agent",
        "previous_place",
    )
    assert [(month.month, *ranking) for month, *ranking in leaderboard] == [
        (5, 1, "x000001", None),
        (5, 1, "x000002", None),
        (6, 1, "x000004", None),
        (6, 2, "x000003", 3),
    ]


def test_outlier_detection_uses_lower_median_of_recent_days(floor):
    daily_counts = {
        "04-01": 2,
        "05-01": 2,
        "05-02": 2,
        "05-03": 3,
        "05-04": 30,
        "05-05": 8,
        "05-27": 9,
        "05-28": 9,
    }
    sale_days = [day for day, count in daily_counts.items() for _ in range(count)]
    floor.deliver(
        sales_current=[make_sale(n, f"2025-{day}") for n, day in enumerate(sale_days)]
    )
    outliers = collect_sorted_rows(
        floor.run(agent_day_outliers), "data_dt", "history_days", "usual_sales", "ratio"
    )
    assert outliers == [(date(2025, 5, 27), 6, 2, 4.5)]
