"""Evaluate the models on holdout dates and check for data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from dialmart.definitions import build_sql_definition
from dialmart.functions.dates import date_range, shift_month
from dialmart.plans.incentives.commission import commission_monthly
from dialmart.plans.models.cancellation import early_cancellation_model
from dialmart.plans.models.conversion import (
    agent_conversion_scorecard,
    call_conversion_model,
)
from dialmart.plans.models.forecast import forecast_products, sales_forecast_daily
from dialmart.plans.models.propensity import attach_propensity_model
from dialmart.plans.models.recommendations import next_product_recommendations
from dialmart.plans.models.segments import MEASURES, agent_segments
from dialmart.plans.models.target_costing import target_plan_costing
from dialmart.plans.models.target_setting import dynamic_target_setting
from dialmart.rules import HOLDOUT_START
from tests.records import (
    AGENT,
    SUPERVISOR,
    leg,
    product,
    make_sale,
    target,
    tier,
    version,
)
from tests.support import (
    assert_dataframe_equal,
    run_sql_definition,
    collect_sorted_rows,
    run_sql,
)

MODELS = [
    call_conversion_model,
    attach_propensity_model,
    sales_forecast_daily,
    agent_segments,
    next_product_recommendations,
    dynamic_target_setting,
    target_plan_costing,
    early_cancellation_model,
]


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def get_products_by_account(
    source_dir: str, later: bool = False
) -> dict[int, set[int]]:
    activations = run_sql_definition(source_dir, "sales_activations").to_pandas()
    period_activations = activations[(activations.data_dt >= HOLDOUT_START) == later]
    return period_activations.groupby("sold_ban").css_product_id.agg(set).to_dict()


@pytest.mark.side_by_side
@pytest.mark.parametrize("model", MODELS)
def test_models_return_no_rows_for_empty_input(spark, empty, model):
    assert model(spark, empty).count() == 0


@pytest.mark.side_by_side
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    ("model", "examples", "day", "label", "bar"),
    [
        (call_conversion_model, "labelled_calls", "call_day", "converted", 0.9),
        (attach_propensity_model, "labelled_baskets", "data_dt", "attached", 0.97),
    ],
)
def test_classifiers_beat_base_rate_log_loss_on_holdout(
    spark, data_dir, scale, model, examples, day, label, bar
):
    source_dir = str(data_dir / scale)
    labelled = run_sql_definition(source_dir, examples).to_pandas()
    base_rate = labelled[labelled[day] < HOLDOUT_START][label].mean()
    scored = model(spark, source_dir).toArrow().to_pandas()
    assert log_loss(scored[label], scored.probability) <= bar * log_loss(
        scored[label], base_rate
    )


@pytest.mark.parametrize(
    ("model", "examples", "day"),
    [
        (call_conversion_model, "labelled_calls", "call_day"),
        (attach_propensity_model, "labelled_baskets", "data_dt"),
    ],
)
def test_each_holdout_example_is_scored_once_despite_missing_features(
    spark, messy, model, examples, day
):
    scored_df = model(spark, messy)
    holdout = run_sql(
        messy,
        f"FROM ({build_sql_definition(examples)}) WHERE {day} >= '{HOLDOUT_START}'",
    )
    assert_dataframe_equal(scored_df.drop("probability"), holdout)
    assert all(
        0 < probability < 1
        for (probability,) in collect_sorted_rows(scored_df, "probability")
    )


def test_conversion_ignores_release_codes_and_holdout_sales(
    spark, messy, messy_rows, sandbox
):
    before = dict(
        collect_sorted_rows(
            call_conversion_model(spark, messy), "connect_rec_id", "probability"
        )
    )
    sandbox.deliver(
        agent_roster_scd=messy_rows["agent_roster_scd"],
        calls_current=[
            {**row, "call_release_code": None} for row in messy_rows["calls_current"]
        ],
        sales_current=[
            row
            for row in messy_rows["sales_current"]
            if row["connect_rec_id"] not in before
        ],
    )
    after = dict(
        collect_sorted_rows(
            sandbox.run(call_conversion_model), "connect_rec_id", "probability"
        )
    )
    assert after == pytest.approx(before, abs=1e-4)


def test_scorecard_separates_high_and_low_performers_on_identical_calls(sandbox):
    shifts = [
        (7, "X000001", range(200)),
        (8, "X000002", range(200, 300)),
        (8, None, range(300, 400)),
    ]
    sandbox.deliver(
        calls_current=[
            leg(
                connect_rec_id=f"C{call}",
                agent_id=agent,
                call_start=datetime(2025, month, 1),
            )
            for month, agent, calls in shifts * 2
            for call in calls
        ],
        sales_current=[
            make_sale(call, connect_rec_id=f"C{call}")
            for call in (*range(100, 270), *range(360, 400))
        ],
    )
    assert collect_sorted_rows(sandbox.run(agent_conversion_scorecard)) == [
        (HOLDOUT_START, None, 100, 40, pytest.approx(50), pytest.approx(-2)),
        (HOLDOUT_START, "x000002", 100, 70, pytest.approx(50), pytest.approx(4)),
    ]


def test_propensity_ignores_holdout_add_ons(sandbox):
    core_sales = [
        make_sale(n, "2025-07-10" if n < 30 else "2025-08-10", sold_ban=n)
        for n in range(40)
    ]
    add_ons = [{**sale, "css_product_id": "2"} for sale in core_sales]
    sandbox.deliver(
        sales_current=core_sales + add_ons[:10],
        calls_current=[leg()],
        product_file=[product(), product(2, core_sale=0)],
    )
    before = collect_sorted_rows(
        sandbox.run(attach_propensity_model), "attached", "probability"
    )
    sandbox.deliver(sales_current=add_ons[30:])
    after = collect_sorted_rows(
        sandbox.run(attach_propensity_model), "attached", "probability"
    )
    assert before == [(0, pytest.approx(1 / 3, abs=0.02))] * 10
    assert after == [(1, pytest.approx(probability)) for _, probability in before]


@pytest.mark.side_by_side
@pytest.mark.parametrize(("scale", "bar"), [("sf0.01", 1.1), ("sf0.1", 0.85)])
def test_forecast_error_meets_threshold_against_four_week_mean(
    spark, data_dir, scale, bar
):
    rows = sales_forecast_daily(spark, str(data_dir / scale)).toArrow().to_pandas()
    assert ((rows.forecast - rows.actual) ** 2).sum() <= bar * (
        (rows.baseline - rows.actual) ** 2
    ).sum()


def test_forecast_covers_every_product_and_day(spark, messy):
    forecast_df = sales_forecast_daily(spark, messy)
    assert_dataframe_equal(
        forecast_df.drop("forecast"), run_sql_definition(messy, "forecast_baselines")
    )
    assert all(
        0 <= value < np.inf for (value,) in collect_sorted_rows(forecast_df, "forecast")
    )


def test_forecast_captures_trend_weekly_seasonality_and_closures_without_leakage(spark):
    start = date(2024, 1, 1)
    train_end = date(2025, 6, 20)

    def simulate_sales(day: date) -> int:
        return (
            0
            if (day.month, day.day) == (7, 1)
            else (100 + (day - start).days) * (1 if day.weekday() > 4 else 3)
        )

    days = date_range(start, train_end + timedelta(days=28))
    rows = [
        (scale, day, scale * simulate_sales(day) if day <= train_end else 10**6)
        for day in days
        for scale in (1, 4)
    ]
    series_df = spark.createDataFrame(
        rows, "css_product_id bigint, data_dt date, count bigint"
    )
    forecast = collect_sorted_rows(
        forecast_products(series_df, train_end), "css_product_id", "data_dt", "forecast"
    )
    assert forecast == [
        (scale, day, pytest.approx(scale * simulate_sales(day)))
        for scale in (1, 4)
        for day in days[-28:]
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_converge_with_lower_inertia_than_conversion_quartiles(
    spark, data_dir, scale
):
    agents = agent_segments(spark, str(data_dir / scale)).toArrow().to_pandas()
    agents = agents.sort_values(["conversion", "agent"], ignore_index=True)
    features = agents[list(MEASURES)].apply(
        lambda measure: (measure - measure.mean()) / measure.std(ddof=0)
    )

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(agents.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.conversion.is_monotonic_increasing
    assert np.mean(nearest_centroid == agents.segment) >= 0.95
    assert compute_inertia(agents.segment) <= compute_inertia(
        agents.index * 4 // len(agents)
    )


def test_segmentation_preserves_agent_profiles(spark, messy):
    assert_dataframe_equal(
        agent_segments(spark, messy).drop("segment"),
        run_sql_definition(messy, "agent_profiles"),
    )


@pytest.mark.parametrize("profiles", [1, 3])
def test_segments_are_non_empty_and_homogeneous_with_few_distinct_profiles(
    sandbox, profiles
):
    calls = [
        leg(
            connect_rec_id=f"C{call}",
            agent_id=f"X{agent:06d}",
            talk_seconds=100 * (agent % profiles),
        )
        for agent in range(24)
        for call in range(20)
    ]
    sandbox.deliver(calls_current=calls)
    segment_profiles = set(
        collect_sorted_rows(sandbox.run(agent_segments), "segment", "avg_talk")
    )
    assert sorted(segment for segment, _ in segment_profiles) == [0, 1, 2, 3]


@pytest.mark.side_by_side
@pytest.mark.parametrize(("scale", "bar"), [("sf0.01", 0.8), ("sf0.1", 1.05)])
def test_recommendation_hit_rate_meets_threshold_against_popularity_baseline(
    spark, data_dir, scale, bar
):
    source_dir = str(data_dir / scale)
    owned = get_products_by_account(source_dir)
    purchases = {
        ban: new - owned[ban]
        for ban, new in get_products_by_account(source_dir, later=True).items()
        if ban in owned
    }
    owner_counts = pd.Series(
        [item for items in owned.values() for item in items]
    ).value_counts()
    best_sellers = sorted(
        owner_counts.index, key=lambda item: (-owner_counts[item], item)
    )
    recommendations = (
        next_product_recommendations(spark, source_dir).toArrow().to_pandas()
    )
    recommended_by_account = recommendations.groupby("sold_ban").css_product_id.agg(set)
    hits = sum(
        not new.isdisjoint(recommended_by_account[ban])
        for ban, new in purchases.items()
    )
    baseline_hits = sum(
        not new.isdisjoint(
            [item for item in best_sellers if item not in owned[ban]][:3]
        )
        for ban, new in purchases.items()
    )
    assert hits >= bar * baseline_hits


def test_recommendations_match_brute_force_ranking(spark, messy):
    owned = get_products_by_account(messy)
    owners = {
        item: {ban for ban in owned if item in owned[ban]}
        for item in set().union(*owned.values())
    }

    def rank_candidates(items: set[int]) -> list[int]:
        scores = {
            new: sum(len(owners[new] & owners[old]) / len(owners[old]) for old in items)
            for new in owners
        }
        return sorted(
            owners.keys() - items,
            key=lambda new: (-round(scores[new], 9), -len(owners[new]), new),
        )

    expected = [
        (ban, rank, item)
        for ban in sorted(owned)
        for rank, item in enumerate(rank_candidates(owned[ban])[:3], 1)
    ]
    assert len(expected) < 3 * len(owned)
    assert collect_sorted_rows(next_product_recommendations(spark, messy)) == expected


def test_recommendations_scale_to_large_product_catalog(sandbox):
    sales = [
        make_sale(number, css_product_id=str(number), sold_ban=number)
        for number in range(5000)
    ]
    sales += [make_sale(9000, css_product_id="4999", sold_ban=7)]
    sandbox.deliver(
        sales_current=sales,
        calls_current=[leg()],
        product_file=[product(n) for n in range(5000)],
    )
    recommendations = collect_sorted_rows(sandbox.run(next_product_recommendations))
    assert len(recommendations) == 3 * 5000
    assert [item for ban, _, item in recommendations if ban in (0, 7, 4999)] == [
        4999,
        1,
        2,
        0,
        1,
        2,
        7,
        0,
        1,
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(("scale", "bar"), [("sf0.01", 1.02), ("sf0.1", 0.98)])
def test_cancellation_log_loss_meets_threshold_against_base_rate(
    spark, data_dir, scale, bar
):
    core = (
        run_sql_definition(str(data_dir / scale), "activation_lifecycle")
        .to_pandas()
        .query("core_sale == 1")
    )
    labels = (core.days_active <= 30).astype(int)
    scored = (
        early_cancellation_model(spark, str(data_dir / scale)).toArrow().to_pandas()
    )
    is_holdout = core.data_dt >= HOLDOUT_START
    assert dict(zip(scored.core_sales_id, scored.cancelled_early)) == dict(
        zip(core.core_sales_id[is_holdout], labels[is_holdout])
    )
    base_rate = labels[core.data_dt < date(2025, 7, 1)].mean()
    assert log_loss(scored.cancelled_early, scored.probability) <= bar * log_loss(
        scored.cancelled_early, base_rate
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("month", [date(2025, 8, 1), date(2025, 9, 1)], ids=str)
def test_proposed_targets_have_lower_mae_than_previous_month_baseline(
    spark, large_sample, month
):
    proposals = (
        dynamic_target_setting(spark, large_sample, month=month)
        .toArrow()
        .to_pandas()
        .set_index("agent")
    )
    core = (
        run_sql_definition(large_sample, "monthly_activations")
        .to_pandas()
        .query("core_sale == 1")
    )
    monthly_sales = pd.crosstab(core.agent, core.month).reindex(
        proposals.index, fill_value=0
    )
    actual = monthly_sales[month]
    baseline = monthly_sales[shift_month(month, -1)]
    assert (proposals.core_target - actual).abs().mean() < (
        baseline - actual
    ).abs().mean()
    assert proposals.core_target.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_proposals_cover_active_agents_and_new_hires_and_feed_commission_run(sandbox):
    new_hire, former_agent = "X000002", "X000003"
    sandbox.deliver(
        sales_current=[
            make_sale(n, str(day))
            for n, day in enumerate(date_range(date(2025, 7, 1), date(2025, 10, 5)))
        ],
        calls_current=[leg()],
        product_file=[product()],
        agent_targets=[target(7)],
        commission_tiers=[tier()],
        agent_roster_scd=[
            version(1),
            version(2, start=date(2025, 10, 22), agent_id=new_hire),
            version(3, end=date(2025, 10, 1), agent_id=former_agent),
            version(4, agent_id=SUPERVISOR, sup_id=None),
            version(5, agent_id="SYS"),
            version(6, start=None, agent_id=None),
        ],
    )
    proposals_df = sandbox.run(dynamic_target_setting)
    assert collect_sorted_rows(
        proposals_df, "agent", "core_target", "previous_target"
    ) == [("x000001", 31, 2), ("x000002", 10, None)]

    new_targets_df = sandbox.stored("proposed_agent_targets")
    assert collect_sorted_rows(new_targets_df, "agent_id", "pay_plan") == [
        (AGENT, "standard"),
        (new_hire, "ramp"),
    ]
    assert collect_sorted_rows(new_targets_df, "target_id") == [(8,), (9,)]
    commission_df = sandbox.run(
        commission_monthly, inputs={"agent_targets": "proposed_agent_targets"}
    )
    assert collect_sorted_rows(commission_df, "agent", "core_target", "commission") == [
        ("x000001", 31, 50),
        ("x000002", 10, 0),
    ]


def test_costing_prices_proposals_without_writing_commission_statements(sandbox):
    september = date(2025, 9, 1)
    sandbox.deliver(
        sales_current=[
            make_sale(n, str(day))
            for n, day in enumerate(date_range(date(2025, 6, 1), date(2025, 9, 20)))
        ],
        calls_current=[leg()],
        product_file=[product()],
        agent_targets=[
            target(target_month=september - timedelta(days=1)),
            target(2, target_month=september),
        ],
        commission_tiers=[tier(1, 0, 100, "10.00"), tier(2, 100, None, "15.00")],
        agent_roster_scd=[version()],
    )
    costs = collect_sorted_rows(sandbox.run(target_plan_costing))
    assert costs == [("x000001", september, "standard", 30, 20, 1, 200, 2, 300, -100)]
    assert not sandbox.warehouse.table("commission_statements").exists()
