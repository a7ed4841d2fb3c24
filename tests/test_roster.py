"""Test merging staff changes into the SCD Type 2 roster."""

from datetime import date

from dialmart import Warehouse
from dialmart.operators.versions import END, START
from dialmart.plans.roster.merge import (
    merge_roster,
    roster_scd2_merge,
    get_latest_changes,
)
from dialmart.rules import OPEN_END_DATE
from dialmart.session import materialize
from tests.records import MANAGER, SUPERVISOR, change, version
from tests.support import collect_sorted_rows, stopped_before_commit

MARCH, APRIL, MAY, JUNE = (date(2025, month, 1) for month in (3, 4, 5, 6))


def test_backdated_change_rewrites_history_from_effective_date(sandbox):
    sandbox.deliver(
        agent_roster_scd=[
            version(1, MARCH, MAY),
            version(2, MAY),
            version(30, MARCH, agent_id=SUPERVISOR, first_name="Bo", sup_id=MANAGER),
        ],
        roster_changes=[
            change(1, APRIL, location="West"),
            change(2, APRIL, agent_id="x000001"),
            change(3, JUNE, change_type="leave"),
            change(4, None),
            change(5, APRIL, agent_id=None),
        ],
    )
    assert collect_sorted_rows(
        sandbox.run(roster_scd2_merge), "old_key", "change_id", "location", START, END
    ) == [
        (None, 2, "South", APRIL, JUNE),
        (1, None, "North", MARCH, APRIL),
        (30, None, "North", MARCH, OPEN_END_DATE),
    ]
    new_version_df = sandbox.stored("roster_merged").filter("change_id = 2")
    assert collect_sorted_rows(
        new_version_df, "agent_roster_key", "first_name", "sup_first_name", "mgr_id"
    ) == [(31, "Ana", "Bo", MANAGER)]
    ignored = collect_sorted_rows(
        sandbox.stored("roster_changes_ignored"), "change_id", "reason"
    )
    assert ignored == [(1, "superseded"), (4, "no_date"), (5, "no_agent")]

    sandbox.deliver(roster_changes=[change(6, MARCH)])
    with stopped_before_commit("roster_merged"):
        sandbox.run(roster_scd2_merge)
    assert collect_sorted_rows(sandbox.stored("roster_merged"), "agent_roster_key") == [
        (1,),
        (30,),
        (31,),
    ]


def test_roster_merge_is_idempotent(spark, messy):
    warehouse = Warehouse(spark, messy)
    latest_changes_df = materialize(
        get_latest_changes(warehouse.source("roster_changes"))
    )
    merged_df = materialize(
        merge_roster(warehouse.source("agent_roster_scd"), latest_changes_df)
    )
    keys = collect_sorted_rows(merged_df, "agent_roster_key")
    assert len(set(keys)) == len(keys)
    assert collect_sorted_rows(
        merge_roster(merged_df, latest_changes_df)
    ) == collect_sorted_rows(merged_df)
