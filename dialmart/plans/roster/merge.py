"""Merge hires, transfers and departures into the SCD Type 2 roster.

Changes replace an agent's history from their earliest effective date onwards: existing versions are
truncated at that date, and each change other than a departure is valid until the next change.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lead,
    least,
    lit,
    lower,
    struct,
    when,
)

from dialmart.operators.joins import skew_join
from dialmart.operators.rows import first_per_key, assign_sequential_ids
from dialmart.operators.versions import END, START, latest_version_value
from dialmart.rules import OPEN_END_DATE
from dialmart.session import materialize
from dialmart.sources.schemas import SCHEMAS
from dialmart.sources.warehouse import Warehouse

COLUMNS = (*SCHEMAS["agent_roster_scd"].names, "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per agent and effective date, with its validity interval."""
    valid_changes = changes.dropna(subset=["agent_id", "effective_date"]).withColumn(
        "person", lower("agent_id")
    )
    latest_changes = first_per_key(
        valid_changes, ["person", "effective_date"], [desc("change_id")]
    )
    next_date = lead("effective_date").over(
        Window.partitionBy("person").orderBy("effective_date")
    )
    return latest_changes.withColumn(
        END, coalesce(next_date, lit(OPEN_END_DATE))
    ).withColumnRenamed("effective_date", START)


def get_ignored_changes(changes: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return invalid or superseded changes, with the `reason` each was ignored."""
    reason = (
        when(col("agent_id").isNull(), "no_agent")
        .when(col("effective_date").isNull(), "no_date")
        .otherwise("superseded")
    )
    return skew_join(
        changes, latest_changes.select("change_id"), "change_id", "anti"
    ).withColumn("reason", reason)


def merge_roster(roster: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply `latest_changes` to the roster; each version created from a change carries its `change_id`.

    The result can be the target of a later merge. Previously merged changes keep their roster keys.
    """
    if "change_id" not in roster.columns:
        roster = roster.withColumn("change_id", lit(None).cast("bigint"))
    cutoffs = latest_changes.groupBy("person").agg(F.min(START).alias("cut"))
    retained_versions = (
        skew_join(roster.withColumn("person", lower("agent_id")), cutoffs, "person")
        .filter(coalesce(col(START) < col("cut"), lit(True)))
        .withColumn(END, least(END, "cut"))
    )
    new_versions = latest_changes.filter(~col("change_type").eqNullSafe("leave"))
    max_key = roster.agg(F.max("agent_roster_key")).first()[0] or 0
    new_versions = assign_sequential_ids(
        new_versions, "change_id", "new_key", after=max_key
    )
    new_versions = skew_join(
        new_versions, roster.select("change_id", "agent_roster_key"), "change_id"
    )
    new_versions = new_versions.withColumn(
        "agent_roster_key", coalesce("agent_roster_key", "new_key")
    )
    new_versions = _fill_missing_attributes(
        _with_service_start(new_versions, retained_versions), roster
    )
    return retained_versions.select(*COLUMNS).unionByName(new_versions.select(*COLUMNS))


def _with_service_start(
    new_versions: DataFrame, retained_versions: DataFrame
) -> DataFrame:
    """Add `served_from` per person and program: the latest retained `lob_start_dt`, else the first new version's start."""
    join_keys = ["person", "program"]
    service_starts = retained_versions.groupBy(*join_keys).agg(
        F.max("lob_start_dt").alias("served_from")
    )
    served_from = coalesce(
        "served_from", F.min(START).over(Window.partitionBy(*join_keys))
    )
    return skew_join(
        new_versions, service_starts, join_keys, nulls_match=True
    ).withColumn("served_from", served_from)


def _fill_missing_attributes(new_versions: DataFrame, roster: DataFrame) -> DataFrame:
    """Fill attributes missing from a change using the latest versions of the agent and their supervisor.

    The manager is the supervisor's supervisor. Versions already in the roster keep their existing attributes.
    """
    attributes = (
        "first_name",
        "last_name",
        "sup_id",
        "sup_first_name",
        "sup_last_name",
    )
    lookup = roster.groupBy(lower("agent_id")).agg(
        latest_version_value(struct(*attributes))
    )
    agent, supervisor = col("own"), col("lead")
    derived = {
        "first_name": agent.first_name,
        "last_name": agent.last_name,
        "sup_first_name": supervisor.first_name,
        "sup_last_name": supervisor.last_name,
        "mgr_id": supervisor.sup_id,
        "mgr_first_name": supervisor.sup_first_name,
        "mgr_last_name": supervisor.sup_last_name,
        "lob_start_dt": col("served_from"),
    }
    enriched = skew_join(new_versions, lookup.toDF("person", "own"), "person")
    enriched = skew_join(
        enriched.withColumn("supervisor", lower("sup_id")),
        lookup.toDF("supervisor", "lead"),
        "supervisor",
    )
    enriched = skew_join(
        enriched,
        roster.select("change_id", struct(*derived).alias("before")),
        "change_id",
    )
    existing = col("before")
    return enriched.withColumns(
        {
            name: when(existing.isNull(), value).otherwise(existing[name])
            for name, value in derived.items()
        }
    )


def roster_scd2_merge(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Merge all recorded changes into the roster, write it to `roster_merged` and return its history.

    Ignored changes are written to `roster_changes_ignored`. In the result, versions from the
    original roster have an `old_key` and versions created from a change have a `change_id`.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    changes = warehouse.source("roster_changes")
    latest_changes = materialize(get_latest_changes(changes))
    warehouse.table("roster_changes_ignored").replace(
        get_ignored_changes(changes, latest_changes)
    )
    merged = warehouse.table("roster_merged").replace(
        merge_roster(warehouse.source("agent_roster_scd"), latest_changes)
    )
    return merged.read().select(
        when(col("change_id").isNull(), col("agent_roster_key")).alias("old_key"),
        "change_id",
        lower("agent_id").alias("agent"),
        "sup_id",
        "program",
        "location",
        START,
        END,
    )
