"""Test the operators against brute-force results and on skewed data with a third of all rows on one key."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    date_add,
    grouping_id,
    input_file_name,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from dialmart.functions.dates import date_range
from dialmart.operators import graphs
from dialmart.operators.graphs import (
    connected_components,
    transitive_closure,
    aggregate_descendants,
)
from dialmart.operators.joins import flag_matches, skew_join
from dialmart.operators.quantiles import nth_time
from dialmart.operators.rollups import rollup_with_distinct
from dialmart.operators.rows import (
    REPEAT_BLOCK_SIZE,
    split_copies_into_blocks,
    assign_sequential_ids,
    repeat_rows,
    top_n_per_key,
)
from dialmart.operators.versions import (
    END,
    START,
    build_timeline,
    join_all_versions_as_of,
    join_version_as_of,
)
from dialmart.session import materialize, scoped_settings
from dialmart.sources.warehouse import Warehouse
from tests.support import (
    assert_dataframe_equal,
    get_final_plan,
    sum_plan_metric,
    max_operator_output_rows,
    get_physical_plan,
    collect_sorted_rows,
)

# Lower Spark's size thresholds so that a few thousand rows are planned like billions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 60,000 rows, a third of which have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(60_000, numPartitions=16).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_join_matches_standard_join(spark, how):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key bigint, own string"
    )
    right_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, "z"), (None, "n")], "key int, theirs string"
    )
    assert collect_sorted_rows(
        skew_join(left_df, right_df, "key", how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_null_safe_join_is_opt_in_and_flag_matches_preserves_row_count(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    assert collect_sorted_rows(skew_join(df, df, "key", "semi", nulls_match=True)) == [
        (None,),
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(flag_matches(df, df, "key", "known")) == [
        (None, False),
        (1, True),
        (1, True),
    ]


def test_skew_join_splits_hot_key_unlike_standard_join(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    with scoped_settings(spark, LARGE_DATA_CONF):
        assert largest_task_share(skewed.join(counts_df, "key", "left")) > 0.33
        assert largest_task_share(skew_join(skewed, counts_df, "key")) < 0.05
        assert "skew=true" in get_final_plan(skew_join(skewed, counts_df, "key"))


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_key(skewed, ["key"], [asc("payload")], 3, "rank")
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]
    hot_key_df = skewed.filter("key = 0")
    assert (
        collect_sorted_rows(top_df.filter("key = 0"), "payload")
        == collect_sorted_rows(hot_key_df, "payload")[:3]
    )


def test_repeat_counts_are_exact_across_block_boundaries(spark):
    counts = [1, 2, REPEAT_BLOCK_SIZE, REPEAT_BLOCK_SIZE + 1, 3 * REPEAT_BLOCK_SIZE - 1]
    df = spark.createDataFrame(
        [(count, count) for count in counts], "id bigint, copies bigint"
    )
    repeated_df = repeat_rows(split_copies_into_blocks(df, "copies", "block"), "copies")
    assert collect_sorted_rows(repeated_df.groupBy("id").count()) == [
        (count, count) for count in counts
    ]


def test_copies_of_one_row_are_distributed_across_write_tasks(spark, sandbox):
    blocks_df = split_copies_into_blocks(
        spark.range(1).withColumn("copies", lit(40 * REPEAT_BLOCK_SIZE)),
        "copies",
        "block",
    )
    table = sandbox.warehouse.table("copies", cluster_by="id")
    with scoped_settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        table.replace_unfolded(blocks_df, "block", lambda df: repeat_rows(df, "copies"))
    rows_per_file = [
        count
        for _, count in collect_sorted_rows(
            table.read().groupBy(input_file_name()).count()
        )
    ]
    assert sum(rows_per_file) == 40 * REPEAT_BLOCK_SIZE and max(
        rows_per_file
    ) < 0.2 * sum(rows_per_file)


def test_sequential_ids_are_contiguous_and_independent_of_partitioning(spark):
    results = [
        collect_sorted_rows(
            assign_sequential_ids(
                spark.range(500, numPartitions=n), "id", "n", after=2**40
            )
        )
        for n in (1, 7)
    ]
    assert results[0] == results[1]
    assert sorted(row_id - 2**40 for _, row_id in results[0]) == list(range(1, 501))


def test_rollup_matches_cube_with_distinct_counts(skewed):
    df = skewed.select(
        *[nullif(pmod("payload", lit(n)), lit(0)).alias(f"d{n}") for n in (3, 5)], "key"
    )
    cube_df = df.cube("d3", "d5").agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("key").alias("sum"),
        count_distinct("key").alias("keys"),
    )
    rollup_df = rollup_with_distinct(
        df, ["d3", "d5"], range(4), {"sum": col("key")}, {"keys": "key"}
    )
    assert_dataframe_equal(rollup_df, cube_df.toArrow())


def test_rollup_peak_memory_does_not_grow_with_grouping_sets(spark):
    dimensions = {f"d{n}": col("id") % n for n in (2, 3, 5, 7)}
    df = spark.range(100_000, numPartitions=2).withColumns(dimensions)

    def measure_peak_memory(grouping_ids: range) -> int:
        rollup_df = rollup_with_distinct(
            df, list(dimensions), grouping_ids, {"rows": lit(1)}, {"ids": "id"}
        )
        return sum_plan_metric(rollup_df, "peakMemory")

    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert measure_peak_memory(range(16)) < 1.2 * measure_peak_memory(range(2))


def test_nth_time_matches_full_sort(spark):
    rng = random.Random(1)
    times = sorted(
        datetime(2025, 1, 1) + timedelta(seconds=10 * rng.randrange(30))
        for _ in range(40)
    )
    events_df = spark.createDataFrame(
        [(n, time) for n in range(1, 42) for time in times], "n int, time timestamp_ntz"
    )
    expected = [(n, 40, time) for n, time in enumerate([*times, None], start=1)]
    assert collect_sorted_rows(nth_time(events_df, ["n"], "time", "n")) == expected


def test_as_of_join_selects_active_version_with_latest_start(spark, messy, messy_rows):
    days = date_range(date(2024, 6, 1), date(2025, 11, 1))
    versions = [
        row
        for row in messy_rows["agent_roster_scd"]
        if row["agent_id"] == "X000100" and row[START] and row[END]
    ]
    active_by_day = {
        day: [
            (v[START], v["agent_roster_key"])
            for v in versions
            if v[START] <= day < v[END]
        ]
        for day in days
    }
    expected = [
        (day, len(active), max(active)[1]) if active else (day, None, None)
        for day, active in active_by_day.items()
    ]
    df = spark.createDataFrame(
        [("x000100", day) for day in days], "person string, data_dt date"
    )
    joined_df = join_version_as_of(
        df, Warehouse(spark, messy).source("agent_roster_scd"), "agent_roster_key"
    )
    assert (
        collect_sorted_rows(joined_df, "data_dt", "versions", "agent_roster_key")
        == expected
    )


def test_timeline_avoids_quadratic_join_of_open_versions(spark):
    start = date_add(lit(date(2015, 1, 1)), col("id").cast("int"))
    versions_df = spark.range(2000).select(lit("x"), "id", start, lit(date(9999, 1, 1)))
    timeline_df = build_timeline(
        versions_df.toDF("person", "agent_roster_key", START, END), "agent_roster_key"
    )
    assert max_operator_output_rows(timeline_df) < 2000 * 70
    assert collect_sorted_rows(timeline_df, "agent_roster_key", "versions") == [
        (key, key + 1) for key in range(2000)
    ]


def test_as_of_join_splits_hot_roster_key_without_losing_rows(spark, skewed):
    start, end = date(2025, 1, 1), date(2025, 2, 1)
    roster_df = skewed.select(
        col("key").cast("string"), "payload", lit(start), lit(end)
    )
    roster_df = roster_df.toDF("agent_id", "agent_roster_key", START, END)
    df = spark.createDataFrame(
        [(None, start), ("0", start), ("0", end), ("1", start)],
        "person string, data_dt date",
    )
    with scoped_settings(spark, LARGE_DATA_CONF):
        joined_df = join_all_versions_as_of(df, roster_df)
        assert largest_task_share(joined_df) < 0.1
    counts_df = joined_df.groupBy("person", "data_dt").agg(
        F.count("*"), F.count("agent_roster_key")
    )
    assert [row[2:] for row in collect_sorted_rows(counts_df)] == [
        (1, 0),
        (20_000, 20_000),
        (1, 0),
        (1, 1),
    ]


def test_transitive_closure_matches_traversal_of_deep_chains_and_cycles(spark):
    chain = {n: n + 1 for n in range(40)}
    cycle = {100 + n: 100 + (n + 1) % 7 for n in range(7)}
    parents = {**chain, **cycle, 200: 201, 201: 103, 300: 300, 301: 300}
    expected = []
    for person in parents:
        path = [person]
        while path[-1] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (person, superior, depth) for depth, superior in enumerate(path) if depth
        ]
    edges_df = spark.createDataFrame(list(parents.items()), "person int, superior int")
    assert collect_sorted_rows(transitive_closure(edges_df)) == sorted(expected)


def test_aggregate_descendants_matches_traversal_of_random_graphs_with_cycles(spark):
    rng = random.Random(2)
    edges = []
    expected = defaultdict(list)
    for firm in range(30):
        parents = {person: rng.randrange(22) for person in range(20)}
        for person, superior in parents.items():
            value, path = rng.choice([None, 0, 3, 10]), [person]
            edges.append((firm, person, superior, value))
            while path[-1] in parents and parents[path[-1]] not in path:
                path.append(parents[path[-1]])
                expected[firm, path[-1]].append((value or 0, len(path) - 1))
    actual_df = aggregate_descendants(
        spark.createDataFrame(edges, "firm int, person int, superior int, value int"),
        ["firm"],
    )
    assert collect_sorted_rows(actual_df) == [
        (
            *ancestor_key,
            len(descendants),
            sum(value for value, _ in descendants),
            max(depth for _, depth in descendants),
        )
        for ancestor_key, descendants in sorted(expected.items())
    ]


def test_deep_chain_aggregation_materializes_one_row_per_person_per_iteration(
    spark, monkeypatch
):
    row_counts, depth = [], 1000

    def materialize_and_count(df: DataFrame) -> DataFrame:
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_and_count)
    chain_df = spark.range(depth).selectExpr(
        "id AS person", "id + 1 AS superior", "2 AS value"
    )
    assert collect_sorted_rows(aggregate_descendants(chain_df)) == [
        (n, n, 2 * n, n) for n in range(1, depth + 1)
    ]
    assert max(row_counts) == depth and len(row_counts) <= depth.bit_length() + 3


def test_connected_components_are_found_across_partitions(spark):
    rng = random.Random(1)
    chain = range(3000)
    star = range(10_000, 13_000)
    random_nodes = rng.sample(range(-(10**15), 0), 1000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((11_500, leaf) for leaf in star),
        *(
            (node, rng.choice(random_nodes[:i]))
            for i, node in enumerate(random_nodes)
            if i
            for _ in range(3)
        ),
        *[(20_000, 20_001), (20_001, 20_000), (30_000, 30_000), (30_001, None)],
    ]
    components = defaultdict(list)
    with scoped_settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": 8}):
        for node, root in collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
        ):
            components[root].append(node)
    assert sorted(components.values()) == [
        sorted(random_nodes),
        list(chain),
        list(star),
        [20_000, 20_001],
    ]
