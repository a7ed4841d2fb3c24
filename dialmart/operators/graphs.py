"""Hierarchy traversal and connected components, in a number of iterations logarithmic in the path length."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    struct,
    transform,
    xxhash64,
)

from dialmart.functions.measures import zero_if_null
from dialmart.operators.joins import skew_join
from dialmart.session import materialize


def transitive_closure(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Pair each `person` with every direct or indirect `superior`, with the shortest path length as `depth`.

    `links` must have at most one superior per person and `scope`. Each iteration doubles the depth
    covered by joining the longest paths to the paths that start at their endpoints. The iteration
    also terminates on cycles, and self-pairs are excluded.
    """
    is_not_self = col("person") != col("superior")
    paths = new_paths = materialize(
        links.filter(is_not_self).select(
            *scope, "person", "superior", lit(1).alias("depth")
        )
    )
    hops = 1
    while not (frontier := new_paths.filter(col("depth") == hops)).isEmpty():
        endpoints = frontier.select(*scope, "person", col("superior").alias("via"))
        extended = skew_join(
            endpoints,
            paths.withColumnRenamed("person", "via"),
            [*scope, "via"],
            "inner",
        ).filter(is_not_self)
        unseen = skew_join(
            extended, paths.drop("depth"), [*scope, "person", "superior"], "anti"
        )
        new_paths = materialize(
            unseen.select(
                *scope, "person", "superior", (col("depth") + hops).alias("depth")
            )
        )
        paths = paths.unionByName(new_paths)
        hops = 2 * hops
    return paths


def aggregate_descendants(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate the descendants of each `superior`: count (`people`), sum of `value` (`total`), max depth (`levels`).

    Equivalent to aggregating `transitive_closure` without enumerating its pairs, so a hierarchy of any depth needs
    one row per person per iteration. Only cycle members are paired, each carrying the totals of its attached subtrees.
    """
    keys = [*scope, "person"]
    subtrees = _aggregate_subtrees(
        links.filter(col("person") != col("superior")), scope
    )
    acyclic_totals = _roll_up_subtrees(
        subtrees.filter(~col("is_open")), scope, "superior", lit(1)
    )
    cycle_edges = subtrees.filter("is_open").select(*keys, "superior", "value")
    cycle_members = skew_join(
        cycle_edges.drop("superior"),
        acyclic_totals.withColumnRenamed("superior", "person"),
        keys,
    ).select(
        *keys,
        (zero_if_null("people") + 1).alias("people"),
        (zero_if_null("total") + col("value")).alias("total"),
        zero_if_null("levels").alias("levels"),
    )
    cycle_totals = _roll_up_subtrees(
        skew_join(transitive_closure(cycle_edges, scope), cycle_members, keys),
        scope,
        "superior",
        col("depth"),
    )
    return _roll_up_subtrees(
        acyclic_totals.unionByName(cycle_totals), scope, "superior", lit(0)
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with the `root` of its connected component.

    `links` is an edge list with two integer columns, ideally deduplicated. In each iteration, every task
    runs union-find on its own edges. Conflicting roots that tasks assign to the same node become the edges
    of a smaller graph for the next iteration, until no conflicts remain. A high-degree node's edges are
    split across tasks like any others, so a node has at most one root per task.
    """
    edges = links.toDF("a", "b").filter(col("a") != col("b"))
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        roots = materialize(_roots_by_task(edges))
        root_mappings.append(roots.select("node", "root"))
        edges = roots.select(col("root").alias("a"), explode("other_roots").alias("b"))

    components = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = skew_join(mapping, components.toDF("root", "later_root"), "root")
        components = joined.select("node", coalesce("later_root", "root").alias("root"))
    return components


def _roll_up_subtrees(
    subtrees: DataFrame, scope: Sequence[str], ancestor_col: str, hops: Column
) -> DataFrame:
    """Aggregate subtrees by the ancestor in `ancestor_col`, which is `hops` levels above their roots."""
    return subtrees.groupBy(*scope, ancestor_col).agg(
        F.sum("people").alias("people"),
        F.sum("total").alias("total"),
        F.max(col("levels") + hops).cast("int").alias("levels"),
    )


def _aggregate_subtrees(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add to each edge the `people`, `total` and `levels` of the subtree rooted at its person, including the root.

    Uses pointer jumping: in each iteration, every node sends its aggregates to the ancestor `hops` levels up
    (`ahead`), and `hops` doubles. A subtree `is_open` while it still receives updates. Once an iteration
    closes none, the open rows are exactly the cycle members, whose aggregates are not meaningful.
    """
    keys = [*scope, "person"]
    value = zero_if_null("value")
    initial_state = {
        "ahead": col("superior"),
        "people": lit(1),
        "total": value,
        "levels": lit(0),
        "is_open": lit(True),
    }
    subtrees = materialize(
        links.select(*keys, "superior", value.alias("value")).withColumns(initial_state)
    )
    hops, prev_open_count = 1, None
    while (open_count := subtrees.filter("is_open").count()) not in (
        0,
        prev_open_count,
    ):
        incoming = _roll_up_subtrees(
            subtrees.dropna(subset="ahead"), scope, "ahead", lit(hops)
        )
        joined = skew_join(
            subtrees, incoming.toDF(*keys, "more_people", "more_total", "deeper"), keys
        )
        next_ancestors = subtrees.select(*keys, "ahead").toDF(
            *scope, "ahead", "further"
        )
        updates = {
            "ahead": col("further"),
            "people": col("people") + zero_if_null("more_people"),
            "total": col("total") + zero_if_null("more_total"),
            "levels": coalesce("deeper", "levels"),
            "is_open": col("deeper").isNotNull(),
        }
        subtrees = materialize(
            skew_join(joined, next_ancestors, [*scope, "ahead"])
            .withColumns(updates)
            .select(*subtrees.columns)
        )
        hops, prev_open_count = 2 * hops, open_count
    return subtrees


def _roots_by_task(edges: DataFrame) -> DataFrame:
    """Run union-find per partition and return each node's lowest-ranked `root` and its `other_roots`.

    Ranks are hashes, so the ordering of node IDs cannot slow convergence. They are stable across
    iterations, so all edges to a chosen root are co-located in one task in the next iteration.
    """

    def with_rank(node):
        return struct(xxhash64(node).alias("rank"), node.alias("node"))

    endpoints = with_rank(col("a").cast("bigint")), with_rank(col("b").cast("bigint"))
    low = least(*endpoints)
    high = greatest(*endpoints)
    oriented = edges.select(
        low.node.alias("low"), high.node.alias("high"), low.rank, high.rank
    )
    rebalanced = oriented.toDF("low", "high", "low_rank", "high_rank").hint(
        "rebalance", "low"
    )
    roots_by_node = rebalanced.mapInArrow(
        _make_partition_merger(), "node bigint, root bigint"
    ).groupBy("node")
    root = array_min(transform("roots", with_rank)).node
    return roots_by_node.agg(collect_set("root").alias("roots")).select(
        "node", root.alias("root"), array_remove("roots", root).alias("other_roots")
    )


def _make_partition_merger() -> Callable:
    """Return the per-partition union-find function, as a closure so executors don't need this package installed."""

    def merge(batches):
        batches = list(batches)
        if not batches:
            return
        low, high, low_rank, high_rank = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, inverse = np.unique(
            np.concatenate([low, high]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([low_rank, high_rank])[first_indices], kind="stable"
        )
        nodes, (left, right) = nodes[rank_order], np.split(
            np.argsort(rank_order)[inverse], 2
        )
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            is_unmerged = parent[left] != parent[right]
            left = parent[left[is_unmerged]]
            right = parent[right[is_unmerged]]
        yield pa.record_batch([nodes, nodes[parent]], names=["node", "root"])

    return merge
