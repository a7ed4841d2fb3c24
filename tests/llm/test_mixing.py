"""Tests for per-source targets and Pareto sampling against iterative and sort-based reference implementations."""

import random
from collections import Counter

import pandas as pd
import pytest

from dialmart.llm import mixing
from dialmart.llm.mixing import (
    MixtureConfig,
    allocate_copies,
    assign_cyclic_weights,
    mix_sources,
)
from tests.llm.texts import documents, empty_documents_df, with_conflicting_columns
from tests.support import collect_sorted_rows


def reference_targets(sizes: dict, weights: dict, mixture: MixtureConfig) -> dict:
    capped = {}
    while True:
        remaining_budget = mixture.scale * sum(sizes.values()) - sum(capped.values())
        unit_share = remaining_budget / sum(weights[s] for s in sizes.keys() - capped)
        over_cap = {
            s: mixture.max_copies * n
            for s, n in sizes.items()
            if unit_share * weights[s] > mixture.max_copies * n
        }
        if over_cap == capped:
            return {
                source: capped.get(source, unit_share * weights[source])
                for source in sizes
            }
        capped = over_cap


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    counts = {"a": 3000, "B": 400, "b": 900, "é": 1500, None: 600}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark,
        [
            (n, "w " * rng.choice([1, 4, 30, 200]), "en", s)
            for n, s in enumerate(sources)
        ],
    )


def test_weights_cycle_over_sources_in_code_point_order(corpus):
    assert dict(assign_cyclic_weights(corpus, (3, 1, 2)).collect()) == {
        "B": 3,
        "a": 1,
        "b": 2,
        "é": 3,
        None: 1,
    }


@pytest.mark.parametrize(
    "mixture",
    [MixtureConfig(), MixtureConfig(scale=0.9, max_copies=4, length_power=1, seed=5)],
)
def test_samples_lowest_ranked_documents_to_meet_each_source_target(
    corpus, mixture, monkeypatch
):
    monkeypatch.setattr(mixing, "_RANK_BINS", 16)
    weights = assign_cyclic_weights(corpus, (3, 1, 2))
    draws = corpus.select("doc_id", mixing._sampling_columns(mixture)[-1])
    actual = (
        allocate_copies(corpus.repartition(5), weights, mixture)
        .join(draws, "doc_id")
        .toArrow()
        .to_pandas()
    )
    groups = {
        None if pd.isna(name) else name: group
        for name, group in actual.groupby("source", dropna=False)
    }
    targets = reference_targets(
        {s: group["size"].sum() for s, group in groups.items()},
        dict(weights.collect()),
        mixture,
    )
    for source, group in groups.items():
        assert list(group.target.unique()) == [pytest.approx(targets[source])]
        full_copies, remainder = divmod(group.target.iloc[0], group["size"].sum())
        assert (group.inclusion * group["size"]).sum() == pytest.approx(remainder)
        group = group.assign(
            odds=group.draw / (1 - group.draw) * (1 - group.inclusion) / group.inclusion
        ).sort_values("odds")
        assert list(group.copies) == list(
            full_copies + (group["size"].cumsum() - group["size"] / 2 <= remainder)
        )
        by_size = group.groupby("size")[["copies", "inclusion"]].mean()
        assert list(by_size.copies - full_copies) == pytest.approx(
            list(by_size.inclusion), abs=0.12
        )


def test_upsampling_repeats_edge_case_rows_unchanged(spark):
    rows = [
        (None, "a b", None, None),
        (1, "a", "en", "x"),
        (1, "a", "en", "x"),
        (2, "w " * 500_000, "en", "x"),
    ]
    excluded_rows = [
        (3, None, "en", "x"),
        (4, "", "en", "empty"),
        (5, "a", "en", "unweighted"),
    ]
    docs = with_conflicting_columns(documents(spark, rows + excluded_rows))
    weight_rows = [("x", 1), ("x", 1), (None, 1), ("empty", 1), ("gone", 9)]
    weights = spark.createDataFrame(weight_rows, "source string, weight int")
    mixed = mix_sources(docs, weights, MixtureConfig(scale=5))
    assert mixed.columns == docs.columns
    assert Counter(
        collect_sorted_rows(mixed, "doc_id", "text", "lang", "source")
    ) == Counter(rows * 2)


def test_empty_corpus_allocates_no_copies(spark):
    assert (
        allocate_copies(
            empty_documents_df(spark),
            assign_cyclic_weights(empty_documents_df(spark), [1]),
        ).count()
        == 0
    )
