"""Tests for DartMinHash and near-duplicate clustering against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dialmart.llm import near_duplicates
from dialmart.llm.dart_minhash import (
    compute_signatures,
    pairwise_weighted_jaccard,
    weighted_shingles,
)
from dialmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from tests.llm.texts import (
    documents,
    empty_documents_df,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BASE_TEXT = generate_text("base", 200)
TEXT_VARIANTS = [
    BASE_TEXT,
    replace_random_words(BASE_TEXT, 3, 1),
    replace_random_words(BASE_TEXT, 20, 2),
    f"{BASE_TEXT} " * 3,
    "ba " * 9,
    "ba " * 30,
    "ba de",
    "",
]


def shingles(text: str | None, power: float = 1.0) -> Counter:
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: count**power for shingle, count in counts.items()})


def jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts: list[str | None]) -> list[int]:
    shingle_sets, cluster_ids = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and jaccard(shingle_sets[i], shingle_sets[j]) >= 0.8
        ):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("power", [0, 0.5, 1])
def test_weighted_jaccard_is_exact_and_signatures_approximate_it(power):
    shingle_sets = weighted_shingles(pa.array(TEXT_VARIANTS), 5, power)
    similarities = pairwise_weighted_jaccard(shingle_sets)
    signatures = compute_signatures(shingle_sets, 4096)
    for i, j in combinations(range(len(TEXT_VARIANTS)), 2):
        expected = jaccard(
            shingles(TEXT_VARIANTS[i], power), shingles(TEXT_VARIANTS[j], power)
        )
        assert similarities[i, j] == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_block():
    batched = compute_signatures(weighted_shingles(pa.array(TEXT_VARIANTS), 5, 1), 216)
    individual = [
        compute_signatures(weighted_shingles(pa.array([text]), 5, 1), 216)[0]
        for text in TEXT_VARIANTS
    ]
    assert np.array_equal(batched, individual)


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_texts", [3, 256])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_texts):
    chain = [generate_text("chain", 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 4, step))
    variants = [replace_random_words(BASE_TEXT, 1 + n % 7, n) for n in range(60)]
    shared_prefix_texts = [
        f"{generate_text('passage', 90)} {generate_text(n // 2, 30)} {generate_text(-n, 3 * (n % 7))}"
        for n in range(40)
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *(generate_text(n) for n in range(100, 120)),
        *[variants[6]] * 70,
    ]
    expected = brute_force_clusters(texts)
    actual = find_duplicate_classes(
        documents(spark, enumerate(texts)), SimilarityConfig(block_texts=block_texts)
    )
    assert collect_sorted_rows(actual) == [
        (n, cluster_id, expected.count(cluster_id))
        for n, cluster_id in enumerate(expected)
    ]


def test_large_cluster_verification_has_linear_cost(spark, monkeypatch):
    group_sizes = []
    original_verify = near_duplicates._verify

    def spy_verify(texts, config):
        group_sizes.extend(
            count for _, count in texts.groupBy("meeting").count().collect()
        )
        return original_verify(texts, config)

    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    texts = [*(replace_random_words(BASE_TEXT, 4, n) for n in range(1500)), BASE_TEXT]
    actual = find_duplicate_classes(
        documents(spark, enumerate(texts)), SimilarityConfig(block_texts=50)
    )
    assert set(collect_sorted_rows(actual, "class_id", "class_size")) == {
        (0, len(texts))
    }
    assert max(group_sizes) < 100 and sum(group_sizes) < 1.1 * len(texts)


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (9, BASE_TEXT),
        (9, BASE_TEXT),
        (None, BASE_TEXT.upper()),
        (4, None),
        (3, " \n"),
        (5, ""),
        (6, "ba de"),
        (6, "ba fi"),
    ]
    rows += [
        (None, generate_text(1)),
        (None, generate_text(2)),
        (7, long_text),
        (8, long_text + " end"),
        (10, long_text[: len(long_text) // 2]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert set(actual := collect_sorted_rows(deduplicated, "doc_id", "text")) == {
        rows[n] for n in (0, 4, 6, 7, 8, 9, 10, 12)
    }
    assert len(actual) == 8


def test_empty_corpus_has_no_clusters(spark):
    assert find_duplicate_classes(empty_documents_df(spark)).count() == 0
