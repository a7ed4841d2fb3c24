"""Tests for co-training on synthetic documents and on held-out labels from the sample dataset."""

import numpy as np

from dialmart.llm.corpus import read_table
from dialmart.llm.cotraining import CoTrainingConfig, classify_quality
from dialmart.llm.queries import quality_scores
from tests.llm.texts import (
    documents,
    empty_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_text_view_learns_unlabelled_noise_from_metadata_pseudo_labels(spark):
    def generate_noisy_text(seed: int, symbol: str) -> str:
        return generate_text(seed).replace(" ", symbol * 3 + " ")

    texts = [
        generate_noisy_text(n, "#") if n % 2 else generate_text(n) for n in range(80)
    ]
    texts += [
        generate_noisy_text(n, "$") if n % 2 else generate_text(n)
        for n in range(80, 400)
    ]
    docs = documents(spark, enumerate(texts))
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(80)], LABEL_SCHEMA)
    baseline, cotrained = (
        np.array(
            collect_sorted_rows(
                classify_quality(
                    docs, labels, CoTrainingConfig(rounds=rounds, per_round=40)
                )
            )
        )[80:]
        for rounds in (0, 2)
    )
    assert cotrained[1::2, 1].max() < 0.2 < baseline[1::2, 1].min()
    assert list(cotrained[:, 3] > 0.5) == [True, False] * 160


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = [
        (None, None, None, None),
        (1, ""),
        (2, generate_text(1)),
        (2, generate_text(1)),
        (3, generate_text(2, 200_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    invalid_labels = spark.createDataFrame(
        [(None, 1), (1, None), (2, 0), (2, 1)], LABEL_SCHEMA
    )
    assert collect_sorted_rows(
        classify_quality(docs, invalid_labels), "doc_id", "score"
    ) == [(n, 0.5) for n in (None, 1, 2, 2, 3)]
    positive_only_scores = classify_quality(
        docs, spark.createDataFrame([(2, 1)], LABEL_SCHEMA)
    )
    assert [
        0.5 < score < 1
        for (score,) in collect_sorted_rows(positive_only_scores, "score")
    ] == [True] * 5
    assert classify_quality(empty_documents_df(spark), invalid_labels).count() == 0


def test_classifies_held_out_sample_documents_accurately(spark, large_sample):
    scored = quality_scores(spark, large_sample).join(
        read_table(spark, large_sample, "labels"), "doc_id"
    )
    quality, *scores = np.array(
        collect_sorted_rows(
            scored.filter("held_out"),
            "quality",
            "score",
            "text_score",
            "metadata_score",
        )
    ).T
    assert np.mean((scores[0] >= 0.5) == quality) > 0.98
    assert all(np.mean((score - quality) ** 2) < 0.02 for score in scores)
