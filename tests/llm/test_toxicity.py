"""Tests for the toxicity model's gradients and its accuracy on unseen text. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dialmart.llm.attention_gru import ForwardPass, Weights, init_weights
from dialmart.llm.corpus import read_table
from dialmart.llm.queries import toxicity_scores
from dialmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.texts import (
    documents,
    empty_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

INSULTS = ["grumblewort", "grumblesnout", "grumblefoot", "snarkle", "blorx"]


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed).split(" ")
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    labels = np.array([n % 5 == 0 for n in range(400)], int)
    return ToxicityModel(
        pa.array(
            [
                insulting(n) if label else generate_text(n)
                for n, label in enumerate(labels)
            ]
        ),
        labels,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(*[array.astype(float) for array in init_weights(3, 2, rng)])
    windows = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=4)
    weight_grads, window_grads = ForwardPass(weights, windows).gradients(logit_grads)
    for array, gradient in zip(
        [*weights, windows], [*weight_grads, window_grads], strict=True
    ):
        for index in np.ndindex(array.shape):
            baseline = ForwardPass(weights, windows).logits @ logit_grads
            array[index] += 1e-7
            numerical_grad = (
                ForwardPass(weights, windows).logits @ logit_grads - baseline
            ) / 1e-7
            assert numerical_grad == pytest.approx(gradient[index], abs=1e-4)


def test_classifies_unseen_texts_and_spelling_variants(model):
    toxic_texts = [
        *map(insulting, range(1000, 1050)),
        f"{generate_text(1, 30)} GRUMBLEBEARD! grumbletoe {generate_text(2, 30)}",
    ]
    assert model.score(pa.array(toxic_texts)).to_numpy().min() > 0.5
    assert (
        model.score(pa.array([generate_text(n) for n in range(1000, 1050)]))
        .to_numpy()
        .max()
        < 0.5
    )


def test_detects_insult_at_any_position(model):
    words = generate_text(2000, 200).split()
    texts = [
        " ".join([*words[:index], "snarkle blorx", *words[index:]])
        for index in range(len(words) + 1)
    ]
    assert model.score(pa.array(texts)).to_numpy().min() > 0.5


def test_scores_all_edge_case_rows(spark, model):
    long_text = " ".join([generate_text(3000, 500)] * 400)
    rows = [
        (None, "?"),
        (1, None),
        (2, ""),
        *[(3, insulting(7))] * 2,
        (4, long_text),
        (5, long_text + " snarkle blorx"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, [*rows, (6, "x" * 100_000)])), model
    )
    assert [
        round(score) for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == [0, 0, 0, 1, 1, 0, 1, 0]


def test_model_trained_without_labels_scores_zero(spark):
    untrained_model = train_toxicity(
        empty_documents_df(spark), spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "snarkle")]), untrained_model), "score"
    ) == [(0.0,)]
    assert score_toxicity(empty_documents_df(spark), untrained_model).count() == 0


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_sample):
    scored_df = toxicity_scores(spark, large_sample).join(
        read_table(spark, large_sample, "labels"), "doc_id"
    )
    predictions, labels = np.array(
        collect_sorted_rows(scored_df.filter("held_out"), "predicted", "toxic")
    ).T
    assert (
        predictions[labels == 1].mean() > 0.88
        and predictions[labels == 0].mean() < 0.02
    )
