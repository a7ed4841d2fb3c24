"""Tests for the array and DataFrame helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from dialmart.llm.arrays import hash_strings, chunk_by_size, split_words
from dialmart.llm.corpus import sample_labelled_texts, with_exclusive_prefix_sum
from dialmart.llm.logistic import calibrate, fit_logistic, sigmoid
from dialmart.session import scoped_settings
from tests.llm.texts import documents
from tests.support import collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\xa0\0"), min_size=1))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words, vocabulary = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        vocabulary.take(word_ids).to_pylist()
        for word_ids in np.split(words.values, words.bounds[1:-1])
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


def test_hashes_depend_on_every_byte_and_not_on_row_order():
    texts = [
        *("\0" * size for size in range(20)),
        *("a" * pos + "b" + "a" * (40 - pos) for pos in range(41)),
    ]
    hashes = hash_strings(pa.array(texts))
    assert len(set(hashes)) == len(texts)
    assert list(hash_strings(pa.array(texts[::-1]))) == list(hashes[::-1])


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_chunks_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes, limit):
    chunks = list(chunk_by_size(np.array(sizes, int), limit))
    assert [index for start, stop in chunks for index in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start : stop - 1]) <= limit for start, stop in chunks)


def test_prefix_sum_accumulates_across_partitions(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        prefix_sums = with_exclusive_prefix_sum(
            spark.range(200), [desc("id")], col("id"), "before"
        )
    assert collect_sorted_rows(prefix_sums) == [
        (n, sum(range(n + 1, 200))) for n in range(200)
    ]


def test_labelled_sample_respects_both_limits_and_skips_invalid_or_conflicting_labels(
    spark,
):
    docs = documents(
        spark,
        [
            *((n, f"text {n:05d}") for n in range(20)),
            (0, "text 00000"),
            (None, "no id"),
        ],
    )
    rows = [
        *((n, 1) for n in range(18)),
        (0, 1),
        (1, 0),
        (18, None),
        (19, 7),
        (None, 1),
    ]
    labels = spark.createDataFrame(rows, "doc_id bigint, toxic int")
    texts, sampled_labels = sample_labelled_texts(docs, labels, "toxic", 100, 1000)
    assert (
        sorted(texts.to_pylist()) == [f"text {n:05d}" for n in range(18) if n != 1]
        and sampled_labels.all()
    )
    assert [
        len(sample_labelled_texts(docs, labels, "toxic", *limits)[0])
        for limits in ((5, 1000), (100, 35))
    ] == [5, 3]


def test_logistic_regression_recovers_weights_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    labels = (rng.random(len(features)) < sigmoid(features @ [2, -1] + 0.5)).astype(int)
    model = fit_logistic(features, labels, ridge=0.1)
    np.testing.assert_allclose([*model.weights, model.bias], [2, -1, 0.5], atol=0.1)
    calibrated = calibrate(model._replace(weights=model.weights * 5), features, labels)
    np.testing.assert_allclose(calibrated.weights, model.weights, atol=0.02)
