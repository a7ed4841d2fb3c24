"""Tests for text counts against a Python reference, and for robust estimates against a known distribution."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from dialmart.llm.corpus import WORD_PATTERN
from dialmart.llm.quality_rules import drop_low_quality, evaluate_quality, text_counts
from dialmart.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_estimates,
    snap_to_grid,
)
from tests.llm.texts import (
    documents,
    empty_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, written_plans


def reference_counts(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbols, capitals = len(re.findall("[#*$%&|<>]", text)), sum(map(str.isupper, text))
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
        capitals,
    )


def test_text_counts_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a",
        "a",
        "b ",
        "a ",
        " ",
        "\n",
        "\r\n",
        "É😀",
        "#<",
        "\x0b",
        "\xa0",
        "a b\n",
    ]
    texts = [
        "",
        "a a a",
        "a a a a",
        generate_text(1, 50_000),
        *("".join(rng.choices(fragments, k=n % 40)) for n in range(400)),
    ]
    actual = documents(spark, enumerate(texts)).select(
        "doc_id", text_counts(col("text"))
    )
    assert [tuple(counts) for _, counts in collect_sorted_rows(actual)] == [
        reference_counts(text) for text in texts
    ]


def test_chi_square_quantiles_match_published_values():
    actual = [chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.975, 5))]
    assert actual == pytest.approx([3.841, 1.386, 12.833], abs=1e-3)


def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0.3], [0.8, 1, 0], [0.3, 0, 2]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    groups = {
        "spoilt": [*inliers, *rng.normal([4, -1, 3], 0.7, (2000, 3))],
        "clean": inliers,
        "tiny": inliers[:5],
    }
    rows = pa.Table.from_pylist(
        [
            dict(zip("xyz", point), scope=name)
            for name in groups
            for point in groups[name]
        ]
    )
    points = spark.createDataFrame(rows).select(
        "scope", snap_to_grid([col(axis) for axis in "xyz"]).alias("vector")
    )
    estimates = collect_sorted_rows(fit_robust_estimates(points, [0.01] * 3))
    assert [scope for scope, _, _ in estimates] == ["clean", "spoilt"]
    for _, centre, lower_triangle in estimates:
        whitening_matrix = np.zeros((3, 3))
        whitening_matrix[np.tril_indices(3)] = lower_triangle
        np.testing.assert_allclose(centre, [1, 2, 3], atol=0.1)
        np.testing.assert_allclose(
            np.linalg.inv(whitening_matrix.T @ whitening_matrix), covariance, atol=0.3
        )


def test_quality_is_evaluated_per_source_without_python_udfs(spark):
    def generate_tabular_text(seed: int) -> str:
        return generate_text(seed).replace(" ", " | ")

    clean = [(generate_text(n), "en", "web") for n in range(60)] + [
        (generate_tabular_text(n), "en", "tables") for n in range(32)
    ]
    clean += [
        (generate_text(99), None, None),
        (generate_text(98, 100_000), "en", "rare"),
    ]
    low_quality = [
        generate_tabular_text(50),
        generate_text(51).upper(),
        generate_text(52).replace(" ", "### "),
        generate_text(53, 49),
        "ba de " * 90,
        "",
        None,
    ]
    rows = [
        (n, *row)
        for n, row in enumerate(
            [*clean, *((text, "en", "web") for text in low_quality)]
        )
    ]
    with written_plans() as plans:
        results = collect_sorted_rows(
            evaluate_quality(documents(spark, rows)), "doc_id", "base_failed", "kept"
        )
    expected = [(False, True)] * len(clean) + [(False, False)] * 3 + [(True, False)] * 4
    assert [result[1:] for result in results] == expected
    assert plans and not re.search("EvalPython|InArrow|InPandas", "".join(plans))


def test_edge_case_rows_are_filtered_by_text_quality(spark):
    rows = [
        (None, generate_text(1), None, None),
        *[(1, generate_text(2), "en", None)] * 40,
        (1, "short", "en", None),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_docs = drop_low_quality(docs)
    assert filtered_docs.columns == docs.columns
    assert (
        collect_sorted_rows(filtered_docs, "doc_id", "text", "lang", "source")
        == rows[:41]
    )
    assert evaluate_quality(empty_documents_df(spark)).count() == 0
