"""Tests for the q-gram filter against exact edit distances, and for benchmark leak detection in synthetic documents."""

import random

import numpy as np
import pytest

from dialmart.llm import decontamination, qgram_filter
from dialmart.llm.decontamination import (
    BenchmarkChunkConfig,
    drop_contaminated,
    find_leaks,
)
from dialmart.llm.qgram_filter import MatchRule, PassageIndex
from tests.llm.texts import (
    documents,
    empty_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

BENCHMARK_ITEMS = [generate_text(f"item {n}", 50) for n in range(4)]


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    positions = np.arange(len(text) + 1)
    text_chars = np.array(list(text))
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(passage_chars=50, error_rate=0.14, q=4)]
)
@pytest.mark.parametrize("hits_at_once", [50, 1 << 21])
def test_search_returns_exactly_the_matches_within_edit_budget(
    rule, hits_at_once, monkeypatch
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)

    def random_string(length: int) -> str:
        return "".join(rng.choices("abcdé", k=length))

    items = [
        random_string(rng.randint(rule.min_chars, rule.passage_chars)) for _ in range(6)
    ]
    texts = [
        random_string(rng.choice([0, 1, 40]))
        + apply_random_edits(rng.choice(items), n % 12, rng)
        + random_string(rng.choice([0, 1, 40]))
        for n in range(120)
    ]
    distances = {
        (t, i): min_substring_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        (t, i, edits)
        for (t, i), edits in distances.items()
        if edits <= rule.budget(len(items[i]))
    }
    assert 30 < len(expected) < 100
    assert {
        (t, i, edits)
        for t, i, _, _, edits in PassageIndex(items, rule).search(texts).tolist()
    } == expected


def test_search_ignores_case_whitespace_and_punctuation_and_returns_original_offsets():
    obfuscated = BENCHMARK_ITEMS[1].upper().replace(" ", " -\t ").rstrip(".")
    texts = [
        f"😀  {generate_text(1, 20)} ... {obfuscated}!! {generate_text(2)}",
        BENCHMARK_ITEMS[2][60:190],
        BENCHMARK_ITEMS[2][60:110],
        BENCHMARK_ITEMS[2][110:160],
    ]
    first, second = PassageIndex(BENCHMARK_ITEMS, MatchRule()).search(texts).tolist()
    assert (first[:2], texts[0][first[2] : first[3]], first[4]) == (
        [0, 1],
        obfuscated,
        0,
    )
    assert second[:2] == [1, 2]


def test_overlapping_matches_in_repetitive_text_merge_into_one_span():
    assert PassageIndex(["ab" * 100], MatchRule()).search(["ab" * 20_000]).tolist() == [
        [0, 0, 0, 40_000, 0]
    ]


def test_leaks_in_edge_case_rows_are_independent_of_block_size(spark):
    items = [
        *enumerate(BENCHMARK_ITEMS[:3]),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[3]),
        (7, None),
        (8, ""),
        (9, "ba de"),
    ]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3)),
        (3, generate_text(3)),
        (4, f"{generate_text(4, 300_000)} {BENCHMARK_ITEMS[0]}"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *rows,
                (None, f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}"),
                (5, BENCHMARK_ITEMS[3]),
            ],
        )
    )
    for block_chars in (400, 1 << 18):
        leaks = find_leaks(
            docs,
            with_conflicting_columns(benchmark),
            portions=BenchmarkChunkConfig(block_chars),
        )
        assert "Exchange" not in get_physical_plan(leaks)
        leaked_items = collect_sorted_rows(
            leaks.selectExpr("doc_id", "sort_array(leaks.item_id)")
        )
        assert leaked_items == [
            (None, [1, 2]),
            (1, []),
            (2, []),
            (3, []),
            (3, []),
            (4, [0]),
            (5, [None]),
        ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert (
        clean_docs.columns == docs.columns
        and collect_sorted_rows(clean_docs, "doc_id", "text") == rows[:4]
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 7
    assert drop_contaminated(empty_documents_df(spark), benchmark).count() == 0


def test_broadcasting_benchmark_in_chunks_matches_single_pass(spark, monkeypatch):
    benchmark = spark.createDataFrame(
        [*enumerate(BENCHMARK_ITEMS[:3]), (None, BENCHMARK_ITEMS[3])],
        "item_id int, text string",
    )
    rows = [
        (1, None),
        (2, generate_text(2)),
        (3, BENCHMARK_ITEMS[3]),
        (3, BENCHMARK_ITEMS[3]),
        (None, " ".join(BENCHMARK_ITEMS * 2)),
        (4, BENCHMARK_ITEMS[2]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    single_pass = collect_sorted_rows(
        find_leaks(docs, benchmark).selectExpr(
            "doc_id", "size(leaks)", "to_json(leaks)"
        )
    )
    assert [count for _, count, _ in single_pass] == [8, 0, 0, 1, 1, 1]

    broadcast_sizes = []
    original_broadcast_pass = decontamination._broadcast_pass

    def spy_broadcast_pass(items, pass_index):
        blocks = original_broadcast_pass(items, pass_index)
        broadcast_sizes.append(sum(len(texts) for _, texts in blocks.value))
        return blocks

    monkeypatch.setattr(decontamination, "_broadcast_pass", spy_broadcast_pass)
    small_chunks = BenchmarkChunkConfig(block_chars=100, pass_blocks=2)
    multi_pass = find_leaks(docs, benchmark, portions=small_chunks)
    assert (
        collect_sorted_rows(
            multi_pass.selectExpr("doc_id", "size(leaks)", "to_json(leaks)")
        )
        == single_pass
    )
    assert broadcast_sizes == [1, 1, 1, 1]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark, portions=small_chunks), "doc_id"
    ) == [(1,), (2,)]
