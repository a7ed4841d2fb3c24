"""End-to-end tests of every pipeline stage on synthetic documents with injected defects and edge-case rows."""

from collections import Counter

from corpus_pipeline import STAGES, run
from dialmart.session import materialize
from tests.llm.texts import (
    documents,
    empty_documents_df,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

QUESTION = generate_text("question", 40)


def write_corpus(spark, corpus_dir, docs) -> str:
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string")
    benchmark.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 200), "en", "abc"[n % 3]) for n in range(60)]
    clean += [
        (None, generate_text("no id"), None, None),
        (60, generate_text("long", 20_000), "en", "a"),
    ]
    low_quality = [(100, None), (101, ""), (102, generate_text(102).upper())]
    duplicates = [
        (1, clean[1][1], "en", "b"),
        (200, clean[2][1]),
        (201, replace_random_words(clean[3][1], 2, 1)),
    ]
    contaminated = [(300, f"{generate_text(300)} {QUESTION}")]
    docs = original = with_conflicting_columns(
        documents(spark, clean + low_quality + duplicates + contaminated)
    )
    corpus_dir = write_corpus(spark, tmp_path, empty_documents_df(spark))
    id_counts = []
    for _, stage in STAGES:
        assert docs.columns == original.columns
        docs = materialize(stage(spark, docs, corpus_dir))
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))
        )

    expected = [
        Counter(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert id_counts[:3] == expected
    assert (
        id_counts[3] == id_counts[4]
        and id_counts[3].keys() <= id_counts[2].keys()
        and set(id_counts[3].values()) == {1, 2}
    )
    token_spans = collect_sorted_rows(docs, "start", "n_tokens")
    assert [start for start, _ in token_spans] == [
        0,
        *(start + n_tokens for start, n_tokens in token_spans[:-1]),
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = run(spark, write_corpus(spark, tmp_path, empty_documents_df(spark)))
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
