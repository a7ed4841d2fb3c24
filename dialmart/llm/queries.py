"""Queries that run each operator with its production settings on the full tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size

from dialmart.llm.corpus import is_held_out, read_table, text_or_empty
from dialmart.llm.cotraining import classify_quality
from dialmart.llm.decontamination import find_leaks
from dialmart.llm.main_text import extract_main_text
from dialmart.llm.mixing import allocate_copies, assign_cyclic_weights
from dialmart.llm.near_duplicates import find_duplicate_classes
from dialmart.llm.quality_rules import evaluate_quality
from dialmart.llm.token_counts import (
    max_chars_within_budget,
    token_count,
    with_prefix_counts,
)
from dialmart.llm.token_store import create_token_store
from dialmart.llm.toxicity import score_toxicity, train_toxicity

SOURCE_WEIGHTS = (3, 1, 2)
CONTEXT_TOKENS = 2048


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative kept by deduplication."""
    clusters_df = find_duplicate_classes(read_table(spark, corpus_dir, "documents"))
    return clusters_df.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and locate the leaked passages."""
    leaks_df = find_leaks(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    n_leaks = size("leaks")
    return leaks_df.select(
        "doc_id", (n_leaks > 0).alias("contaminated"), n_leaks.alias("n_leaks"), "leaks"
    )


def stored_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to a new token store and read back their offsets, token counts and checksums."""
    return (
        create_token_store(spark)
        .write(read_table(spark, corpus_dir, "documents"))
        .documents()
    )


def token_budgets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context window, and how many characters fit."""
    return with_prefix_counts(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        token_count().cast("bigint").alias("n_tokens"),
        (token_count() > CONTEXT_TOKENS).alias("over_limit"),
        max_chars_within_budget(CONTEXT_TOKENS)
        .cast("bigint")
        .alias("chars_within_limit"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained without the labels of the 20% holdout set."""
    docs_df = read_table(spark, corpus_dir, "documents")
    return _predictions(
        score_toxicity(
            docs_df, train_toxicity(docs_df, _training_labels(spark, corpus_dir))
        )
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    results_df = evaluate_quality(read_table(spark, corpus_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs_df = read_table(spark, corpus_dir, "documents")
    allocations_df = allocate_copies(
        docs_df, assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return allocations_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality by co-training two views, excluding the 20% holdout labels."""
    scored_df = classify_quality(
        read_table(spark, corpus_dir, "documents"), _training_labels(spark, corpus_dir)
    )
    return _predictions(scored_df, "text_score", "metadata_score").withColumn(
        "kept", col("predicted") == 1
    )


def _training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def _predictions(scored_df: DataFrame, *extra_cols: str) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
