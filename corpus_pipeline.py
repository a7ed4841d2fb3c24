"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the full output of the previous one. All but the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from dialmart.llm.corpus import read_table
from dialmart.llm.decontamination import drop_contaminated
from dialmart.llm.mixing import assign_cyclic_weights, mix_sources
from dialmart.llm.near_duplicates import drop_near_duplicates
from dialmart.llm.quality_rules import drop_low_quality
from dialmart.llm.queries import SOURCE_WEIGHTS
from dialmart.llm.token_store import create_token_store
from dialmart.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document 0 to 2 times to meet per-source word targets, dropping documents with no words."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to a new token store and return their positions, lengths and checksums."""
    return create_token_store(spark).write(docs).documents()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_source_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
