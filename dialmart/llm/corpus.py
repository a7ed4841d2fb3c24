"""Corpus table schemas and DataFrame helpers shared by several operators."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    md5,
    octet_length,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from dialmart.operators.joins import skew_join
from dialmart.session import materialize
from dialmart.sources.files import Location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

NUM_FOLDS = 5


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read corpus table `name` from the Parquet file or directory `<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        (Location(spark, corpus_dir) / f"{name}.parquet").pattern
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return the 16-byte MD5 hash of the text as column `digest`."""
    return unhex(md5(text_or_empty())).alias("digest")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set for classifier evaluation; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        0
    )


def pack_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and nest each input row in a `row` struct, avoiding name collisions with temporary columns."""
    return df.select(struct("*").alias("row"), *columns)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the sum of the integer `value` over all preceding rows, ordered by `order_by`.

    Each range partition is summed in its own task, and only the partition totals are collected.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[col("_range")]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        output_col, offset + F.sum(value).over(window) - value
    ).drop("_range")


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping values other than 0 and 1, null ids and ids with conflicting labels."""
    valid_df = labels.filter(
        col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1)
    )
    mean_df = valid_df.groupBy("doc_id").agg(
        avg(col(label_col).cast("int")).alias("label")
    )
    return mean_df.filter(col("label").isin(0, 1)).withColumn(
        "label", col("label").cast("int")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect a deterministic sample of untruncated texts and their labels, capped at `max_rows` and `max_bytes`.

    Duplicate texts count once. Sampling uses only hashes and lengths, so at most `max_bytes` of
    text is collected to the driver.
    """
    key = xxhash64(text_or_empty()).alias("key")
    sizes_df = docs.select(
        "doc_id", key, octet_length(text_or_empty()).alias("size")
    ).filter(col("size") <= max_bytes)
    labelled_df = skew_join(
        sizes_df, clean_binary_labels(labels, label_col), "doc_id", "inner"
    )
    candidates_df = labelled_df.groupBy("key", "label", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    selected_rows, remaining_bytes = [], max_bytes
    for row in candidates_df.orderBy("key", "label").limit(max_rows).collect():
        if row.size <= remaining_bytes:
            selected_rows.append(
                {"doc_id": row.doc_id, "key": row.key, "label": row.label}
            )
            remaining_bytes -= row.size
    if not selected_rows:
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    selected_df = broadcast(
        docs.sparkSession.createDataFrame(pa.Table.from_pylist(selected_rows))
    )
    matched_df = docs.select("doc_id", key, text_or_empty().alias("text")).join(
        selected_df, ["doc_id", "key"]
    )
    sample = (
        matched_df.dropDuplicates(["key", "label"])
        .toArrow()
        .sort_by([("key", "ascending"), ("label", "ascending")])
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
