"""Prefix filtering (Xiao et al., 2008): similar texts must share one of their rarest shingles.

Given a global shingle order, if s is the first shingle two texts share, their overlap is at most the
weight of s and all later shingles in either text. This holds for any order, so there are no false
negatives, but pruning is most effective when rare shingles come first. Frequencies are therefore
only estimated, in a fixed-size hash table, and only the few shingles that pass the filter are shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from dialmart.llm.arrays import matrix_to_binary, to_ragged_bytes, binary_to_matrix
from dialmart.llm.dart_minhash import WeightedSets
from dialmart.llm.workers import make_text_block_udf, ship_package, iter_text_blocks
from dialmart.operators.joins import skew_join
from dialmart.session import materialize

# The frequency table takes 16 MB. Per-task tables are split into stripes, which are summed in parallel.
_STRIPES, _STRIPE_SLOTS = 64, 1 << 16
_ROUNDING_TOLERANCE = 1e-9

Shingler = Callable[[pa.Array], WeightedSets]


def explode_prefix_shingles(
    texts: DataFrame, shingler: Shingler, threshold: float
) -> DataFrame:
    """Emit each row, without `text`, once per `shingle` that could be the first it shares with a similar text.

    `size` is the text's total weight, and `reach` is the maximum size of a match that first shares that shingle.
    """
    spark = texts.sparkSession
    frequencies_bc = spark.sparkContext.broadcast(_slot_frequencies(texts, shingler))
    return_type = "array<struct<shingle: bigint, size: double, reach: double>>"
    prefix = make_text_block_udf(
        spark,
        lambda block: _select_prefix_shingles(
            shingler(block), frequencies_bc.value, threshold
        ),
        return_type,
    )("text")
    postings = materialize(
        texts.withColumn("text", prefix).select("*", inline("text")).drop("text")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("size").alias("smallest")
    )
    size_ok = col("reach") >= col("smallest")
    return skew_join(
        postings,
        shingle_stats.filter(col("holders") > 1),
        "shingle",
        "semi",
        where=size_ok,
    )


def _slot_frequencies(texts: DataFrame, shingler: Shingler) -> np.ndarray:
    """Return the summed document frequencies of the shingles in each hash slot."""
    ship_package(texts.sparkSession)
    schema = "stripe bigint, counts binary"
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_slots, shingler=shingler), schema
    )
    stripes = (
        partial_counts.groupBy("stripe")
        .applyInArrow(_sum_slot_counts, schema)
        .toArrow()
        .sort_by("stripe")
    )
    return to_ragged_bytes(stripes["counts"].combine_chunks()).values.view(np.float32)


def _slots(sets: WeightedSets) -> np.ndarray:
    return (sets.shingles.values % (_STRIPES * _STRIPE_SLOTS)).view(np.int64)


def _count_slots(
    batches: Iterator[pa.RecordBatch], shingler: Shingler
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((_STRIPES, _STRIPE_SLOTS), np.float32)
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            np.add.at(counts.ravel(), _slots(shingler(block)), np.float32(1))
    yield pa.record_batch(
        {"stripe": np.arange(_STRIPES), "counts": matrix_to_binary(counts)}
    )


def _sum_slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1, _STRIPE_SLOTS), np.float32)
    for batch in batches:
        stripe = batch["stripe"][0].as_py()
        total += binary_to_matrix(batch["counts"], np.float32, _STRIPE_SLOTS).sum(
            axis=0
        )
    yield pa.record_batch({"stripe": [stripe], "counts": matrix_to_binary(total)})


def _select_prefix_shingles(
    sets: WeightedSets, frequencies: np.ndarray, threshold: float
) -> pa.Array:
    """Select each text's prefix: the shingles whose overlap bound still allows a match of the minimum feasible size."""
    (shingles, offsets), text_ids, est_freqs = (
        sets.shingles,
        sets.shingles.owners,
        frequencies[_slots(sets)],
    )
    by_freq_desc = np.lexsort((shingles, -est_freqs, text_ids))
    cum_weights = np.append(0, np.cumsum(sets.weights[by_freq_desc]))
    max_overlaps = cum_weights[1:] - cum_weights[offsets[text_ids]]
    sizes = np.diff(cum_weights[offsets])[text_ids]
    max_sizes = (max_overlaps / threshold + max_overlaps - sizes) * (
        1 + _ROUNDING_TOLERANCE
    )
    selected = np.flatnonzero(
        (max_sizes >= sizes * threshold) & (est_freqs[by_freq_desc] > 1)
    )
    columns = [
        shingles[by_freq_desc[selected]].view(np.int64),
        sizes[selected],
        max_sizes[selected],
    ]
    entries = pa.StructArray.from_arrays(columns, ["shingle", "size", "reach"])
    return pa.ListArray.from_arrays(np.searchsorted(selected, offsets), entries)
