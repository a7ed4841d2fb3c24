"""Benchmark decontamination: find documents that contain an exact or fuzzy match of a benchmark passage.

Documents are searched map-side. The benchmark is broadcast in passes of bounded size, one at a time,
so per-process memory does not depend on the size of the benchmark or the corpus.
"""

from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    length,
    size,
    sort_array,
    struct,
)

from dialmart.llm.corpus import (
    pack_rows,
    text_digest,
    with_exclusive_prefix_sum,
    text_or_empty,
)
from dialmart.llm.qgram_filter import MatchRule, PassageIndex
from dialmart.llm.workers import ROW_BYTES, make_batch_udf, iter_text_blocks
from dialmart.operators.joins import skew_join
from dialmart.session import materialize

_LEAK_FIELDS = ("item_id", "start", "stop", "edits")
_LEAKS_SCHEMA = (
    "array<struct<" + ", ".join(f"{name}: bigint" for name in _LEAK_FIELDS) + ">>"
)
_TEXT_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class BenchmarkChunkConfig:
    """Limits on how much of the benchmark is in memory at once. Chunking never changes results or splits an item.

    Attributes:
        block_chars: approximate number of characters per index block. An index uses about 300 bytes per character.
        pass_blocks: number of blocks broadcast for each pass over the documents.
    """

    block_chars: int = 1 << 18
    pass_blocks: int = 64

    def __post_init__(self):
        if self.block_chars < 1 or self.pass_blocks < 1:
            raise ValueError("block_chars and pass_blocks must be at least 1")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    portions: BenchmarkChunkConfig = BenchmarkChunkConfig(),
) -> DataFrame:
    """Add a `leaks` column listing the spans of `text` that match benchmark passages under `rule`.

    Each leak has an `item_id`, zero-based `start` and `stop` offsets in code points, and the edit
    distance to the closest passage (`edits`). Every document is checked against every item.

    Null or empty texts have no leaks, and long texts are not truncated. Items with null text are
    ignored, items with a null id are reported with a null `item_id`, and items are deduplicated.
    Documents are processed independently, so duplicate rows are preserved. An existing `leaks`
    column is replaced; other columns pass through. An empty benchmark produces no leaks, and
    empty `docs` produces no rows.
    """
    scanned_df = _scan_for_leaks(docs.drop("leaks"), benchmark, rule, portions)
    return scanned_df.select("row.*", sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    portions: BenchmarkChunkConfig = BenchmarkChunkConfig(),
) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` reports no leaks, preserving all columns."""
    return (
        _scan_for_leaks(docs, benchmark, rule, portions)
        .filter(size("leaks") == 0)
        .select("row.*")
    )


def _scan_for_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule,
    portions: BenchmarkChunkConfig,
) -> DataFrame:
    """Return each document as a `row` struct with its `leaks`.

    Passes before the last materialize only their matches, keyed by text digest.
    """
    spark = docs.sparkSession
    items = _partition_benchmark(benchmark, portions)
    *earlier_passes, last_pass = sorted(
        pass_number for (pass_number,) in items.select("pass").distinct().collect()
    ) or [0]
    match_dfs = []
    for pass_number in earlier_passes:
        blocks = _broadcast_pass(items, pass_number)
        match_dfs.append(
            materialize(
                docs.select(
                    text_digest(),
                    explode(_leaks_column(spark, blocks, rule)).alias("leak"),
                )
            )
        )
        blocks.destroy()
    scanned_df = pack_rows(
        docs,
        text_digest(),
        _leaks_column(spark, _broadcast_pass(items, last_pass), rule).alias("leaks"),
    )
    if not match_dfs:
        return scanned_df
    earlier_leaks_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("digest")
        .agg(collect_set("leak").alias("earlier"))
    )
    return skew_join(scanned_df, earlier_leaks_df, "digest").withColumn(
        "leaks", coalesce(concat("earlier", "leaks"), "leaks")
    )


def _partition_benchmark(
    benchmark: DataFrame, portions: BenchmarkChunkConfig
) -> DataFrame:
    """Deduplicate the benchmark items and assign each a `block` and a `pass` number."""
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    items = with_exclusive_prefix_sum(
        items, ["item_id", "text"], length("text") + ROW_BYTES, "before"
    )
    block = floor(col("before") / portions.block_chars)
    return items.withColumns(
        {"block": block, "pass": floor(block / portions.pass_blocks)}
    )


def _broadcast_pass(items: DataFrame, number: int) -> Broadcast:
    """Broadcast the item ids and texts of each block in the given pass."""
    sorted_items = sort_array(collect_list(struct("item_id", "text")))
    blocks = (
        items.filter(col("pass") == number).groupBy("block").agg(sorted_items).collect()
    )
    return items.sparkSession.sparkContext.broadcast(
        [tuple(zip(*block)) for _, block in blocks]
    )


def _leaks_column(spark: SparkSession, blocks: Broadcast, rule: MatchRule) -> Column:
    return make_batch_udf(
        spark, partial(_search_batch, blocks=blocks, rule=rule), _LEAKS_SCHEMA
    )(text_or_empty())


@lru_cache(maxsize=1)
def _index(items: tuple[str, ...], rule: MatchRule) -> PassageIndex:
    """Build a block's index from its broadcast texts. Each process caches only one index at a time."""
    return PassageIndex(items, rule)


def _search_batch(
    batch: pa.Array, blocks: Broadcast, rule: MatchRule
) -> list[pa.Array]:
    leaks = [[] for _ in range(len(batch))]
    for item_ids, items in blocks.value:
        index, row_offset = _index(items, rule), 0
        for texts in iter_text_blocks(batch, _TEXT_BLOCK_BYTES):
            for text_idx, item_idx, *match_fields in index.search(
                texts.to_pylist()
            ).tolist():
                leaks[row_offset + text_idx].append((item_ids[item_idx], *match_fields))
            row_offset += len(texts)
    return [
        pa.array(leaks, pa.list_(pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64()))))
    ]
