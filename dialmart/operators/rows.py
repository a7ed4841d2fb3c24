"""Row-level operators for deduplication, replication, rebalancing and ID assignment."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    col,
    collect_set,
    desc,
    explode,
    floor,
    from_json,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from dialmart.session import get_shuffle_partitions

REPEAT_BLOCK_SIZE = 4096


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
    in_key_order: bool = False,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with their 1-based rank in `rank_col`.

    Spark also applies the limit before the shuffle (`WindowGroupLimit`), so each task shuffles at
    most `n` rows for a hot key. The keys are prefixed with a hash because Spark sorts on an
    eight-byte prefix, which is nearly identical across order IDs. `in_key_order` omits the hash so
    that similar rows stay adjacent, which helps wide rows compress in shuffles and files.
    """
    hash_prefix = [] if in_key_order else [xxhash64(*keys)]
    row_number = F.row_number().over(
        Window.partitionBy(*hash_prefix, *keys).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    in_key_order: bool = False,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_position", in_key_order).drop(
        "_position"
    )


def first_per_key_by_day(
    df: DataFrame,
    key: str,
    day: Column,
    tiebreakers: Sequence[Column],
    latest: bool = False,
) -> DataFrame:
    """Deduplicate on `key` and range-partition the result by `day`.

    Keeps the first row by `tiebreakers` from each key's earliest day, or its latest day if `latest`
    is set. Null days rank last.

    Deduplicating and then repartitioning would shuffle the full rows twice. Instead, only keys and
    days are shuffled by key. Each discarded (key, day) pair gets a tombstone, which sorts ahead of
    its rows in the shuffle by day. Hot keys are split by day, and hot days by key. `df` is scanned
    more than once, so it should be cheap to read.
    """
    with_day = df.withColumn("_day", day)
    keys = ["_day", key]
    days = with_day.groupBy(key).agg(collect_set(struct("_day")).alias("_days"))
    selected_day = (array_max if latest else array_min)("_days._day").alias("_winner")
    tombstones = days.select(key, selected_day, inline("_days")).filter(
        ~col("_day").eqNullSafe(col("_winner"))
    )
    combined = with_day.unionByName(
        tombstones.select(*keys, lit(True).alias("_lost")), allowMissingColumns=True
    )
    deduped = first_per_key(
        combined.repartitionByRange(*keys),
        keys,
        [desc("_lost"), *tiebreakers],
        in_key_order=True,
    )
    return deduped.filter(col("_lost").isNull()).drop("_day", "_lost")


def split_copies_into_blocks(
    df: DataFrame, copies_col: str, block_col: str
) -> DataFrame:
    """Split each row's copy count into blocks, with a 0-based block index in `block_col`.

    The count in `copies_col` must be at least 1. Each block fits in memory, and shuffling by block
    index avoids skew when one row accounts for most of the copies.
    """
    blocks = df.withColumn(
        block_col,
        explode(sequence(lit(0), floor((col(copies_col) - 1) / REPEAT_BLOCK_SIZE))),
    )
    return blocks.withColumn(
        copies_col,
        least(
            col(copies_col) - col(block_col) * REPEAT_BLOCK_SIZE, lit(REPEAT_BLOCK_SIZE)
        ),
    )


def repeat_rows(blocks: DataFrame, copies_col: str) -> DataFrame:
    """Repeat each row from `split_copies_into_blocks` the number of times given in `copies_col`."""
    return blocks.withColumn(
        copies_col, explode(array_repeat(lit(True), col(copies_col).cast("int")))
    ).drop(copies_col)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance a scan before expensive per-row work, unless it already has enough partitions to use all cores."""
    is_underpartitioned = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance") if is_underpartitioned else df


def assign_sequential_ids(
    df: DataFrame, unique_key: str, id_col: str, after: int = 0
) -> DataFrame:
    """Assign gapless IDs `after + 1`, `after + 2`, ... without a global sort.

    Rows are hashed into buckets by `unique_key` and numbered within each bucket. Only the bucket
    counts are collected to the driver. IDs are deterministic across task retries.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(unique_key), lit(num_buckets)).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    offsets = accumulate(
        (bucket_sizes.get(i, 0) for i in range(num_buckets)), initial=after
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[bucket]
    return df.withColumn(
        id_col,
        offset + F.row_number().over(Window.partitionBy(bucket).orderBy(unique_key)),
    )


def distinct_days(df: DataFrame, day: Column | str) -> list[str | None]:
    """Collect the distinct values of a date column for partition pruning.

    The result size is bounded by the number of calendar days. Dates are returned as strings because
    placeholder timestamps can fall outside the range of Python's `date`.
    """
    return [
        value
        for (value,) in df.select(day)
        .distinct()
        .toDF("day")
        .select(col("day").cast("string"))
        .collect()
    ]
