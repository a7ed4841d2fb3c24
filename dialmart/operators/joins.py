"""Skew-tolerant joins for cases where both tables can grow large."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `left` to `right` on shared key columns, allowing a skewed key to be split across tasks.

    No broadcast is forced: Spark broadcasts `right` if it is under the session's threshold, and
    shuffles both sides otherwise. Adaptive query execution (AQE) can then split a skewed
    partition, but only if each side has its own shuffle and no downstream operator relies on the
    join's partitioning. That rules out important cases, such as a join with an aggregate on
    the same key. The join condition therefore also compares a seeded hash of the keys, which does
    not change the result but prevents other operators from sharing this join's partitioning.

    Args:
        where: an additional join predicate, such as a validity interval.
        nulls_match: whether to compare join keys with null-safe equality.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    seed = lit(zlib.crc32(" ".join([how, *left.columns, *right.columns]).encode()))
    condition = xxhash64(seed, *keys) == xxhash64(
        seed, *_cast_join_keys(left, key_aliases)
    )
    for key, right_key in key_aliases.items():
        condition &= (
            col(key).eqNullSafe(col(right_key))
            if nulls_match
            else col(key) == col(right_key)
        )
    if where is not None:
        condition &= where
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _cast_join_keys(left: DataFrame, key_aliases: dict[str, str]) -> list[Column]:
    """Cast the right join keys to the left side's types, since equal numbers of different widths hash differently."""
    return [
        col(right_key).try_cast(left.schema[key].dataType)
        for key, right_key in key_aliases.items()
    ]


def filter_by_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs in `lookup`. A min/max filter is pushed down to the scan, before any shuffle."""
    min_key, max_key = lookup.agg(F.min(key), F.max(key)).first()
    return skew_join(
        df.filter(col(key).between(min_key, max_key)),
        lookup.select(key).distinct(),
        key,
        "semi",
    )


def flag_matches(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's key exists in `lookup`, without duplicating rows."""
    keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = lookup.select(*keys).distinct().withColumn(flag_col, lit(True))
    return skew_join(df, lookup_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )
