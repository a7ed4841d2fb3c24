"""Rollup aggregations with exact distinct counts."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    collect_list,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from dialmart.functions.measures import sum_if


def rollup_with_distinct(
    df: DataFrame,
    dimensions: Sequence[str],
    levels: Iterable[int],
    sums: Mapping[str, Column],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Compute sums and exact distinct counts at several rollup levels of a few low-cardinality dimensions.

    Each level is a bitmask, returned as `rolled_up`, with a bit set for every dimension it
    aggregates over. The first dimension is the most significant bit. `sums` maps output columns to
    the expressions to sum, and `distinct_counts` maps them to the columns to count.

    `cube` with distinct counts shuffles every row once per level and count. Instead, this
    pre-aggregates to one row per cube cell and counted value, then collects each value's cells into
    an array. Duplicates at every level are detected within that array, so a task explodes one value
    at a time and holds only per-cell counts. Even for a hot value, the array size is bounded by the
    number of cells.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    counted_values = array(
        *[col(name).cast("string") for name in distinct_counts.values()]
    )
    cells_by_value = (
        df.select(
            *dimensions,
            *[expr.alias(name) for name, expr in sums.items()],
            posexplode(counted_values),
        )
        .groupBy(*dimensions, "pos", "col")
        .agg(*sum_exprs)
        .groupBy("pos", "col")
        .agg(collect_list(struct(*dimensions, *sums)).alias("entries"))
    )
    bits = {name: len(dimensions) - 1 - index for index, name in enumerate(dimensions)}

    def roll_up_entry(entry: Column) -> Column:
        keys = [
            when(bit_get("rolled_up", lit(bit)) == 0, entry[name]).alias(name)
            for name, bit in bits.items()
        ]
        return struct(
            struct(*keys).alias("cell"), *[entry[name].alias(name) for name in sums]
        )

    def flag_first_in_cell(entry: Column, index: Column) -> Column:
        return entry.withField(
            "is_first", ~entry["cell"].eqNullSafe(get("entries", index - 1)["cell"])
        )

    is_counted = col("is_first") & col("col").isNotNull()
    return (
        cells_by_value.withColumn("rolled_up", explode(lit(list(levels))))
        .withColumn("entries", sort_array(transform("entries", roll_up_entry)))
        .select(
            "rolled_up", "pos", "col", inline(transform("entries", flag_first_in_cell))
        )
        .groupBy("rolled_up", *[col("cell")[name].alias(name) for name in dimensions])
        .agg(
            *[sum_if(col("pos") == 0, name).alias(name) for name in sums],
            *[
                count_if(is_counted & (col("pos") == pos)).alias(name)
                for pos, name in enumerate(distinct_counts)
            ],
        )
    )
