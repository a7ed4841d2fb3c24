"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is first filled with full copies of the source. The remaining words come from
sampling documents for one extra copy. Documents with an inclusion probability of 1 are always
selected; the rest are ranked by their random odds divided by their inclusion odds. The sample has a
fixed word budget: it consists of the lowest-ranked documents whose total is closest to the remainder.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dialmart.llm.corpus import (
    WORD_PATTERN,
    pack_rows,
    with_exclusive_prefix_sum,
    text_or_empty,
)
from dialmart.operators.joins import skew_join
from dialmart.session import materialize

# Number of rank bins per source. Word counts are aggregated per bin, so only the cutoff bin needs sorting.
_RANK_BINS = 1 << 14


@dataclass(frozen=True)
class MixtureConfig:
    """Size and sampling settings for a data mixture.

    Attributes:
        scale: target word count of the mixture, as a multiple of the total input word count.
        max_copies: maximum number of copies of a document. This caps each source's target, and
            any shortfall is redistributed to the other sources by weight.
        length_power: inclusion probabilities are proportional to a document's word count raised to
            this power. 0 gives uniform probabilities; higher values favour long documents.
        seed: random seed for sampling.
    """

    scale: float = 1.5
    max_copies: int = 2
    length_power: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if self.scale < 0 or self.max_copies < 1 or self.length_power < 0:
            raise ValueError(
                "scale and length_power must not be negative, and max_copies must be at least 1"
            )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each source a `weight` from `cycle` round-robin, ordering sources by code point with nulls last."""
    ranked_df = with_exclusive_prefix_sum(
        docs.select("source").distinct(), [asc_nulls_last("source")], lit(1), "place"
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Returns one row per input row, with `doc_id`, `source`, `size`, `source_size`, `target`, `inclusion` and `copies`.

    `weights` has `source` and `weight` columns. Duplicate entries are summed, and sources without a
    positive weight get no copies. Sizes are word counts. Each source deviates from its target by at
    most half the size of the document at the sample cutoff. Sampling is deterministic.

    Null or empty texts have size 0 and are never selected; long texts are counted in full. A null
    source is treated like any other source. The random draw is a hash of id and text, so null and
    duplicate ids are safe; rows with the same id and text tie and are selected or excluded together.
    Other columns are ignored, and empty input produces no rows.
    """
    sized_df = materialize(docs.select("doc_id", *_sampling_columns(config)))
    allocated_df = _with_copies(
        sized_df, _build_sampling_plan(sized_df, weights, config), config
    )
    return allocated_df.select(
        "doc_id", "source", "size", "source_size", "target", "inclusion", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Repeat each row of `docs` the number of times given by `allocate_copies`, preserving all columns."""
    plan = _build_sampling_plan(
        materialize(docs.select(*_sampling_columns(config))), weights, config
    )
    allocated_df = _with_copies(
        pack_rows(docs, *_sampling_columns(config)), plan, config
    )
    return allocated_df.select(inline(array_repeat("row", col("copies"))))


def _sampling_columns(config: MixtureConfig) -> list[Column]:
    """Return the `source`, `size` (word count) and `draw` (uniform on the open interval (0, 1)) columns."""
    hash_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), "doc_id", text_or_empty()), 12
    )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    return [
        col("source"),
        word_count.alias("size"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
    ]


def _with_sampling_rank(
    sized_df: DataFrame, plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Join the per-source plan and add the `inclusion` probability and `rank`, q / (1 + q) for the odds ratio q."""
    inclusion = least(lit(1.0), col("rate") * F.pow("size", config.length_power))
    odds_numerator = col("draw") * (1 - inclusion)
    odds_denominator = (1 - col("draw")) * inclusion
    joined_df = skew_join(sized_df, plan, "source", "inner", nulls_match=True)
    return joined_df.withColumns(
        {
            "inclusion": inclusion,
            "rank": odds_numerator / (odds_numerator + odds_denominator),
        }
    )


def _with_copies(
    sized_df: DataFrame, plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    is_sampled = (col("rank") <= col("last_rank")).eqNullSafe(True)
    copies = when(
        col("size") > 0, col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)
    return _with_sampling_rank(sized_df, plan, config).withColumn("copies", copies)


def _build_sampling_plan(
    sized_df: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return one row per source with the parameters needed to compute each document's copy count independently."""
    size_histogram_df = materialize(
        sized_df.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    rates_df = materialize(
        _inclusion_rates(
            size_histogram_df,
            _allocate_targets(size_histogram_df, weights, config),
            config,
        )
    )
    ranked_df = _with_sampling_rank(sized_df, rates_df, config).filter(
        (col("size") > 0) & (col("missing") > 0)
    )
    return materialize(
        skew_join(rates_df, _rank_cutoffs(ranked_df), "source", nulls_match=True)
    )


def _allocate_targets(
    size_histogram_df: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Allocate the word budget across sources by weight.

    Uses water-filling: the words per unit of weight increase until no additional source reaches its cap.
    """
    totals_df = size_histogram_df.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    positive_weights_df = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources_df = materialize(
        skew_join(totals_df, positive_weights_df, "source", nulls_match=True).fillna(
            {"weight": 0.0}
        )
    )
    max_words = col("source_size").cast("double") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * col("weight") >= max_words
        remaining_budget = config.scale * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        next_words_per_weight = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.select(
                "source",
                "source_size",
                least(max_words, words_per_weight * col("weight")).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _inclusion_rates(
    size_histogram_df: DataFrame, targets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each source's `whole_copies`, remaining word count (`missing`) and sampling `rate`.

    The rate makes the expected sample size equal to `missing`. Each size threshold gives a candidate
    rate by assuming that all larger documents are always selected; the correct rate is the maximum.
    """
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
        "int"
    )
    remainders_df = targets.withColumns(
        {
            "whole_copies": whole_copies,
            "missing": col("target") - whole_copies * col("source_size"),
        }
    )
    size_window = Window.partitionBy("source").orderBy("size")
    guaranteed_words = col("source_size") - F.sum("words").over(size_window)
    weighted_words = F.sum(col("words") * F.pow("size", config.length_power)).over(
        size_window
    )
    return (
        skew_join(size_histogram_df, remainders_df, "source", "inner", nulls_match=True)
        .withColumn(
            "rate", try_divide(col("missing") - guaranteed_words, weighted_words)
        )
        .groupBy(*remainders_df.columns)
        .agg(greatest(F.max("rate"), lit(0.0)).alias("rate"))
    )


def _rank_cutoffs(ranked_df: DataFrame) -> DataFrame:
    """Compute each source's cutoff, `last_rank`. A document is selected if at least half of it fits the word budget."""

    def aggregate_cumulative_words(df: DataFrame, order_col: str) -> DataFrame:
        totals_df = df.groupBy("source", "missing", order_col).agg(
            F.sum("size").alias("words"), F.max("rank").alias("top")
        )
        window = Window.partitionBy("source").orderBy(order_col)
        return totals_df.withColumns(
            {
                "before": F.sum("words").over(window) - col("words"),
                "top_before": lag("top").over(window),
            }
        )

    binned_df = ranked_df.select(
        "source",
        "missing",
        "size",
        "rank",
        floor(col("rank") * _RANK_BINS).alias("bin"),
    )
    candidate_bins_df = aggregate_cumulative_words(binned_df, "bin").filter(
        col("before") < col("missing")
    )
    cutoff_bin = F.max(
        struct("bin", (col("missing") - col("before")).alias("missing"), "top_before")
    )
    cutoff_bins_df = materialize(
        candidate_bins_df.groupBy("source")
        .agg(cutoff_bin.alias("ending"))
        .select("source", "ending.*")
    )
    cutoff_docs_df = skew_join(
        binned_df.drop("missing"),
        cutoff_bins_df,
        ["source", "bin"],
        "inner",
        nulls_match=True,
    )
    within_budget_df = aggregate_cumulative_words(cutoff_docs_df, "rank").filter(
        col("before") + col("words") / 2 <= col("missing")
    )
    selected_ranks_df = within_budget_df.select("source", "top").union(
        cutoff_bins_df.select("source", "top_before")
    )
    return selected_ranks_df.groupBy("source").agg(F.max("top").alias("last_rank"))
