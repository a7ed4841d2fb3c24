"""Quality rules: two hard thresholds, then robust multivariate outlier detection per language and source.

Everything here is a DataFrame operation; no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    asin,
    col,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    log,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from dialmart.llm.corpus import WORD_PATTERN, text_or_empty
from dialmart.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_estimates,
    snap_to_grid,
    squared_distance,
)
from dialmart.operators.joins import skew_join
from dialmart.session import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Ratio features, as (numerator, denominator, minimum standard deviation per group).
# Clean prose occasionally repeats a line or phrase, but rarely has a high ratio of symbols or capitals.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.08),
    ("n_dup_lines", "n_lines", 0.25),
    ("n_repeat_words", "n_words", 0.2),
)
_WORD_LENGTH_SPREAD = 0.08
_REPEAT_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality checks.

    Attributes:
        min_words: hard minimum on a document's word count.
        max_repeat_percent: hard maximum on the percentage of words covered by repeated trigrams.
        confidence: the chi-square quantile beyond which a Mahalanobis distance marks an outlier.
        support: the fraction of each group assumed to be inliers.
        min_group: minimum documents per group. A smaller (language, source) group falls back to its
            language, then to the whole corpus. No outliers are flagged in a corpus below this size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    confidence: float = 0.9999
    support: float = 0.6
    min_group: int = 30


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `distance` and `kept` for each input row.

    `distance` is the Mahalanobis distance of the text's transformed features from the robust
    estimate for its language and source. It is null if the text failed a hard threshold, since such
    texts are excluded from fitting, or if the corpus is too small to fit an estimate.

    Null text is treated as empty and fails. A null language or source forms its own group. Null and
    duplicate ids pass through, and duplicate rows are each counted and get the same result. Texts
    are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_verdicts(docs_df, col("doc_id"), rules).withColumnRenamed(
        "row", "doc_id"
    )


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns.

    Each row is materialized with its counts, which avoids shuffling the text to join the results back.
    """
    return _compute_verdicts(docs_df, struct("*"), rules).filter("kept").select("row.*")


def text_counts(text: Column) -> Column:
    """Compute a text's `COUNT_COLUMNS` as a struct. Lines without any words are ignored."""

    def build_counts(words: Column, lines: Column) -> Column:
        return struct(
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
            regexp_count(text, lit(r"\p{Lu}")),
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_counts(words, lines)),
    )
    return counts.cast(
        "struct<" + ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS) + ">"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it repeatedly or in a loop."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting the n-grams by hash makes duplicates adjacent."""

    def hash_ngram(start: Column) -> Column:
        return struct(
            xxhash64(*[words[start + i] for i in range(_REPEAT_WINDOW_WORDS)]).alias(
                "hash"
            ),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == get(sorted_ngrams, i - 1)["hash"]) | (
                ngram["hash"] == get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(
                start - get(starts, i - 1), lit(_REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngrams = sort_array(
        transform(sequence(lit(0), size(words) - _REPEAT_WINDOW_WORDS), hash_ngram)
    )
    return when(
        size(words) > _REPEAT_WINDOW_WORDS,
        _let(_let(ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _scope_key(*columns: str) -> Column:
    return to_json(
        array(lit("corpus"), *[col(name).cast("string") for name in columns])
    )


def _compute_verdicts(
    docs_df: DataFrame, payload: Column, rules: QualityRules
) -> DataFrame:
    scopes = array(
        _scope_key("lang", "source"), _scope_key("lang"), _scope_key()
    ).alias("scopes")
    counts_df = docs_df.select(
        payload.alias("row"), scopes, inline(array(text_counts(text_or_empty())))
    )
    is_short = col("n_words") < max(rules.min_words, 1)
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    counts_df = materialize(
        counts_df.withColumn("base_failed", is_short | is_repetitive)
    )

    # Bring the features closer to a normal distribution: arcsine square root for proportions, log for mean word length.
    features = [
        asin(sqrt(col(numerator) / col(denominator)))
        for numerator, denominator, _ in _RATIO_FEATURES
    ]
    features.append(log(col("word_chars") / col("n_words")))
    min_stddevs = [*(stddev for _, _, stddev in _RATIO_FEATURES), _WORD_LENGTH_SPREAD]
    features_df = counts_df.withColumn(
        "vector", when(~col("base_failed"), snap_to_grid(features))
    )

    points_df = features_df.filter(~col("base_failed")).select(
        explode("scopes").alias("scope"), "vector"
    )
    estimates_df = fit_robust_estimates(
        points_df, min_stddevs, rules.support, rules.min_group
    )
    scored_df = skew_join(
        features_df, _most_specific_estimates(counts_df, estimates_df), "scopes"
    )
    scored_df = scored_df.withColumn(
        "distance", sqrt(squared_distance(len(min_stddevs)))
    )
    is_outlier = (
        col("distance") > chi_square_quantile(rules.confidence, len(min_stddevs)) ** 0.5
    )
    passes_rules = ~col("base_failed") & ~is_outlier.eqNullSafe(True)
    return scored_df.select(
        "row", *COUNT_COLUMNS, "base_failed", "distance", passes_rules.alias("kept")
    )


def _most_specific_estimates(
    counts_df: DataFrame, estimates_df: DataFrame
) -> DataFrame:
    """Return the first available estimate for each `scopes` array, which is ordered from most to least specific."""
    candidates_df = (
        counts_df.select("scopes")
        .distinct()
        .select("scopes", posexplode("scopes").alias("width", "scope"))
    )
    grouped = skew_join(candidates_df, estimates_df, "scope", "inner").groupBy("scopes")
    return materialize(
        grouped.agg(
            *[min_by(name, "width").alias(name) for name in ("centre", "whitener")]
        )
    )
