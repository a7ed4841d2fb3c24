"""URL filtering with host and path rules and a block list, prefiltered by a blocked Bloom filter.

The Bloom filter (Putze, Sanders and Singler, 2007) rules out nearly all unlisted URLs map-side. Only
candidate matches are shuffled, into an exact hash join with the block list that removes false positives.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from dialmart.llm.corpus import pack_rows
from dialmart.llm.workers import make_batch_udf
from dialmart.operators.joins import skew_join
from dialmart.session import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# A block is one cache line of eight 64-bit words. A key sets one bit in each word of one block.
_WORDS, _BLOCK_BYTES = 8, 64
_BLOCK_MULTIPLIER = 0x5BD1E995


class UrlRule(NamedTuple):
    """A rule that applies `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name in the output, such as `example.org/news/`."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and a `/`, `?` or `#`; empty if there is no `://`."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a `?` or `#`."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user info, default port, `www.`, trailing dots and slashes, fragment and
    tracking parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        url_host(url), r"(?s)^(.*@)?(www\.)?|(?<!\.)\.*+(:80|:443)?\z", ""
    )
    path = regexp_replace(url_path(url), r"(?<!/)/++\z", "")
    parameters = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(_part(url, 1) != "", concat_ws("?", concat(host, path), query))


def build_bloom_filter(hashes: DataFrame, blocks: int) -> np.ndarray:
    """Build a Bloom filter of `blocks` blocks from the `hash` column. Bits are aggregated in Spark, then collected."""
    key = col("hash")
    block_index = (
        shiftrightunsigned(key, 32) * _BLOCK_MULTIPLIER + key.bitwiseAND(0xFFFFFFFF)
    ) % blocks
    word_aggs = [
        expr(f"bit_or(shiftleft(1L, int(shiftright(hash, {6 * n}) & 63))) AS word_{n}")
        for n in range(_WORDS)
    ]
    block_table = hashes.groupBy(block_index.alias("block")).agg(*word_aggs).toArrow()
    bits = np.zeros((blocks, _WORDS), np.int64)
    for n in range(_WORDS):
        bits[block_table["block"].to_numpy(), n] = block_table[f"word_{n}"].to_numpy()
    return bits


def might_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash against the Bloom filter. False positives are possible; false negatives are not."""
    block_indices = (
        ((hashes >> 32) & 0xFFFFFFFF) * _BLOCK_MULTIPLIER + (hashes & 0xFFFFFFFF)
    ) % len(bits)
    bit_positions = (hashes[:, None] >> (6 * np.arange(_WORDS))) & 63
    return ((bits[block_indices] >> bit_positions) & 1).all(axis=1)


def evaluate_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    bits_per_url: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Evaluate each page's `url`, adding its `host`, `path`, matching `rule`, `listed` flag and `verdict`.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule.
    If no rule matches, a page is blocked when its canonical URL equals that of a `url` in `block_list`.

    The Bloom filter is broadcast and capped at `max_filter_bytes`. A longer list gets fewer bits
    per URL, which sends more false positives to the join but does not affect verdicts.

    Null URLs and URLs without a host get an empty host and path and are allowed; in the block list they
    are ignored. Duplicate pages are preserved, and duplicate list entries cause no fan-out. Other
    columns pass through unless they collide with an output column. Empty input returns no rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    spark, url = pages.sparkSession, col("url")
    listed_urls = materialize(
        block_list.select(canonical_url(url).alias("canonical")).dropna().distinct()
    )
    target_blocks = (
        min(listed_urls.count() * bits_per_url // 8, max_filter_bytes) // _BLOCK_BYTES
    )
    # An odd block count makes the block index depend on all bits of the hash.
    bits = build_bloom_filter(
        listed_urls.select(xxhash64("canonical").alias("hash")),
        max(target_blocks - 1, 0) | 1,
    )
    broadcast_filter = spark.sparkContext.broadcast(bits)
    probe_udf = make_batch_udf(
        spark,
        lambda hashes: [
            pa.array(might_contain(broadcast_filter.value, hashes.to_numpy()))
        ],
        "boolean",
    )

    output_cols = ("host", "path", "rule", "listed", "verdict")
    url_cols = (
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical"),
    )
    probed = pack_rows(pages.drop(*output_cols), *url_cols).withColumn(
        "possible", probe_udf(xxhash64("canonical"))
    )
    lookup = listed_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    candidates = skew_join(probed.filter("possible"), lookup, "canonical")
    all_pages = candidates.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    ).fillna({"listed": False})
    with_rules = all_pages.withColumn("fitting", _longest_matching_rule(rules))
    verdict = coalesce("fitting.verdict", when(col("listed"), BLOCK).otherwise(ALLOW))
    return with_rules.select(
        "row.*", "host", "path", "fitting.rule", "listed", verdict.alias("verdict")
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY_PATTERN, group)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
