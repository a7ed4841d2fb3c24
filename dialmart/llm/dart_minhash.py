"""Weighted word shingles, DartMinHash signatures (Christiani, 2020) and exact weighted Jaccard similarity.

Each shingle's hash seeds random points ("darts") in a weight-rank plane. A dart hits a text if it
falls below the shingle's weight in that text. Each dart maps to one of k buckets, and the signature
stores the minimum rank of the hits in each bucket. Two texts match in a bucket with probability
equal to their weighted Jaccard similarity. The plane is divided into regions of unit weight whose
rank range doubles from one to the next, and darts are generated only until all buckets are filled.
The cost is therefore about O(shingles + k log k) rather than O(shingles * k).
"""

import math
from functools import cache
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialmart.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_offsets,
    hash_strings,
    mix64,
    chunk_by_size,
    concat_ranges,
    run_offsets,
    split_words,
)

# A dart's rank stores its region in the high bits and its position within the region in the low bits.
_REGION_BITS = 6
_EMPTY_RANK = np.iinfo(np.uint64).max
_FIRST_REGION_DARTS = 0.5
_DART_BATCH_SIZE = 1 << 16
_MAX_MATRIX_CELLS = 1 << 22


class WeightedSets(NamedTuple):
    """Each text's distinct shingles as 64-bit hashes, with their weights."""

    shingles: Ragged
    weights: np.ndarray


def weighted_shingles(
    texts: pa.Array, ngram_size: int, count_power: float
) -> WeightedSets:
    """Hash lowercased word n-grams, weighted by `count ** count_power`. Texts shorter than n yield one shingle."""
    words, vocabulary = split_words(texts)
    hashes = hash_strings(pc.utf8_lower(vocabulary)).take(words.values)
    padding = np.maximum(ngram_size - words.lengths, 0)
    hashes, offsets = np.insert(
        hashes, np.repeat(words.bounds[1:], padding), 0
    ), lengths_to_offsets(words.lengths + padding)
    shingles = np.zeros(len(hashes) - ngram_size + 1, np.uint64)
    for shift in range(ngram_size):
        shingles *= GOLDEN_RATIO_64
        shingles += hashes[shift : shift + len(shingles)]
    shingles = np.concatenate(
        [
            np.sort(shingles[start : stop - ngram_size + 1])
            for start, stop in pairwise(offsets.tolist())
        ]
    )
    offsets = offsets - (ngram_size - 1) * np.arange(len(offsets))
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts, append=len(shingles)).astype(float)
    return WeightedSets(
        Ragged(shingles.take(run_starts), np.searchsorted(run_starts, offsets)),
        counts**count_power,
    )


def compute_signatures(sets: WeightedSets, num_buckets: int) -> np.ndarray:
    """Compute one signature row per set, holding the minimum dart rank in each bucket."""
    signature_batches = []
    estimated_darts = np.maximum(
        sets.shingles.lengths, round(num_buckets * math.log(num_buckets))
    )
    for start, stop in chunk_by_size(estimated_darts, _DART_BATCH_SIZE):
        weights = sets.weights[sets.shingles.bounds[start] : sets.shingles.bounds[stop]]
        signature_batches.append(
            _earliest_darts(sets.shingles.rows(start, stop), weights, num_buckets)
        )
    return np.concatenate(signature_batches)


def pairwise_weighted_jaccard(sets: WeightedSets) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of each pair of different sets in a block.

    Each shingle is decomposed into layers, one per distinct weight it has across the sets. The sum
    of minimum weights is then a matrix product over the layers shared by at least two sets.
    """
    num_sets = len(sets.shingles.lengths)
    set_ids = sets.shingles.owners
    order = np.argsort(sets.shingles.values)
    doc_freqs = np.diff(run_offsets(sets.shingles.values[order]))
    order = order[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    order = order[
        np.lexsort(
            (-sets.weights[order], np.repeat(np.arange(len(doc_freqs)), doc_freqs))
        )
    ]
    weights = sets.weights[order]
    weight_ranks = concat_ranges(0, doc_freqs)
    layer_weights = (
        weights - np.append(weights[1:] * (weight_ranks[1:] > 0), 0)[: len(weights)]
    )
    layers = np.flatnonzero((layer_weights > 0) & (weight_ranks > 0))

    intersection = np.zeros((num_sets, num_sets))
    batch_size = max(_MAX_MATRIX_CELLS // num_sets, 1)
    for batch in np.split(layers, range(batch_size, len(layers), batch_size)):
        membership = np.zeros((num_sets, len(batch)))
        member_indices = order[
            concat_ranges(batch - weight_ranks[batch], weight_ranks[batch] + 1)
        ]
        membership[
            set_ids[member_indices],
            np.repeat(np.arange(len(batch)), weight_ranks[batch] + 1),
        ] = 1
        intersection += (membership * layer_weights[batch]) @ membership.T
    totals = np.bincount(set_ids, sets.weights)
    return intersection / (totals[:, None] + totals - intersection)


def _earliest_darts(
    shingles: Ragged, weights: np.ndarray, num_buckets: int
) -> np.ndarray:
    level_counts = np.ceil(weights).astype(np.int64)
    levels = concat_ranges(0, level_counts)
    keys = mix64(
        np.repeat(shingles.values, level_counts) ^ mix64(levels.view(np.uint64))
    )
    set_ids = np.repeat(shingles.owners, level_counts)
    residual_weights = np.repeat(weights, level_counts) - levels
    min_ranks = np.full((len(shingles.lengths), num_buckets), _EMPTY_RANK)
    for region in count():
        seeds = mix64(keys + np.uint64(region))
        dart_counts = np.searchsorted(_poisson_thresholds(region), seeds)
        darts = mix64(
            np.repeat(seeds, dart_counts)
            + concat_ranges(1, dart_counts).view(np.uint64) * GOLDEN_RATIO_64
        )
        flat_indices = np.repeat(set_ids * num_buckets, dart_counts) + (
            ((darts >> 32) * num_buckets) >> 32
        ).view(np.int64)
        if residual_weights.min() < 1:
            is_hit = mix64(darts) / 2.0**64 < np.repeat(residual_weights, dart_counts)
            darts = darts[is_hit]
            flat_indices = flat_indices[is_hit]
        ranks = ((darts * GOLDEN_RATIO_64) >> _REGION_BITS) | np.uint64(
            region << (64 - _REGION_BITS)
        )
        np.minimum.at(min_ranks.ravel(), flat_indices, ranks)
        has_empty_bucket = (min_ranks == _EMPTY_RANK).any(axis=1)
        if not has_empty_bucket.any():
            return min_ranks
        is_active = has_empty_bucket[set_ids]
        keys = keys[is_active]
        set_ids = set_ids[is_active]
        residual_weights = residual_weights[is_active]


@cache
def _poisson_thresholds(region: int) -> np.ndarray:
    """Return the Poisson CDF scaled to uint64, for inverse transform sampling of a region's dart count from a hash."""
    mean = _FIRST_REGION_DARTS * 2**region
    pmf = [
        math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
        for n in range(int(mean + 8 * mean**0.5) + 9)
    ]
    return (np.minimum(np.cumsum(pmf), 1 - 2.0**-53) * 2.0**64).astype(np.uint64)
