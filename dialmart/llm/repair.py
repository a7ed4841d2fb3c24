"""Re-Pair grammar compression (Larsson and Moffat, 1999) of one shard's token ids.

The most frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass
batches all pairs near the highest frequency, so it needs only a few vectorized operations.
"""

from typing import NamedTuple

import numpy as np

from dialmart.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

# Each pass selects the pairs whose frequency is at least this fraction of the highest frequency.
_FREQUENCY_BAND = 1 / 16
_SLOTS_PER_PAIR = 8
_CHUNK_SIZE = 1 << 16

# While all symbols fit in 16 bits, a pair fits in 32, which roughly halves sorting and hashing time.
_NARROW_SYMBOLS = 1 << 16


class Grammar(NamedTuple):
    """Symbols below `terminals` are token ids. Symbol `terminals + r` expands to `left[r]` followed by `right[r]`."""

    terminals: int
    left: np.ndarray
    right: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray


def compress(ids: np.ndarray, min_count: int = 4, min_saving: float = 0.02) -> Grammar:
    """Losslessly compress `ids` into a grammar.

    Args:
        min_count: minimum occurrences for a pair to get a rule, since each rule costs three integers to store.
        min_saving: stop once a pass over all eligible pairs shrinks the sequence by no more than this fraction.
    """
    n_terminals = int(ids.max(initial=0)) + 1
    sequence = ids.astype(np.uint16 if n_terminals <= _NARROW_SYMBOLS else np.uint32)
    rules = np.zeros((0, 2), np.uint32)
    lengths = np.ones(n_terminals, np.uint32)
    threshold = len(sequence)
    while len(sequence) > min_count:
        pairs, threshold = _frequent_pairs(sequence, threshold // 2, min_count)
        positions, rule_indices, new_rules = _select_replacements(
            sequence, pairs, min_count
        )
        prev_length = len(sequence)
        next_symbol = len(lengths)
        new_rules = new_rules.view(sequence.dtype).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
        )
        if len(lengths) > _NARROW_SYMBOLS:
            sequence = sequence.astype(np.uint32, copy=False)
        sequence = _replace(sequence, positions, next_symbol + rule_indices)
        if (
            threshold == min_count
            and prev_length - len(sequence) <= min_saving * prev_length
        ):
            break
    return Grammar(
        n_terminals,
        *rules.T.copy(),
        lengths[n_terminals:],
        sequence.astype(np.uint32, copy=False),
    )


class Decoder:
    """Random-access grammar decoder that expands only the symbols overlapping the requested range."""

    def __init__(self, grammar: Grammar):
        self._grammar = grammar
        self._lengths = np.concatenate(
            [np.ones(grammar.terminals, np.int64), grammar.expansion_lengths]
        )
        self._starts = lengths_to_offsets(self._lengths[grammar.sequence])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in the range `[start, stop)`, which must lie within the shard."""
        n_terminals, left, right, _, sequence = self._grammar
        first = np.searchsorted(self._starts, start, "right") - 1
        last = np.searchsorted(self._starts, stop)
        symbols = sequence[first:last]
        positions = self._starts[first:last] - self._starts[first]
        ids = np.empty(self._starts[last] - self._starts[first], "<u4")
        while len(symbols):
            ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            rules = symbols.take(nonterminal_indices) - np.int64(n_terminals)
            positions = positions.take(nonterminal_indices)
            left_symbols = left.take(rules)
            symbols = np.concatenate([left_symbols, right.take(rules)])
            positions = np.concatenate(
                [positions, positions + self._lengths.take(left_symbols)]
            )
        return ids[start - self._starts[first] : stop - self._starts[first]]


def pack(numbers: np.ndarray) -> bytes:
    """Bit-pack unsigned integers at a fixed width: their count, their low 16 bits, then a bit plane per higher bit in use."""
    bit_width = int(numbers.max(initial=0)).bit_length()
    planes = [
        np.packbits((numbers >> bit).astype(np.uint8) & 1).tobytes()
        for bit in range(16, bit_width)
    ]
    return b"".join(
        [len(numbers).to_bytes(4, "little"), numbers.astype("<u2").tobytes(), *planes]
    )


def unpack(data: bytes) -> np.ndarray:
    """Decode the integers serialized by `pack`."""
    count = int.from_bytes(data[:4], "little")
    numbers = np.frombuffer(data, "<u2", count, 4).astype(np.uint32)
    if count:
        planes = np.frombuffer(data, np.uint8, offset=4 + 2 * count).reshape(
            -1, (count + 7) // 8
        )
        for bit, plane in enumerate(planes, 16):
            numbers |= np.unpackbits(plane, count=count).astype(np.uint32) << bit
    return numbers


def _adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Return an overlapping, zero-copy view of adjacent pairs as integers, with the first symbol in the low bits."""
    return np.ndarray(
        len(sequence) - 1,
        f"<u{2 * sequence.itemsize}",
        sequence,
        strides=(sequence.itemsize,),
    )


def _frequent_pairs(
    sequence: np.ndarray, max_threshold: int, min_count: int
) -> tuple[np.ndarray, int]:
    """Return one pass's candidate pairs in ascending order of frequency, and the frequency threshold applied.

    Ties are broken by hash, so that a long repeated passage shrinks along its whole length in one pass.
    """
    sorted_pairs = np.sort(_adjacent_pairs(sequence))
    is_boundary = np.ones(len(sorted_pairs) + 1, bool)
    np.not_equal(sorted_pairs[1:], sorted_pairs[:-1], out=is_boundary[1:-1])
    # Locate only runs of at least `min_count` equal pairs, to filter out the many rare pairs early.
    shifted = sorted_pairs[min_count - 1 :]
    is_frequent = shifted == sorted_pairs[: len(shifted)]
    run_starts = np.flatnonzero(is_frequent & is_boundary[: len(shifted)])
    counts = (
        np.flatnonzero(is_frequent & is_boundary[min_count:]) + min_count - run_starts
    )
    threshold = max(
        min_count, min(max_threshold, int(counts.max(initial=0) * _FREQUENCY_BAND))
    )
    pairs = sorted_pairs[run_starts[counts >= threshold]]
    counts = counts[counts >= threshold]
    return (
        pairs[
            np.argsort(
                (counts.astype(np.uint64) << 32)
                | (mix64(pairs.astype(np.uint64)) >> 32)
            )
        ],
        threshold,
    )


def _find_occurrences(
    sequence: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and pair index of each match. On a hash collision, the rarer pair is deferred to a later pass."""
    table_bits = (len(pairs) * _SLOTS_PER_PAIR).bit_length() + 1
    key_bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(GOLDEN_RATIO_64 >> (64 - key_bits))
    shift = max(key_bits - table_bits, 0)
    hash_table = np.zeros(1 << table_bits, np.int32)
    np.maximum.at(
        hash_table,
        (pairs * multiplier) >> shift,
        np.arange(1, len(pairs) + 1, dtype=np.int32),
    )
    all_pairs = _adjacent_pairs(sequence)
    positions = []
    pair_indices = []
    for start in range(0, len(all_pairs), _CHUNK_SIZE):
        keys = all_pairs[start : start + _CHUNK_SIZE].copy()
        entries = hash_table.take(((keys * multiplier) >> shift).astype(np.int64))
        hits = np.flatnonzero(entries != 0)
        entries = entries.take(hits) - 1
        matches = np.flatnonzero(pairs.take(entries) == keys.take(hits))
        positions.append((hits.take(matches) + start).astype(np.int32))
        pair_indices.append(entries.take(matches))
    return np.concatenate(positions), np.concatenate(pair_indices)


def _select_replacements(
    sequence: np.ndarray, pairs: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-overlapping positions to replace, the new rule index for each, and the pairs of those rules.

    Overlaps are resolved in favour of the more frequent pair or, within a run of one symbol, the even position.
    """
    positions, pair_indices = _find_occurrences(sequence, pairs)
    priority = 2 * pair_indices + 1 - (positions & 1)
    overlaps_next = np.diff(positions) == 1
    next_has_priority = np.diff(priority) > 0
    is_selected = np.ones(len(positions), bool)
    is_selected[:-1] &= ~(overlaps_next & next_has_priority)
    is_selected[1:] &= ~(overlaps_next & ~next_has_priority)
    selected = np.flatnonzero(is_selected)
    positions = positions.take(selected)
    pair_indices = pair_indices.take(selected).astype(np.int64)
    is_used = np.bincount(pair_indices, minlength=len(pairs)) >= min_count
    selected = np.flatnonzero(is_used.take(pair_indices))
    return (
        positions.take(selected).astype(np.int64),
        (np.cumsum(is_used) - 1).take(pair_indices.take(selected)),
        pairs[is_used],
    )


def _replace(
    sequence: np.ndarray, positions: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Replace the pair at each position with the corresponding symbol and return the compacted sequence."""
    sequence[positions] = symbols
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    chunks = (
        slice(start, start + _CHUNK_SIZE)
        for start in range(0, len(sequence), _CHUNK_SIZE)
    )
    return np.concatenate(
        [sequence[chunk].compress(keep_mask[chunk]) for chunk in chunks]
    )
