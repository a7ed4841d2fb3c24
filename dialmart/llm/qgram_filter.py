"""Approximate passage matching with a q-gram filter and banded alignment (Rasmussen, Stoye and Myers, 2006).

If a passage of m characters matches a text with at most k edits, they share at least m + 1 - q(k + 1)
q-grams, all on k + 1 adjacent diagonals of the alignment matrix. Shared q-grams are therefore counted
in overlapping diagonal bands, and only bands that meet this bound are aligned. There are no false negatives.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from dialmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64,
    chunk_by_size,
    concat_ranges,
    run_offsets,
)

# Sentinels that never occur in normalised text: the separator between texts, and padding for short passages.
_GAP, _FILLER = 0, 1
_SPACE = ord(" ")

_HITS_AT_ONCE = 1 << 21
_BAND_BATCH_SIZE = 1 << 11
_SLOTS_PER_GRAM = 16


@dataclass(frozen=True)
class MatchRule:
    """Match criteria. Lengths refer to normalised text: lower case, with non-alphanumeric runs collapsed to a space.

    Attributes:
        passage_chars: items are split into passages of this length with 50% overlap. A shorter item is one passage.
        error_rate: edits allowed per passage character, capped so that a shared q-gram is still guaranteed.
        min_chars: minimum item length. Shorter items can match by chance and are not evidence of contamination.
        q: q-gram length, at most 8.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    min_chars: int = 24
    q: int = 7

    def __post_init__(self):
        if not (
            1 <= self.q <= 8
            and self.q <= self.min_chars <= self.passage_chars
            and self.error_rate >= 0
        ):
            raise ValueError(
                "need 1 <= q <= 8, q <= min_chars <= passage_chars and error_rate >= 0"
            )

    def budget(self, length):
        """Return the maximum edit distance allowed for a passage of this length."""
        return np.minimum(
            np.floor(length * self.error_rate + 1e-9).astype(np.int64),
            length // self.q - 1,
        )


def normalise(
    texts: Sequence[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise and concatenate texts into one symbol array, with `gap` non-matching separators around each.

    Also returns the mask of retained characters and each text's start offset, both relative to the unfiltered array.
    """
    starts = lengths_to_offsets([len(text) + gap for text in texts]) + gap
    joined = (" " * gap).join(["", *texts, ""])
    symbols = _case_folding_table().take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    )
    symbols[(starts[:, None] - np.arange(1, gap + 1)).ravel()] = _GAP
    keep_mask = np.append(True, (symbols[1:] != _SPACE) | (symbols[:-1] > _SPACE))
    return symbols[keep_mask], keep_mask, starts


class PassageIndex:
    """Inverted q-gram index over the passages of the given items."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        self._rule = rule
        self._width = max(int(rule.budget(rule.passage_chars)), 1)
        self._items, self._passages, self._lengths = _split_passages(items, rule)
        self._budgets = rule.budget(self._lengths)
        self._needed = self._lengths + 1 - rule.q * (self._budgets + 1)

        gram_counts = self._lengths - rule.q + 1
        passage_ids = np.repeat(np.arange(len(gram_counts)), gram_counts)
        offsets = concat_ranges(0, gram_counts)
        self._bits = max(len(offsets) * _SLOTS_PER_GRAM, 2).bit_length()
        slots = self._slots(self._passages.ravel())[
            passage_ids * rule.passage_chars + offsets
        ]
        # Entries are bit-packed so that adding a text position gives the hit's passage id and diagonal.
        self._entries = ((passage_ids << 32) + rule.passage_chars - offsets)[
            np.argsort(slots, kind="stable")
        ]
        self._firsts = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._firsts) > 0

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return sorted (text, item, start, stop, edits) rows for every span that matches a passage of an item.

        Texts and items are identified by index. Spans are code point offsets into the original text.
        """
        symbols, keep_mask, starts = normalise(texts, 4 * self._width + 1)
        matches = [np.zeros((0, 4), np.int64)]
        for passage_ids, diagonals in self._promising_bands(symbols):
            for pos in range(0, len(passage_ids), _BAND_BATCH_SIZE):
                batch = slice(pos, pos + _BAND_BATCH_SIZE)
                matches.append(
                    merge_overlaps(
                        self._align(symbols, passage_ids[batch], diagonals[batch])
                    )
                )
        item_ids, start, stop, edits = merge_overlaps(np.concatenate(matches)).T
        source_pos = np.flatnonzero(keep_mask)
        text_ids = np.searchsorted(starts, source_pos[(start + stop) // 2], "right") - 1
        lengths = np.array([len(texts[i]) for i in text_ids], np.int64)
        start, stop = (
            np.clip(pos - starts[text_ids], 0, lengths)
            for pos in (source_pos[start], source_pos[stop - 1] + 1)
        )
        return np.column_stack([text_ids, item_ids, start, stop, edits])[
            np.lexsort((item_ids, start, text_ids))
        ]

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Hash collisions only add hits."""
        grams = sliding_uint64((symbols ^ (symbols >> 8)).astype(np.uint8)) << (
            64 - 8 * self._rule.q
        )
        grams ^= grams >> 29
        grams *= GOLDEN_RATIO_64
        grams >>= 64 - self._bits
        return grams.view(np.int64)

    def _promising_bands(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage ids and first diagonals of the two-bin bands that meet the hit threshold.

        Hits are expanded in bounded-size chunks that overlap by the maximum match length.
        """
        slots = self._slots(symbols)
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots.take(positions)
        offsets = self._firsts.take(slots)
        counts = self._firsts.take(slots + 1) - offsets
        for start, stop in chunk_by_size(counts, _HITS_AT_ONCE):
            chunk = slice(
                start,
                np.searchsorted(
                    positions,
                    positions[stop - 1] + self._rule.passage_chars + self._width,
                ),
            )
            hits = self._entries.take(
                concat_ranges(offsets[chunk], counts[chunk])
            ) + np.repeat(positions[chunk], counts[chunk])
            bins = np.sort(hits // self._width)
            bounds = run_offsets(bins)
            bins = bins.take(bounds[:-1])
            bin_hits = np.diff(bounds)
            band_hits = bin_hits + np.append(bin_hits[1:] * (np.diff(bins) == 1), 0)
            passage_ids = (bins * self._width + self._width - 1) >> 32
            selected = np.flatnonzero(band_hits >= self._needed.take(passage_ids))
            yield passage_ids[selected], bins[selected] * self._width - (
                passage_ids[selected] << 32
            ) - self._rule.passage_chars

    def _align(
        self, symbols: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return (item, start, stop, edits) rows for the bands whose best alignment is within the edit budget.

        The band is widened by the budget, since an alignment may drift from its hits' diagonals. Each cell
        stores its edit count times `edit_cost`, plus the lane (diagonal within the band) where its path began.
        """
        edit_cost = num_lanes = 4 * self._width
        lane_ids = np.arange(num_lanes, dtype=np.int32)[:, None]
        starts = diagonals - self._width
        lengths = self._lengths[passage_ids]
        window = symbols.take(
            starts + np.arange(self._rule.passage_chars + num_lanes)[:, None],
            mode="clip",
        )
        cells = np.repeat(lane_ids, len(passage_ids), axis=1)
        last_row = cells.copy()
        for row, passage_symbols in enumerate(self._passages[passage_ids].T):
            deletion_costs = cells[1:] + edit_cost
            cells = cells + (
                window[row : row + num_lanes] != passage_symbols
            ) * np.int32(edit_cost)
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            for power in range(self._width.bit_length()):
                shift = 1 << power
                np.minimum(
                    cells[shift:], cells[:-shift] + shift * edit_cost, out=cells[shift:]
                )
            last_row[:, lengths == row + 1] = cells[:, lengths == row + 1]
        edits, start_lane = np.divmod(last_row.min(axis=0), edit_cost)
        columns = [
            self._items[passage_ids],
            starts + start_lane,
            starts + lengths + last_row.argmin(axis=0),
            edits,
        ]
        return np.column_stack(columns)[edits <= self._budgets[passage_ids]]


def merge_overlaps(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping (item, start, stop, edits) rows of the same item, keeping the minimum edit count."""
    if not len(matches):
        return matches
    item_ids, start, stop, edits = matches[np.lexsort((matches[:, 1], matches[:, 0]))].T
    max_stop = np.maximum.accumulate((item_ids << 32) + stop)
    offsets = np.flatnonzero(
        np.append(True, ((item_ids << 32) + start)[1:] > max_stop[:-1])
    )
    return np.column_stack(
        [
            item_ids[offsets],
            start[offsets],
            np.maximum.reduceat(stop, offsets),
            np.minimum.reduceat(edits, offsets),
        ]
    )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that case-folds alphanumeric code points and maps all others to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.casefold()[0]) if char.isalnum() else _SPACE for char in chars),
        np.uint32,
    )


def _split_passages(
    items: Sequence[str], rule: MatchRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into passages and return each passage's item index, padded symbol row and unpadded length."""
    symbols, _, _ = normalise(items, 1)
    gaps = np.flatnonzero(symbols == _GAP)
    item_lengths = np.diff(gaps) - 1 - (symbols[gaps[1:] - 1] == _SPACE)
    stride = max(rule.passage_chars // 2, 1)
    max_offsets = np.maximum(item_lengths - rule.passage_chars, 0)
    counts = np.where(item_lengths >= rule.min_chars, -(-max_offsets // stride) + 1, 0)
    item_ids = np.repeat(np.arange(len(items)), counts)
    starts = (
        gaps[item_ids]
        + 1
        + np.minimum(concat_ranges(0, counts) * stride, max_offsets[item_ids])
    )
    lengths = np.minimum(item_lengths[item_ids], rule.passage_chars)
    columns = np.arange(rule.passage_chars)
    rows = symbols.take(starts[:, None] + columns, mode="clip")
    return item_ids, np.where(columns < lengths[:, None], rows, _FILLER), lengths
