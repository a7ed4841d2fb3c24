"""Exact BPE token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible:
encoding just that pair reproduces it. A prefix's last token is therefore the unique token that ends
there and is compatible with the last token of the preceding prefix, and its count is that prefix's
count plus one. Truncating a text also ends a word, so each position is solved twice: as the middle
of a piece, for later positions to build on, and as the end of one.
"""

import json
from collections.abc import Iterable
from functools import cache, lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from dialmart.llm.arrays import Ragged, lengths_to_offsets
from dialmart.llm.tokenizer import byte_alphabet, get_merges, split_pieces

_SPACE, _DIGIT, _LETTER, _OTHER = range(4)

# Suffixes that form a single piece with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Characters that Unicode normalisation may compose with, or reorder before, preceding characters.
_COMBINING_CHAR_RE = regex.compile(r"[\p{M}\p{NFC_QC=M}]")


class _PrefixState(NamedTuple):
    """Dynamic programming state for a prefix of a piece.

    `last` and `count` are the last token and token count if the piece continues; `closed` is the count if it ends here.
    `begun` lists each suffix that could start a token, with the last token and token count before that suffix.
    """

    last: str | None
    count: int
    closed: int
    begun: list[tuple[str, str | None, int]]


_EMPTY_PREFIX = _PrefixState(None, 0, 0, [("", None, 0)])


class _Reading(NamedTuple):
    """Scanner state for the normalised text consumed so far.

    `settled` counts the tokens of completed pieces, `piece` is the current one, and `kind` is the
    character class that extends it. During a possible contraction, `apostrophe` holds the state
    just after the apostrophe and the letters read since.
    """

    settled: int
    piece: _PrefixState = _EMPTY_PREFIX
    kind: int = _SPACE
    apostrophe: tuple["_Reading", str] | None = None


class PrefixCounter:
    """Counts tokens for all prefixes at once, matching the `tokenizers` library for a word-level BPE file."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = tuple(token["content"] for token in config["added_tokens"])
        self._word_end = config["model"]["end_of_word_suffix"]
        self._alphabet = byte_alphabet()
        merges = get_merges(config)
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        # Map each reachable BPE token to the (rank, left, right) of the merge that produces it.
        self._made = {
            char + suffix: (-1, "", "")
            for char in self._alphabet
            for suffix in ("", self._word_end)
        }
        for rank, (left, right) in enumerate(merges):
            if (
                left in self._made
                and right in self._made
                and self._stay_apart(left, right, rank)
            ):
                self._made[left + right] = rank, left, right
        bare_tokens = {token.removesuffix(self._word_end) for token in self._made}
        self._token_starts = {
            bare_token[:end]
            for bare_token in bare_tokens
            for end in range(1, len(bare_token) + 1)
        }
        self._endings = lru_cache(maxsize=1 << 18)(self._find_endings)
        self._describe = cache(self._find_description)

    def steps(self, words: pa.Array) -> Ragged:
        """Return the per-character token count deltas of each word. Words must not contain ASCII whitespace."""
        parts, pieces, fallback_words = split_pieces(words)
        order = pc.sort_indices(pieces).to_numpy()
        sorted_pieces = pieces.take(order)
        piece_deltas = _count_deltas(
            self._piece_counts(sorted_pieces.to_numpy(zero_copy_only=False)),
            sorted_pieces,
        )
        word_deltas = _count_deltas(
            [
                count
                for word in fallback_words.to_pylist()
                for count in self._word_counts(word)
            ],
            fallback_words,
        )
        return parts.substitute(
            piece_deltas.take(np.argsort(order)).append(word_deltas)
        )

    def _piece_counts(self, sorted_pieces: Iterable[str]) -> list[int]:
        """Count tokens for all prefixes of pre-tokenized pieces, reusing the prefix shared with the previous piece."""
        states = [_EMPTY_PREFIX]
        counts = [0]
        all_counts = []
        prev_piece = ""
        for piece in sorted_pieces:
            common_len = 0
            for curr_char, prev_char in zip(piece, prev_piece):
                if curr_char != prev_char:
                    break
                common_len += 1
            del states[common_len + 1 :], counts[common_len + 1 :]
            for char in piece[common_len:]:
                states.append(self._extend(states[-1], self._describe(char)[1]))
                counts.append(states[-1].closed)
            all_counts += counts
            prev_piece = piece
        return all_counts

    def _word_counts(self, word: str) -> list[int]:
        """Count tokens for all prefixes of any word. A combining mark triggers renormalisation from `checkpoint`."""
        counts = [0]
        checkpoint = 0
        checkpoint_state = _Reading(0)
        state = _Reading(0)
        for end, char in enumerate(word, 1):
            if word.endswith(self._specials, 0, end):
                special_len = max(
                    len(special)
                    for special in self._specials
                    if word.endswith(special, 0, end)
                )
                checkpoint = end
                checkpoint_state = _Reading(counts[end - special_len] + 1)
            elif not _COMBINING_CHAR_RE.match(char):
                checkpoint, checkpoint_state = end - 1, state
            state = reduce(
                self._read,
                self._normalizer.normalize_str(word[checkpoint:end]),
                checkpoint_state,
            )
            counts.append(state.settled + state.piece.closed)
        return counts

    def _read(self, state: _Reading, char: str) -> _Reading:
        """Consume one normalised character, splitting pieces as the pre-tokenizer's pattern does."""
        completed_count, piece, prev_kind, apostrophe = state
        kind, encoded = self._describe(char)
        if apostrophe:
            start_state = apostrophe[0]
            letters = apostrophe[1] + char
            if letters in _CONTRACTIONS:
                return _Reading(
                    start_state.settled
                    + self._extend(start_state.piece, letters).closed
                )
            apostrophe = (start_state, letters) if len(letters) == 1 else None
        if kind != prev_kind or kind in (_SPACE, _DIGIT):
            completed_count = completed_count + piece.closed
            piece = _EMPTY_PREFIX
            if char == "'":
                apostrophe = _Reading(completed_count, self._extend(piece, encoded)), ""
        return _Reading(completed_count, self._extend(piece, encoded), kind, apostrophe)

    def _extend(self, prefix: _PrefixState, encoded: str) -> _PrefixState:
        """Advance the dynamic programming state by each byte of `encoded`."""
        for byte in encoded:
            partial_tokens = []
            for suffix, prev_token, prev_count in prefix.begun:
                suffix += byte
                if suffix in self._token_starts:
                    partial_tokens.append((suffix, prev_token, prev_count))
                    valid_mid_piece, valid_at_end = self._endings(prev_token, suffix)
                    if valid_mid_piece:
                        last_token, count = suffix, prev_count + 1
                    if valid_at_end:
                        final_count = prev_count + 1
            partial_tokens.append(("", last_token, count))
            prefix = _PrefixState(last_token, count, final_count, partial_tokens)
        return prefix

    def _find_endings(self, prev_token: str | None, suffix: str) -> tuple[bool, ...]:
        """Return whether `suffix` is a valid token after `prev_token`, as (mid-piece, end-of-piece) flags."""
        return tuple(
            token in self._made
            and (
                prev_token is None
                or self._stay_apart(prev_token, token, len(self._ranks))
            )
            for token in (suffix, suffix + self._word_end)
        )

    def _stay_apart(self, left: str, right: str, rank_limit: int) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary between two tokens.

        Undoing their merges, latest first, visits every pair that was adjacent at the boundary, and until which rank.
        """
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._made[left],
                self._made[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # On a rank tie the leftmost merge applies first, which here is the one across the boundary.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def _find_description(self, char: str) -> tuple[int, str]:
        """Return a character's class and byte-level encoding. Probes the pre-tokenizer to match its Unicode version."""
        pieces = self._splitter.pre_tokenize_str(char)
        if not pieces:
            return _SPACE, ""
        same_piece = [
            len(self._splitter.pre_tokenize_str(probe + char)) == 1 for probe in "a!"
        ]
        return (
            _LETTER if same_piece[0] else _OTHER if same_piece[1] else _DIGIT
        ), pieces[0][0]


@lru_cache(maxsize=2)
def prefix_counter(definition: str) -> PrefixCounter:
    """Return the counter for a tokenizer's JSON definition, cached per process."""
    return PrefixCounter(definition)


def _count_deltas(counts: list[int], texts: pa.Array) -> Ragged:
    """Convert each text's prefix token counts, including the empty prefix, to per-character deltas."""
    lengths = pc.utf8_length(texts).to_numpy()
    deltas = np.diff(np.array(counts, np.int32), prepend=np.int32(0))
    return Ragged(
        np.delete(deltas, lengths_to_offsets(lengths + 1)[:-1]),
        lengths_to_offsets(lengths),
    )
