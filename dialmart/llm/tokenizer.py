"""Batch tokenization with the `tokenizers` library, encoding each distinct word only once."""

import json
import os
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models

from dialmart.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    to_ragged_bytes,
    hash_strings,
    chunk_by_size,
    split_words,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Normalizer and pre-tokenizer config of a word-level BPE: text is lowercased and tokens never span whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A plain word is Latin, Greek or Cyrillic letters followed by punctuation. Normalization only lowercases it, and
# pre-tokenization yields just those two pieces. `'` and `<` are excluded: they may start a contraction or added token.
_PLAIN_STEM = "^[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-Ωά-ώЀ-џ]*$"
_PLAIN_PUNCTUATION = string.punctuation.replace("'", "").replace("<", "")

# Limit the input per call, because `tokenizers` holds on the order of a hundred bytes per token.
_CALL_BYTES = 1 << 12

# Pieces are BPE-encoded in chunks of this size. Each piece's last character is shifted past the byte alphabet.
_RUN_BYTES = 1 << 9
_END_SHIFT = 512

# Size limit and hash slot count of the piece-to-token-ID cache that an encoder reuses across blocks.
_MEMORY_BYTES = 32 << 20
_MEMORY_SLOTS = 1 << 22


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, by default the one in `TOKENIZER_DIR`. Executors don't need the file."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def is_word_level(definition: dict) -> bool:
    """Check whether the tokenizer is a lowercasing BPE with an end-of-word suffix that encodes words independently."""
    model = definition["model"]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(
            token["content"].startswith("<")
            and token["content"].split() == [token["content"]]
            and not (token["normalized"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def byte_alphabet() -> str:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100 up."""
    fallback_codes = iter(range(256, 512))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_codes)
        )
        for byte in range(256)
    )


def get_merges(definition: dict) -> list[tuple[str, str]]:
    """Return the tokenizer's BPE merges in priority order."""
    return [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in definition["model"]["merges"]
    ]


def split_pieces(words: pa.Array) -> tuple[Ragged, pa.Array, pa.Array]:
    """Split words into parts that a word-level tokenizer encodes independently, preserving the character count.

    Returns each word's part indices, followed by the two arrays whose concatenation they index: the distinct
    pieces of plain words (already normalized and pre-tokenized), and all other words unchanged.
    """
    words = words.cast(pa.string())
    stems = pc.ascii_rtrim(words, _PLAIN_PUNCTUATION)
    is_plain = pc.match_substring_regex(stems, _PLAIN_STEM).to_numpy(
        zero_copy_only=False
    )
    raw_pieces = _split_in_two(
        words.filter(is_plain), pc.binary_length(stems).filter(is_plain)
    )
    pieces = pc.utf8_lower(raw_pieces).dictionary_encode()
    other_words = words.filter(~is_plain)
    is_piece = np.repeat(is_plain, is_plain + 1)
    part_indices = len(pieces.dictionary) - 1 + np.cumsum(~is_piece)
    part_indices[is_piece] = pieces.indices.to_numpy()
    return (
        Ragged(part_indices, lengths_to_offsets(is_plain + 1)),
        pieces.dictionary,
        other_words,
    )


class BlockEncoder:
    """Batch encoder that produces the same token IDs as `tokenizers`, without special tokens, truncation or padding."""

    def __init__(self, definition: str, memory_bytes: int = _MEMORY_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._by_word = is_word_level(config)
        if self._by_word:
            vocab = config["model"]["vocab"]
            eow_suffix = config["model"]["end_of_word_suffix"]
            shifted_tokens = {
                token: _with_shifted_end(token, eow_suffix) for token in vocab
            }
            merges = [
                (shifted_tokens[left], shifted_tokens[right])
                for left, right in get_merges(config)
            ]
            model = models.BPE(
                {shifted_tokens[token]: vocab[token] for token in vocab},
                merges,
                cache_capacity=0,
            )
            self._merger = Tokenizer(model)
            self._alphabet = np.frombuffer(byte_alphabet().encode("utf-16-le"), "<u2")
            self._ends_piece = np.zeros(max(vocab.values()) + 1, bool)
            self._ends_piece[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(eow_suffix)
                ]
            ] = True
            self._memory_bytes = memory_bytes
            self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text."""
        if not self._by_word:
            return self._encode_whole(texts)
        words, distinct_words = split_words(texts)
        parts, pieces, other_words = split_pieces(distinct_words)
        return words.substitute(
            parts.substitute(
                self._recall_pieces(pieces).append(self._encode_whole(other_words))
            )
        )

    def _recall_pieces(self, pieces: pa.Array) -> Ragged:
        """Return the token IDs of distinct pieces, encoding only cache misses, since blocks share most words.

        Each hash slot points to the last piece written to it, and a hit requires the strings to be equal.
        The cache is cleared when full; frequent words are cached again after one block.
        """
        slots = (hash_strings(pieces) & (_MEMORY_SLOTS - 1)).view(np.int64)
        cache_indices = self._slots.take(slots)
        misses = np.flatnonzero(
            pc.not_equal(self._known.take(cache_indices), pieces).to_numpy(
                zero_copy_only=False
            )
        )
        uncached_pieces = pieces.take(misses)
        self._known_ids = self._known_ids.append(self._merge_pieces(uncached_pieces))
        cache_indices[misses] = self._slots[slots.take(misses)] = len(
            self._known
        ) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, uncached_pieces])
        token_ids = self._known_ids.take(cache_indices)
        if (
            sum(array.nbytes for array in (self._known, *self._known_ids))
            > self._memory_bytes
        ):
            self._forget()
        return token_ids

    def _forget(self) -> None:
        """Reset the cache to just the empty piece, which has no token IDs. Unused slots point to it."""
        self._known, self._known_ids = pa.array([""]), Ragged(
            np.zeros(0, np.uint32), lengths_to_offsets([0])
        )
        self._slots = np.zeros(_MEMORY_SLOTS, np.int32)

    def _merge_pieces(self, pieces: pa.Array) -> Ragged:
        """Apply BPE merges directly, skipping the normalizer and pre-tokenizer that dominate the library's runtime.

        Pieces are concatenated and encoded as one word. Merges never cross a word boundary, so the
        output can be split back into pieces at the end-of-word tokens.
        """
        piece_bytes = to_ragged_bytes(pieces)
        id_chunks = [np.zeros(0, np.uint32)]
        sizes = piece_bytes.lengths
        code_points = self._alphabet[piece_bytes.values]
        code_points[piece_bytes.bounds[1:][sizes > 0] - 1] += _END_SHIFT
        text = code_points.tobytes().decode("utf-16-le")
        chunks = [
            text[piece_bytes.bounds[start] : piece_bytes.bounds[stop]]
            for start, stop in chunk_by_size(sizes, _RUN_BYTES)
        ]
        for start, stop in chunk_by_size([len(chunk) for chunk in chunks], _CALL_BYTES):
            encodings = self._merger.encode_batch_fast(
                chunks[start:stop], add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
        token_ids = np.concatenate(id_chunks)
        piece_offsets = np.append(0, np.flatnonzero(self._ends_piece[token_ids]) + 1)
        return Ragged(token_ids, piece_offsets[lengths_to_offsets(sizes > 0)])

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        lengths, id_chunks = [], [np.zeros(0, np.uint32)]
        for start, stop in chunk_by_size(
            pc.binary_length(texts).to_numpy() + 1, _CALL_BYTES
        ):
            encodings = self._library.encode_batch_fast(
                texts[start:stop].to_pylist(), add_special_tokens=False
            )
            lengths += map(len, encodings)
            id_chunks.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
        return Ragged(np.concatenate(id_chunks), lengths_to_offsets(lengths))


@lru_cache(maxsize=2)
def block_encoder(definition: str) -> BlockEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return BlockEncoder(definition)


def _with_shifted_end(token: str, eow_suffix: str) -> str:
    """Replace the token's end-of-word suffix, if any, with a code point shift of its last character."""
    stem = token.removesuffix(eow_suffix)
    return (
        stem[:-1] + chr(ord(stem[-1]) + _END_SHIFT) if stem and stem != token else token
    )


def _split_in_two(words: pa.StringArray, prefix_lengths: pa.Array) -> pa.StringArray:
    """Split each word after `prefix_lengths` bytes by adding offsets, without copying the data buffer."""
    offsets = np.repeat(lengths_to_offsets(pc.binary_length(words).to_numpy()), 2)[
        :-1
    ].astype(np.int32)
    offsets[1::2] += prefix_lengths.to_numpy()
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
    )
