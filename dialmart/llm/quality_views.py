"""Two disjoint feature views of a document: text content and page metadata.

Every feature lies between 0 and 1 and is quantized to one byte, so a document's views take about a kilobyte.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from dialmart.llm.arrays import (
    matrix_to_binary,
    to_ragged_bytes,
    hash_strings,
    binary_to_matrix,
    split_words,
)
from dialmart.llm.corpus import text_or_empty
from dialmart.llm.workers import make_batch_udf, iter_text_blocks

_WORD_BINS = 512
_AFFIX_BINS = 192
_LANGUAGE_BINS = 16
_SOURCE_BINS = 64

# Byte classes whose frequencies make up the typography features. All other bytes fall into one extra class.
_BYTE_CLASSES = (
    "\n",
    " \t",
    string.digits,
    string.ascii_uppercase,
    ".,;:?",
    "!",
    "#$%&*+/<=>@\\^_`|~",
)

TEXT_WIDTH = _WORD_BINS + 2 * _AFFIX_BINS + 1
METADATA_WIDTH = _LANGUAGE_BINS + _SOURCE_BINS + len(_BYTE_CLASSES) + 3


def document_views(spark: SparkSession) -> Column:
    """Compute both views from `text`, `lang` and `source`, packed into one binary column for `unpack_views`."""
    metadata_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("lang", "source")
    ]
    return make_batch_udf(spark, _pack_views, "binary")(
        struct(text_or_empty().alias("text"), *metadata_cols)
    )


def unpack_views(packed: pa.Array) -> list[np.ndarray]:
    """Unpack the text and metadata feature matrices, each with one row per document."""
    return np.split(
        binary_to_matrix(packed, np.uint8, TEXT_WIDTH + METADATA_WIDTH)
        / np.float32(255),
        [TEXT_WIDTH],
        axis=1,
    )


def text_view(texts: pa.Array) -> np.ndarray:
    """Return square-root relative frequencies of hashed words, prefixes and suffixes, and of consecutive word repeats."""
    words, vocab = split_words(texts)
    doc_indices = words.owners
    affixes = (pc.utf8_slice_codeunits(vocab, 0, 2), pc.utf8_slice_codeunits(vocab, -2))
    counts = [
        _histograms(
            doc_indices,
            _hash_to_bins(terms, n_bins).take(words.values),
            len(texts),
            n_bins,
        )
        for terms, n_bins in zip(
            (vocab, *affixes), (_WORD_BINS, _AFFIX_BINS, _AFFIX_BINS)
        )
    ]
    is_consecutive_repeat = (np.diff(words.values) == 0) & (np.diff(doc_indices) == 0)
    counts.append(
        np.bincount(doc_indices[1:][is_consecutive_repeat], minlength=len(texts))
    )
    return np.sqrt(np.column_stack(counts) / np.maximum(words.lengths, 1)[:, None])


def metadata_view(
    texts: pa.Array, languages: pa.Array, sources: pa.Array
) -> np.ndarray:
    """Return each page's non-lexical features: language, source, typography, size and compression ratio."""
    text_bytes = to_ragged_bytes(texts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES))
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    sizes = np.maximum(text_bytes.lengths, 1)
    typography = (
        _histograms(
            text_bytes.owners,
            byte_to_class.take(text_bytes.values),
            len(texts),
            len(_BYTE_CLASSES) + 1,
        )
        / sizes[:, None]
    )
    compressed_sizes = np.array(
        [len(pa.compress(text.as_buffer(), "snappy")) for text in texts]
    )
    return np.column_stack(
        [
            np.eye(_LANGUAGE_BINS)[_hash_to_bins(languages, _LANGUAGE_BINS)] / 4,
            np.eye(_SOURCE_BINS)[_hash_to_bins(sources, _SOURCE_BINS)] / 4,
            np.sqrt(typography),
            np.log2(sizes) / 31,
            np.minimum(compressed_sizes / sizes, 1),
        ]
    )


def _pack_views(batch: pa.StructArray) -> Iterator[pa.Array]:
    offset = 0
    for texts in iter_text_blocks(batch.field("text")):
        _, languages, sources = batch.slice(offset, len(texts)).flatten()
        views = np.column_stack(
            [text_view(texts), metadata_view(texts, languages, sources)]
        )
        yield matrix_to_binary(np.rint(views * 255).astype(np.uint8))
        offset += len(texts)


def _hash_to_bins(strings: pa.Array, n_bins: int) -> np.ndarray:
    return (hash_strings(strings) % n_bins).view(np.int64)


def _histograms(
    row_indices: np.ndarray, bin_indices: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(
        row_indices * n_bins + bin_indices, minlength=n_rows * n_bins
    ).reshape(n_rows, n_bins)
