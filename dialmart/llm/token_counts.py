"""Token counts for every prefix of a text, enabling truncation and token budget checks without re-tokenizing."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from dialmart.llm.arrays import Ragged, lengths_to_offsets, to_ragged_bytes, split_words
from dialmart.llm.corpus import text_or_empty
from dialmart.llm.prefix_bpe import PrefixCounter, prefix_counter
from dialmart.llm.tokenizer import is_word_level, read_tokenizer
from dialmart.llm.workers import make_batch_udf, iter_text_blocks

# Words are deduplicated within chunks of this size, so each distinct word is processed once per chunk.
_VOCABULARY_BYTES = 16 << 20


def with_prefix_counts(
    docs_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Add a `prefix_tokens` array whose element `n` is the token count of the first `n` code points of `text`.

    Each count matches what the `tokenizers` library returns for that prefix alone, without added
    special tokens. Counts are not monotonic, since a whole word may be one token and its prefix two.
    The tokenizer must be word-level BPE.

    Null or empty text yields `[0]`, and long texts are not truncated. Rows are independent, so duplicates
    and nulls do not affect other rows. Other columns pass through; an existing `prefix_tokens` is overwritten.
    """
    spark = docs_df.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    if not is_word_level(json.loads(tokenizer_json)):
        raise ValueError(
            "prefix counts need a lower-casing BPE tokenizer with word ends"
        )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
    count_udf = make_batch_udf(
        spark,
        lambda texts: count_prefixes(prefix_counter(tokenizer_bc.value), texts),
        "array<int>",
    )
    return docs_df.withColumn("prefix_tokens", count_udf(text_or_empty()))


def token_count(n_chars: Column | int | None = None) -> Column:
    """Look up the token count of the first `n_chars` code points (default: the whole text) in `prefix_tokens`."""
    last_index = size("prefix_tokens") - 1
    return get(
        "prefix_tokens",
        last_index if n_chars is None else least(lit(n_chars), last_index).cast("int"),
    )


def max_chars_within_budget(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens, using `prefix_tokens`."""
    valid_lengths = transform(
        "prefix_tokens",
        lambda n_tokens, length: when(n_tokens <= budget, length).otherwise(0),
    )
    return when(token_count() <= budget, size("prefix_tokens") - 1).otherwise(
        array_max(valid_lengths)
    )


def truncate_to_budget(counts_df: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate `text` and `prefix_tokens` to the longest prefix with at most `budget` tokens."""
    truncated_df = counts_df.withColumn(
        "prefix_tokens",
        F.slice("prefix_tokens", 1, max_chars_within_budget(budget) + 1),
    )
    return truncated_df.withColumn("text", left("text", size("prefix_tokens") - 1))


def count_prefixes(counter: PrefixCounter, texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the prefix token counts for a batch of texts, one block at a time."""
    for chunk in iter_text_blocks(texts, _VOCABULARY_BYTES):
        words, vocab = split_words(chunk)
        deltas, offset = counter.steps(vocab), 0
        for block in iter_text_blocks(chunk):
            yield _accumulate_deltas(
                block, deltas.take(words.rows(offset, offset + len(block)).values)
            )
            offset += len(block)


def _accumulate_deltas(texts: pa.Array, deltas: Ragged) -> pa.Array:
    """Compute each text's cumulative sum of per-character token count deltas. Whitespace contributes zero."""
    text_bytes = to_ragged_bytes(texts).values
    lead_bytes = text_bytes[(text_bytes & 0xC0) != 0x80]
    char_deltas = np.zeros(len(lead_bytes), np.int32)
    char_deltas[
        (lead_bytes != ord(" ")) & ((lead_bytes < ord("\t")) | (lead_bytes > ord("\r")))
    ] = deltas.values
    lengths = pc.utf8_length(texts).to_numpy()
    offsets = lengths_to_offsets(lengths + 1)
    counts = np.cumsum(
        np.insert(char_deltas, lengths_to_offsets(lengths)[:-1], 0), dtype=np.int32
    )
    counts -= np.repeat(counts[offsets[:-1]], lengths + 1)
    return pa.ListArray.from_arrays(offsets, counts)
