"""Tests for token ids, grammar compression and prefix counts, using the tokenizers library as the reference."""

import os
import zlib
from functools import cache
from itertools import accumulate
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dialmart.llm.prefix_bpe import prefix_counter
from dialmart.llm.repair import Decoder, compress, pack, unpack
from dialmart.llm.token_counts import (
    max_chars_within_budget,
    count_prefixes,
    token_count,
    truncate_to_budget,
    with_prefix_counts,
)
from dialmart.llm.token_store import TokenStore
from dialmart.llm.tokenizer import BlockEncoder, block_encoder, read_tokenizer
from dialmart.session import scoped_settings
from tests.llm.texts import (
    documents,
    empty_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Tokenization edge cases: contractions, special tokens, combining marks, unusual casing and whitespace.
EDGE_CASE_FRAGMENTS = [
    *"'srelvA1²!.<İΣß中😀 \n\0\x1c\x85\xa0\u0301\u0323\u0338\u1100\u1161\u11a8\u0958\u2126\u2000",
    *["'ll", "the", "ing", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"],
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
    | st.text(),
    min_size=1,
)

EDGE_CASE_ROWS = [
    (5, None),
    (4, ""),
    (3, " \n"),
    (None, "no id"),
    (2, "twice"),
    (2, "twice"),
    (9, generate_text(1, 30_000)),
]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


def reference_token_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder: BlockEncoder, texts: list[str]) -> list[list[int]]:
    ids = encoder.encode(pa.array(texts))
    return [row.tolist() for row in np.split(ids.values, ids.bounds[1:-1])]


def prefix_counts(texts: list[str]) -> list[list[int]]:
    return pa.chunked_array(
        count_prefixes(prefix_counter(read_tokenizer()), pa.array(texts))
    ).to_pylist()


@settings(deadline=None, max_examples=150)
@given(EDGE_CASE_TEXTS)
def test_token_ids_and_prefix_counts_match_reference(texts):
    assert encode_to_lists(block_encoder(read_tokenizer()), texts) == [
        reference_token_ids(text) for text in texts
    ]
    assert prefix_counts(texts) == [
        [len(reference_token_ids(text[:end])) for end in range(len(text) + 1)]
        for text in texts
    ]


def test_european_character_encoding_matches_reference():
    texts = [f"{chr(code_point)} a{chr(code_point)}." for code_point in range(0x500)]
    assert encode_to_lists(block_encoder(read_tokenizer()), texts) == [
        reference_token_ids(text) for text in texts
    ]


@pytest.mark.parametrize("piece", ["a", "!", "ab'", "e\u0301", "中"])
def test_prefix_counts_match_reference_for_very_long_words(piece):
    (counts,) = prefix_counts([text := piece * 20_000])
    assert [counts[end] for end in (777, -2, -1)] == [
        len(reference_token_ids(prefix)) for prefix in (text[:777], text[:-1], text)
    ]


def test_byte_level_tokenizer_supports_encoding_but_not_prefix_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Spaces  matter \n here"
    assert encode_to_lists(BlockEncoder(read_tokenizer(path)), [text, ""]) == [
        Tokenizer.from_file(path).encode(text).ids,
        [],
    ]
    with pytest.raises(ValueError, match="word ends"):
        with_prefix_counts(empty_documents_df(spark), path)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([[0], [1] * 5, [2, 3], [70_000, 2, 3, 0]]), max_size=200),
    st.data(),
)
def test_grammar_round_trips_any_range(phrases, data):
    ids = [token_id for phrase in phrases for token_id in phrase]
    grammar = compress(np.array(ids, np.uint32))
    assert all(np.array_equal(unpack(pack(array)), array) for array in grammar[1:])
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert Decoder(grammar).read(0, len(ids)).tolist() == ids
    assert Decoder(grammar).read(start, stop).tolist() == ids[start:stop]


def test_compress_replaces_most_frequent_pair_and_encodes_repeats_in_log_space():
    grammar = compress(
        np.array(
            [token_id for suffix_id in range(3, 8) for token_id in (1, 2, suffix_id)]
        )
    )
    assert [array.tolist() for array in grammar[1:]] == [
        [1],
        [2],
        [2],
        [8, 3, 8, 4, 8, 5, 8, 6, 8, 7],
    ]
    for pattern in ([7], np.random.default_rng(1).permutation(500)):
        grammar = compress(np.tile(pattern, 1000))
        assert len(grammar.sequence) + len(grammar.left) < len(pattern) + 60


def test_store_round_trips_in_doc_id_order_across_shards(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((100 - n, generate_text(n, 40)) for n in range(60))]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        TokenStore(spark, str(tmp_path)).write(
            with_conflicting_columns(documents(spark, rows)), shard_bytes=1000
        )
    store = TokenStore(spark, str(tmp_path))
    sorted_rows = sorted(rows, key=lambda row: row[0] or 0)
    ids = [[*reference_token_ids(text), 1] for _, text in sorted_rows]
    assert store.shards().count() > 10
    assert collect_sorted_rows(store.documents(with_ids=True)) == [
        (
            doc_id,
            start,
            len(doc_tokens),
            zlib.crc32(np.array(doc_tokens, "<u4")),
            doc_tokens,
        )
        for (doc_id, _), doc_tokens, start in zip(
            sorted_rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    stream = [token_id for doc_tokens in ids for token_id in doc_tokens]
    for start, stop in (
        (3, 9),
        (len(stream) - 2000, len(stream) + 5),
        (len(stream), len(stream) + 5),
    ):
        assert [
            token_id
            for _, chunk in collect_sorted_rows(store.read_range(start, stop))
            for token_id in chunk
        ] == stream[start:stop]
    with pytest.raises(Exception, match="already exists"):
        store.write(empty_documents_df(spark))


def test_empty_input_produces_empty_store_and_counts(spark, tmp_path):
    assert (
        TokenStore(spark, str(tmp_path))
        .write(empty_documents_df(spark))
        .documents()
        .count()
        == 0
    )
    assert with_prefix_counts(empty_documents_df(spark)).count() == 0


def test_token_budget_queries_use_stored_prefix_counts(spark):
    counts_df = with_prefix_counts(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    results = counts_df.select(
        "text", token_count(), token_count(3), max_chars_within_budget(0), "row"
    ).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    for text, total_count, prefix_count, zero_budget_chars, passthrough in results:
        assert (total_count, prefix_count, passthrough) == (
            len(reference_token_ids(text)),
            len(reference_token_ids((text or "")[:3])),
            "mine",
        )
        assert zero_budget_chars == (2 if text == " \n" else 0)

    text = "an internationally acclaimed " + generate_text(2, 10)
    for budget in (2, 7):
        max_chars = max(
            end
            for end in range(len(text))
            if len(reference_token_ids(text[:end])) <= budget
        )
        assert (
            truncate_to_budget(
                with_prefix_counts(documents(spark, [(1, text)])), budget
            )
            .first()
            .text
            == text[:max_chars]
        )


def test_later_block_tokenizes_only_uncached_words():
    encoder = BlockEncoder(read_tokenizer())
    second_block = ["Beta gamma, alpha", ""]
    encode_to_lists(encoder, ["alpha, beta"])
    with mock.patch.object(
        encoder, "_merge_pieces", wraps=encoder._merge_pieces
    ) as merge_spy:
        assert encode_to_lists(encoder, second_block) == [
            reference_token_ids(text) for text in second_block
        ]
    assert merge_spy.call_args.args[0].to_pylist() == ["gamma"]


def test_slot_collisions_and_full_cache_do_not_change_token_ids():
    with mock.patch("dialmart.llm.tokenizer._MEMORY_SLOTS", 16):
        encoder = BlockEncoder(read_tokenizer(), memory_bytes=4000)
        for text in (generate_text(seed % 5, 40) for seed in range(20)):
            assert encode_to_lists(encoder, [text]) == [reference_token_ids(text)]
            assert encoder._known.nbytes < 4000


@pytest.mark.parametrize("greatest", [65_500, 65_535, 65_536])
def test_grammar_round_trips_when_symbols_exceed_16_bits(greatest):
    ids = greatest - np.random.default_rng(1).integers(0, 12, 20_000)
    grammar = compress(ids)
    assert grammar.terminals + len(grammar.left) > 1 << 16
    assert np.array_equal(Decoder(grammar).read(0, len(ids)), ids)
