"""Storage for a corpus as a single stream of token ids, compressed as Re-Pair grammars that support random access.

A store is a directory with two Parquet tables. `shards` has one row per shard: its document ids
and token counts, and its grammar as bit-packed rules, expansion lengths and final sequence.
`index` holds each shard's start offset in the stream. It is written last, so it also acts as the commit marker.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from dialmart.llm.arrays import lengths_to_offsets, chunk_by_size
from dialmart.llm.corpus import with_exclusive_prefix_sum, text_or_empty
from dialmart.llm.repair import Decoder, Grammar, compress, pack, unpack
from dialmart.llm.tokenizer import block_encoder, read_tokenizer
from dialmart.llm.workers import ROW_BYTES, ship_package
from dialmart.operators.joins import skew_join
from dialmart.session import new_scratch_folder
from dialmart.sources.files import Location

TOKENS_DIR_KEY = "spark.dialmart.tokens.dir"

_PACKED_FIELDS = Grammar._fields[1:]
_SHARD_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
    }
    | {"terminals": pa.int64(), **dict.fromkeys(_PACKED_FIELDS, pa.binary())}
)
_SHARD_SPARK_SCHEMA = (
    "shard bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, terminals bigint, "
    + ", ".join(f"`{name}` binary" for name in _PACKED_FIELDS)
)

# Each row holds megabytes of incompressible bit-packed data, so check the size after every row and disable compression.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}
_TOKENS_PER_READ = 1 << 17


class TokenStore:
    """A token store located in `folder`, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._shards = Location(spark, folder) / "shards"
        self._index = Location(spark, folder) / "index"
        ship_package(spark)

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_file: str | None = None,
        end_id: int = 1,
        shard_bytes: int = 8 << 20,
    ) -> "TokenStore":
        """Tokenize each `text`, append `end_id`, and write in ascending `doc_id` order. The store must not exist yet.

        A shard holds whole documents totalling about `shard_bytes` of text, or one longer document. Null
        or empty text is stored as just `end_id`. Null ids sort first. Rows with duplicate ids are all
        stored, ordered by text hash. Other columns are ignored, and empty input produces an empty store.
        """
        tokenizer = self.spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))
        texts_df = docs_df.select(
            col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        sort_keys = col("doc_id"), xxhash64("text")
        encode = partial(
            _encode_shards, tokenizer=tokenizer, end_id=end_id, shard_bytes=shard_bytes
        )
        shards_df = (
            texts_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(encode, _SHARD_SPARK_SCHEMA)
        )
        shards_df.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(self._shards.uri)
        sizes_df = self.shards().select("shard", "n_tokens")
        with_exclusive_prefix_sum(
            sizes_df, ["shard"], col("n_tokens"), "start"
        ).write.parquet(self._index.uri)
        return self

    def shards(self) -> DataFrame:
        """Read the shards table. Shard ids increase in stream order, but are not consecutive."""
        return self.spark.read.schema(_SHARD_SPARK_SCHEMA).parquet(self._shards.pattern)

    def documents(self, with_ids: bool = False) -> DataFrame:
        """Decode every document into `doc_id`, its `start` offset in the stream, `n_tokens`, `ids_crc32` and optionally `ids`.

        The checksum is computed over the token ids as little-endian unsigned 32-bit integers.
        """
        schema = "shard bigint, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint"
        decode = partial(_decode_documents, with_ids=with_ids)
        decoded_df = self.shards().mapInArrow(
            decode, schema + ", ids array<int>" * with_ids
        )
        joined_df = skew_join(decoded_df, self._starts().drop("n_tokens"), "shard")
        return joined_df.select(
            "doc_id",
            (col("start") + col("place")).alias("start"),
            *decoded_df.columns[3:],
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the stream range `[start, stop)` as chunks, each with its `start` offset and `ids`.

        Predicate pushdown skips the other shards, and only the rules that overlap the range are expanded.
        """
        overlapping_df = self._starts().filter(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        min_shard, max_shard = overlapping_df.agg(
            F.min("shard"), F.max("shard")
        ).first()
        shards_df = skew_join(
            self.shards().filter(col("shard").between(min_shard, max_shard)),
            overlapping_df.drop("n_tokens"),
            "shard",
        )
        return shards_df.mapInArrow(
            partial(_decode_range, start=start, stop=stop),
            "start bigint, ids array<int>",
        )

    def _starts(self) -> DataFrame:
        return self.spark.read.schema(
            "shard bigint, n_tokens bigint, start bigint"
        ).parquet(self._index.pattern)


def create_token_store(spark: SparkSession) -> TokenStore:
    """Return an unwritten store at `spark.dialmart.tokens.dir`, or in a new shared scratch directory if that is unset."""
    return TokenStore(
        spark,
        spark.conf.get(TOKENS_DIR_KEY, None) or new_scratch_folder(spark, "tokens").uri,
    )


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Buffer a partition's rows into tables, flushing each one as soon as it reaches `shard_bytes`."""
    buffer, remaining_bytes = [], shard_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while (
            stop := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) <= len(batch):
            yield pa.Table.from_batches([*buffer, batch[start:stop]])
            buffer = []
            remaining_bytes = shard_bytes
            start = stop
        if start < len(batch):
            buffer.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_shards(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for shard_id, docs in enumerate(
        _group_into_shards(batches, shard_bytes), TaskContext.get().partitionId() << 32
    ):
        encoded = block_encoder(tokenizer.value).encode(docs["text"].combine_chunks())
        ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
        n_terminals, *grammar_arrays = compress(ids)
        values = [
            shard_id,
            len(ids),
            docs["doc_id"].to_pylist(),
            encoded.lengths + 1,
            n_terminals,
            *map(pack, grammar_arrays),
        ]
        yield pa.record_batch([[value] for value in values], schema=_SHARD_ARROW_SCHEMA)


def _iter_shard_decoders(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Decoder]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Decoder(
                Grammar(
                    shard["terminals"],
                    *[unpack(shard[name]) for name in _PACKED_FIELDS],
                )
            )


def _decode_documents(
    batches: Iterable[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for shard, decoder in _iter_shard_decoders(batches):
        offsets = lengths_to_offsets(shard["doc_tokens"])
        for first, last in chunk_by_size(np.diff(offsets), _TOKENS_PER_READ):
            ids, local_offsets = (
                decoder.read(offsets[first], offsets[last]),
                offsets[first : last + 1] - offsets[first],
            )
            columns = {
                "shard": np.full(last - first, shard["shard"]),
                "doc_id": pa.array(shard["doc_ids"][first:last], pa.int64()),
                "place": offsets[first:last],
                "n_tokens": np.diff(local_offsets),
                "ids_crc32": [
                    zlib.crc32(doc_token_ids)
                    for doc_token_ids in np.split(ids, local_offsets[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    local_offsets, ids.view("<i4")
                )
            yield pa.record_batch(columns)


def _decode_range(
    batches: Iterable[pa.RecordBatch], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for shard, decoder in _iter_shard_decoders(batches):
        end = min(stop - shard["start"], len(decoder))
        for offset in range(max(start - shard["start"], 0), end, _TOKENS_PER_READ):
            ids = decoder.read(offset, min(offset + _TOKENS_PER_READ, end))
            yield pa.record_batch(
                {"start": [shard["start"] + offset], "ids": [ids.view("<i4")]}
            )
