"""Arrow UDF helpers that run this package's NumPy code on executors, in blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from dialmart.llm.arrays import chunk_by_size
from dialmart.session import new_scratch_folder

# Bytes of text per block: large enough to amortize NumPy call overhead, small enough to stay in the CPU cache.
BLOCK_BYTES = 1 << 20

# Per-row overhead counted toward the block size, so that a block of empty texts is bounded too.
ROW_BYTES = 64


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    shipped_uris = _shipped_archives(spark.sparkContext)
    if shipped_uris:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, module in _iter_modules(resources.files("dialmart"), "dialmart"):
            archive.writestr(name, module.read_bytes())
    folder = new_scratch_folder(spark, "code")
    zip_path = folder / f"{folder.uri.rsplit('/', 1)[1]}.zip"
    zip_path.write_once(zip_buffer.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(zip_path.uri)
    shipped_uris.append(zip_path.uri)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield blocks of about `block_bytes` bytes, replacing nulls with empty strings. A text is never split."""
    texts = texts.fill_null("")
    for start, stop in chunk_by_size(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, block_bytes
    ):
        yield texts[start:stop]


def make_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Iterable[pa.Array]],
    return_type: str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which returns the results for one batch in any number of chunks.

    The UDF is marked non-deterministic only to stop Spark from copying it into a filter and evaluating it twice.
    """
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)

    return arrow_udf(apply, return_type).asNondeterministic()


def make_text_block_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a UDF over a text column from `func`, which returns one value per text in a block."""
    return make_batch_udf(
        spark,
        lambda texts: map(func, iter_text_blocks(texts, block_bytes)),
        return_type,
    )


@lru_cache(maxsize=1)
def _shipped_archives(context: SparkContext) -> list[str]:
    return []


def _iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
