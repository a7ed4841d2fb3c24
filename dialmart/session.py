"""Spark session setup and helpers that truncate lineage by checkpointing to shared storage."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dialmart.sources.files import Location, ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# IDs and keys are mostly digits, which compress poorly with Parquet's default codec.
PARQUET_CODEC = "zstd"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Base broadcast decisions on a Parquet table's estimated in-memory size rather than its size on disk.
    "spark.sql.sources.fileCompressionFactor": "5",
    # A refresh generates far more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The jobs load no custom classes, and a per-session class loader would compile every plan twice.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of each expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INTERMEDIATE_FOLDERS: ContextVar[list[ScratchFolder]] = ContextVar("passing_steps")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("dialmart").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit.

    Settings that already have the requested value are skipped, so jobs in other threads do not leak overrides.
    """
    previous = {
        key: old
        for key, value in settings.items()
        if (old := spark.conf.get(key, None)) != str(value)
    }
    for key in previous:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Name a new folder that every executor can reach, under `spark.checkpoint.dir`.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dialmart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return ScratchFolder(Location(spark, checkpoint_dir), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` by writing them to shared storage and reading them back.

    The checkpoint survives executor loss and gives Spark accurate size statistics for join planning.
    It is written to a dedicated scratch folder, which is removed when the application exits.
    """
    folder = new_scratch_folder(rows.sparkSession, "step")
    materialized_df = _write_and_reload(rows, folder)
    folder.remove_at_exit()
    _INTERMEDIATE_FOLDERS.get([]).append(folder)
    return materialized_df


def materialize_result(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn`, then remove the intermediate checkpoints it created."""
    token = _INTERMEDIATE_FOLDERS.set(intermediate_folders := [])
    try:
        df = build_fn()
    finally:
        _INTERMEDIATE_FOLDERS.reset(token)
    result = materialize(df)
    for folder in intermediate_folders:
        folder.remove()
    return result


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but remove the checkpoint on context exit so streaming jobs do not accumulate files."""
    folder = new_scratch_folder(rows.sparkSession, "step")
    try:
        yield _write_and_reload(rows, folder)
    finally:
        folder.remove()


def _write_and_reload(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.uri, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.pattern)
