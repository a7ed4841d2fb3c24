"""Run Structured Streaming queries that write to stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from dialmart.operators.running import IncrementalTable
from dialmart.sources.schemas import SCHEMAS
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse


class LiveWarehouse(Warehouse):
    """A warehouse whose raw tables can also be read as file streams.

    Args:
        files_per_batch: maximum number of files read from a source per micro-batch.
        interval: processing-time trigger interval, such as `"1 minute"`, for a long-running query.
            If omitted, the job processes all available files and then returns.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        *,
        files_per_batch: int = 1000,
        interval: str | None = None,
        **options,
    ):
        super().__init__(spark, source_dir, **options)
        self._files_per_batch = files_per_batch
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def stream(self, name: str) -> DataFrame:
        """Read raw table `name` as a stream, using its declared schema."""
        source = self.checked_source(name)
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", self._files_per_batch
        )
        if source.is_folder():
            return reader.parquet(source.pattern)
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        return reader.parquet(source.pattern.removesuffix("parquet") + "{parquet}")

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        table: StoredTable,
    ) -> DataFrame:
        """Call `process_batch` with each micro-batch and its batch ID, then return the contents of `table`.

        Spark replays an unfinished batch with the same ID, and tables record the last ID they
        committed, so every row is counted exactly once. The checkpoint is stored inside the
        table's directory because neither is usable without the other.
        """
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**self._trigger)
        query = writer.option(
            "checkpointLocation", (table.location / "stream").uri
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return table.read()

    def maintain(
        self,
        name: str,
        stream: DataFrame,
        *,
        extract: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        summarise: Callable[[DataFrame], DataFrame],
        groups: Sequence[str],
        slice_of_day: Column | None = None,
    ) -> DataFrame:
        """Maintain the `IncrementalTable` called `name`, using `extract` to convert each micro-batch to state rows."""
        table = IncrementalTable(self, name, summarise, groups, slice_of_day)
        result = self.run(
            stream,
            lambda batch, batch_id: table.absorb(extract(batch), batch_id),
            table.result,
        )
        return result.drop("part")
