"""Incremental aggregations that stay exact regardless of how late data arrives."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from dialmart.functions.dates import start_of_month
from dialmart.operators.joins import skew_join
from dialmart.sources.tables import StoredTable
from dialmart.sources.warehouse import Warehouse

# Separates the date from the intraday slice in a `part` key.
_PART_SEPARATOR = "_"


def read_days(table: StoredTable, days: list[str]) -> DataFrame:
    """Read the given days or intraday slices from a table partitioned by month and clustered by day or slice."""
    months = {day.rsplit("-", 1)[0] + "-01" for day in days}
    return table.read(months).filter(
        f"{table.cluster_by} IN ({', '.join(map(repr, days)) or 'NULL'})"
    )


class IncrementalTable:
    """An aggregate table by `data_dt` that always equals `summarise` applied to all input ingested so far.

    Distinct counts are not additive and late rows must not be dropped, so the input history has to
    be retained indefinitely. It is stored in a second table, `<name>_evidence`, to avoid unbounded
    executor state. Each batch reads only the affected partitions, recomputes only the affected
    groups, and overwrites only those result partitions. A partition is a day or an intraday slice.
    The initial load, which may span years, is stored as whole days; a day is split into slices the
    first time a later batch updates it.

    Args:
        summarise: Computes the result rows for a set of groups from their full input history. The
            input may contain duplicates and includes the `batch` ID that ingested each row.
        groups: Columns in both the input and the result that, with `data_dt`, define independent groups.
        slice_of_day: A small non-negative integer derived from `groups`, such as the hour.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        summarise: Callable[[DataFrame], DataFrame],
        groups: Sequence[str] = (),
        slice_of_day: Column | None = None,
    ):
        slice_cols = [] if slice_of_day is None else [slice_of_day.cast("string")]
        self.result = warehouse.table(
            name, partition_by="part" if slice_cols else "data_dt"
        )
        self.evidence = warehouse.table(
            f"{name}_evidence", partition_by="evidence_month", cluster_by="part"
        )
        self._summarise = summarise
        self._groups = tuple(groups)
        self._part = concat_ws(
            _PART_SEPARATOR, col("data_dt").cast("string"), *slice_cols
        )

    def last_batch(self) -> int:
        """Return the ID of the last batch committed to the result, or -1 if there is none."""
        return self.result.notes().get("batch", -1)

    def absorb(self, batch_df: DataFrame, batch_id: int, **metadata) -> None:
        """Ingest a batch. Batch IDs must increase. The call is idempotent, even when retried after a failure."""
        last_committed = self.last_batch()
        last_started = self.evidence.notes().get("batch", -1)
        if batch_id <= last_committed:
            return
        if last_started == last_committed:
            ingest_cols = {
                "batch": lit(batch_id).cast("bigint"),
                "evidence_month": start_of_month("data_dt"),
                "part": self._part,
            }
            self.evidence.append(batch_df.withColumns(ingest_cols), batch=batch_id)
        elif last_started != batch_id:
            raise ValueError(
                f"batch {last_started} was interrupted and must be repeated before batch {batch_id}"
            )

        pending = self.evidence.read_last_write()
        if last_committed < 0:
            initial_result = self._filed(
                self._summarise(pending), col("data_dt").cast("string")
            )
            self.result.replace(initial_result, batch=batch_id, **metadata)
        else:
            part_keys = [key for (key,) in pending.select("part").distinct().collect()]
            partitions = {
                *part_keys,
                *(key.partition(_PART_SEPARATOR)[0] for key in part_keys),
            }
            updated = self._updated(
                pending, read_days(self.evidence, part_keys), partitions
            )
            self.result.replace_partitions(
                self._filed(updated, self._part), partitions, batch=batch_id, **metadata
            )

    def start_over(self, **metadata) -> None:
        """Clear the input history. The result stays readable until the next batch overwrites it as an initial load."""
        if self.result.exists():
            self.result.append(self.result.read([]), batch=-1, **metadata)
        if self.evidence.exists():
            self.evidence.replace(self.evidence.read([]), batch=-1)

    def _filed(self, df: DataFrame, part_key: Column) -> DataFrame:
        return (
            df.withColumn("part", part_key)
            if self.result.partition_by == "part"
            else df
        )

    def _updated(
        self, pending: DataFrame, history: DataFrame, partitions: set[str]
    ) -> DataFrame:
        if not self._groups:
            return self._summarise(history)
        keys = ["data_dt", *self._groups]
        changed_keys = pending.select(*keys).distinct()
        recomputed = self._summarise(
            skew_join(history, changed_keys, keys, "semi", nulls_match=True)
        )
        existing = self.result.read(partitions).drop("part")
        return recomputed.unionByName(
            skew_join(existing, changed_keys, keys, "anti", nulls_match=True)
        )
