"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears a directory before writing the new rows. Here every write goes to a new
directory, and a small versioned commit file then lists the directories that make up the table. A failed
write commits nothing, readers get snapshot isolation, and no files are ever deleted.
Concurrent writers to the same table are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dialmart.session import PARQUET_CODEC, scoped_settings
from dialmart.sources.files import Location

# Number of uncompacted writes that triggers compaction on append, so that small files do not accumulate.
MOST_LOOSE_WRITES = 100

_LOOSE, _MERGED = "write=new-", "write=merged-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A versioned table at `location`. Extra keyword arguments to a write are stored as commit metadata (`notes`).

    Args:
        partition_by: partition column of dates or short labels; each value gets its own directory.
        cluster_by: finer-grained column to cluster rows by, enabling Parquet data skipping.
    """

    def __init__(
        self,
        location: Location,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ):
        self.location = location
        self.partition_by = partition_by
        self.cluster_by = cluster_by or partition_by
        self._data = location / "data"

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commit_file(1).exists()

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._head()["version"]

    def notes(self) -> dict:
        """Return the accumulated commit metadata, such as the last load applied."""
        return self._head()["notes"]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to `partitions`. Pruned directories are never listed."""
        head = self._head()
        return self._scan(
            head,
            (
                head["folders"]
                if partitions is None
                else _filter_partition_folders(head["folders"], partitions)
            ),
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        head = self._head()
        return self._scan(head, head["folders"][head["kept"] :])

    def replace(self, rows: DataFrame, **notes) -> "StoredTable":
        """Overwrite the table with `rows`."""
        return self._commit(self._head(), self._clustered(rows), [], notes)

    def replace_arranged(self, rows: DataFrame, **notes) -> "StoredTable":
        """Overwrite the table without a shuffle; `rows` should already be clustered by the `cluster_by` column."""
        return self._commit(self._head(), rows, [], notes)

    def replace_unfolded(
        self,
        rows: DataFrame,
        distribute_by: str,
        expand: Callable[[DataFrame], DataFrame],
    ) -> "StoredTable":
        """Overwrite the table with `expand(rows)`, rebalancing by `cluster_by` and `distribute_by` before rows fan out."""
        return self._commit(
            self._head(),
            expand(rows.hint("rebalance", self.cluster_by, distribute_by)),
            [],
            {},
        )

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable, **notes
    ) -> "StoredTable":
        """Overwrite `partitions` with `rows`, dropping those that receive no rows."""
        head = self._head()
        retained_dirs = set(head["folders"]) - set(
            _filter_partition_folders(head["folders"], partitions)
        )
        return self._commit(head, self._clustered(rows), sorted(retained_dirs), notes)

    def append(self, rows: DataFrame, **notes) -> "StoredTable":
        """Append `rows`, compacting earlier writes when needed. Compaction rewrites each row at most once."""
        head = self._head()
        uncompacted_dirs = [
            folder for folder in head["folders"] if folder.startswith(_LOOSE)
        ]
        if len(_get_write_dirs(uncompacted_dirs)) >= MOST_LOOSE_WRITES:
            compacted_df = self._clustered(self._scan(head, uncompacted_dirs))
            self._commit(
                head,
                compacted_df,
                sorted(set(head["folders"]) - set(uncompacted_dirs)),
                {},
                _MERGED,
            )
            head = self._head()
        return self._commit(head, self._clustered(rows), head["folders"], notes)

    def as_sql(self) -> str:
        """Return a SQL query for the current snapshot that any Spark session can run without this package."""
        head = self._head()
        schema = StructType.fromJson(head["schema"])
        from_clauses = []
        for write_dir in sorted(_get_write_dirs(head["folders"])):
            active_partitions = [
                folder.split("/")[1].split("=")
                for folder in head["folders"]
                if folder.startswith(f"{write_dir}/")
            ]
            from_clauses.append(
                f"FROM parquet.{_quote_identifier((self._data / write_dir).pattern)}"
            )
            if 0 < len(active_partitions) < len((self._data / write_dir).names()):
                values = ", ".join(f"'{value}'" for _, value in active_partitions)
                from_clauses[
                    -1
                ] += f" WHERE coalesce(string({_quote_identifier(active_partitions[0][0])}), '{_NULL_PARTITION}') IN ({values})"
        columns = ", ".join(
            f"CAST({_quote_identifier(f.name) if from_clauses else 'NULL'} AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
            for f in schema
        )
        return " UNION ALL ".join(
            f"SELECT {columns} {clause}" for clause in from_clauses or ["WHERE false"]
        )

    def unused_folders(self) -> list[str]:
        """List directories that the latest commit does not reference, for cleanup after a retention period.

        A recent directory may belong to an in-progress write, or be in use by a reader of an earlier version.
        """
        referenced = set(self._head()["folders"])
        unreferenced = set(self._data.names()) - _get_write_dirs(referenced)
        for write_dir in _get_write_dirs(referenced) - referenced:
            unreferenced |= {
                f"{write_dir}/{partition}"
                for partition in (self._data / write_dir).names()
            } - referenced
        return [(self._data / folder).uri for folder in sorted(unreferenced)]

    def _commit_file(self, version: int) -> Location:
        return self.location / "commits" / f"{version:010d}.json"

    def _head(self) -> dict:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids listing the commit log."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        if upper_bound == 1:
            return {"version": 0, "folders": [], "kept": 0, "notes": {}}
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._commit_file(n).exists(),
        )
        return json.loads(self._commit_file(first_missing - 1).read_bytes())

    def _scan(self, head: dict, folders: list[str]) -> DataFrame:
        if not head["version"]:
            raise FileNotFoundError(f"no table is stored at {self.location.uri}")
        spark = self.location.spark
        schema = StructType.fromJson(head["schema"])
        if not folders:
            return spark.range(0).select(
                *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
        reader = spark.read.schema(schema).option("basePath", self._data.uri)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
        }
        with scoped_settings(spark, listing_conf):
            return reader.parquet(
                *[(self._data / folder).pattern for folder in folders]
            ).select(*schema.names)

    def _commit(
        self,
        head: dict,
        rows: DataFrame,
        kept: list[str],
        notes: dict,
        kind: str = _LOOSE,
    ) -> "StoredTable":
        if (
            kept
            and StructType.fromJson(head["schema"]).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"the new rows' columns differ from those stored at {self.location.uri}"
            )
        commit = {
            "version": head["version"] + 1,
            "schema": rows.schema.jsonValue(),
            "folders": kept + self._write(rows, kind + uuid.uuid4().hex),
            "kept": len(kept),
            "notes": {**head["notes"], **notes},
        }
        self._commit_file(commit["version"]).write_once(json.dumps(commit).encode())
        return self

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by `cluster_by`, if set, to limit the files per partition while still splitting skewed partitions."""
        return rows.hint("rebalance", self.cluster_by) if self.cluster_by else rows

    def _write(self, rows: DataFrame, write_dir: str) -> list[str]:
        target = self._data / write_dir
        if not self.partition_by:
            sorted_df = (
                rows.sortWithinPartitions(self.cluster_by) if self.cluster_by else rows
            )
            sorted_df.write.parquet(target.uri, compression=PARQUET_CODEC)
            return [write_dir]
        # File-open overhead dominates a small write across many partitions, so keep AQE from coalescing it into one task.
        sorted_df = rows.sortWithinPartitions(self.partition_by, self.cluster_by)
        with scoped_settings(
            rows.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
        ):
            sorted_df.write.partitionBy(self.partition_by).parquet(
                target.uri, compression=PARQUET_CODEC
            )
        return [f"{write_dir}/{partition}" for partition in target.names()]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _get_write_dirs(folders: Iterable[str]) -> set[str]:
    return {folder.split("/")[0] for folder in folders}


def _filter_partition_folders(folders: list[str], partitions: Iterable) -> list[str]:
    partition_values = {
        _NULL_PARTITION if value is None else str(value) for value in partitions
    }
    return [
        folder for folder in folders if folder.rsplit("=", 1)[1] in partition_values
    ]
