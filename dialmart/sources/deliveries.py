"""Tracks ingested files in a table, so that no process has to hold every file name in memory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dialmart.sources.files import Location
from dialmart.sources.tables import StoredTable


class DeliveryLedger:
    """Ledger of source files by `delivery` number. A listing has each file's `path`, `length` and `modified` time.

    A delivery is recorded before it is loaded. Each target table tracks the last delivery it
    committed, so after a restart the same files are retried under the same number.
    """

    def __init__(self, table: StoredTable):
        self.table = table

    def last(self) -> int:
        """Return the latest delivery number, or 0 if none has been recorded."""
        return self.table.notes().get("delivery", 0)

    def unseen(self, listing: DataFrame) -> DataFrame:
        """Return the files in `listing` whose paths are not in the ledger."""
        return (
            listing.join(self.table.read(), "path", "anti") if self.last() else listing
        )

    def is_intact(self, listing: DataFrame) -> bool:
        """Return whether every recorded file appears unchanged in `listing`."""
        return (
            not self.last()
            or self.table.read().join(listing, listing.columns, "anti").isEmpty()
        )

    def record(self, listing: DataFrame, **notes) -> None:
        """Record the files in `listing` as the next delivery."""
        delivery_id = self.last() + 1
        self.table.append(
            listing.withColumn("delivery", lit(delivery_id)).hint("rebalance"),
            delivery=delivery_id,
            **notes
        )

    def files(self, delivery_id: int) -> list[Location]:
        """Return the files in the given delivery."""
        paths = (
            self.table.read()
            .filter(col("delivery") == delivery_id)
            .select("path")
            .collect()
        )
        return [Location(self.table.location.spark, path) for (path,) in paths]

    def clear(self) -> None:
        """Truncate the ledger and reset the delivery number."""
        if self.last():
            self.table.replace(self.table.read().limit(0), delivery=0)
