"""Load delimited sales export files into the raw table, each file exactly once."""

import codecs
import zlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dialmart.session import materialized
from dialmart.sources.delimited import read_numbered_lines, parse_records
from dialmart.sources.deliveries import DeliveryLedger
from dialmart.sources.files import Location
from dialmart.sources.schemas import SCHEMAS
from dialmart.sources.warehouse import Warehouse

SCHEMA = SCHEMAS["sales_current"]

# CSV format of the export files. Quotes are doubled, an empty field is null, and a quoted one is an empty string.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_EXPECTED_HEADERS = tuple(
    ",".join(SCHEMA.names).encode() + line_end for line_end in (b"\n", b"\r\n")
)
_HEADER_READER_THREADS = 32
_PEEK_BYTES = 4096


@dataclass(frozen=True)
class LoadResult:
    """Paths of the new files that were loaded or rejected in one delivery."""

    loaded: list[str]
    refused: list[str]

    def raise_if_refused(self) -> None:
        """Raise if any file's header did not match the schema."""
        if self.refused:
            raise ValueError(f"refused for their header: {', '.join(self.refused)}")


class ExportLoader:
    """Maintains `sales_raw` and `sales_malformed`, tagging each row with its `source_file` and `delivery`.

    Files are identified by path and recorded in `sales_raw_files` before they are read. The next
    load completes an interrupted one, so no file is lost or ingested twice.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._malformed = warehouse.table("sales_malformed")
        self.table = warehouse.table("sales_raw")
        self.ledger = DeliveryLedger(warehouse.table("sales_raw_files"))

    def load(self, delivery_path: str) -> LoadResult:
        """Recursively load new files from `delivery_path`; those with a wrong header are rejected and can be resent."""
        new_files = self.ledger.unseen(Location(self._spark, delivery_path).listing())
        new_paths = sorted(path for (path,) in new_files.select("path").collect())
        with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
            header_checks = pool.map(
                _has_expected_header,
                (Location(self._spark, path) for path in new_paths),
            )
        rejected_paths = [
            path
            for path, is_valid in zip(new_paths, header_checks, strict=True)
            if not is_valid
        ]
        if len(rejected_paths) < len(new_paths) or not self.ledger.last():
            self.ledger.record(new_files.filter(~col("path").isin(rejected_paths)))
        for previous_id in range(
            self.table.notes().get("delivery", 0), self.ledger.last()
        ):
            self._take_in(previous_id + 1)
        return LoadResult(
            loaded=sorted(set(new_paths) - set(rejected_paths)), refused=rejected_paths
        )

    def rows(self, after: int = 0) -> DataFrame:
        """Return the raw rows as delivered, optionally only from deliveries with an ID greater than `after`."""
        return self.table.read().filter(col("delivery") > after).select(*SCHEMA.names)

    def malformed_lines(self) -> DataFrame:
        """Return the lines that did not match the schema, each with its `source_file`."""
        return self._malformed.read().select("source_file", "malformed_line")

    def _take_in(self, delivery_id: int) -> None:
        with (
            materialized(
                read_numbered_lines(self._spark, self.ledger.files(delivery_id))
            ) as lines,
            materialized(
                parse_records(lines, SCHEMA).withColumn("delivery", lit(delivery_id))
            ) as records,
        ):
            if self._malformed.notes().get("delivery", 0) < delivery_id:
                malformed = records.dropna(subset="malformed_line").select(
                    "source_file", "malformed_line", "delivery"
                )
                self._malformed.append(
                    malformed.hint("rebalance"), delivery=delivery_id
                )
            self.table.append(
                records.filter(col("malformed_line").isNull()).drop("malformed_line"),
                delivery=delivery_id,
            )


def _has_expected_header(file: Location) -> bool:
    head = file.read_bytes(_PEEK_BYTES)
    if file.uri.endswith(".gz"):
        try:
            head = zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(head, _PEEK_BYTES)
        except zlib.error:
            return False
    return (
        (head + b"\n")
        .removeprefix(codecs.BOM_UTF8)
        .replace(b'"', b"")
        .lower()
        .startswith(_EXPECTED_HEADERS)
    )


def load_exports(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Load new plain or gzipped export files from `source_dir` and return the raw table.

    If any file is rejected, raises after loading the others.
    """
    loader = ExportLoader(Warehouse(spark, source_dir, **options))
    loader.load(source_dir).raise_if_refused()
    return loader.rows()
