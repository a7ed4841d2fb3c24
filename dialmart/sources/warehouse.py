"""Job context: the Spark session, raw sources, stored tables and business rules."""

import hashlib
from collections.abc import Callable, Mapping
from copy import copy
from datetime import timedelta
from functools import cached_property, lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dialmart.functions.dates import start_of_day
from dialmart.functions.parsing import readable_integer
from dialmart.rules import Rules
from dialmart.session import build_session, new_scratch_folder
from dialmart.sources.feeds import (
    CURRENT,
    FEEDS,
    LEGACY,
    conform_sales,
    is_from_system_of_record,
)
from dialmart.sources.files import Location
from dialmart.sources.schemas import SCHEMAS, check_schema
from dialmart.sources.tables import StoredTable

SOURCE_SETTING = "spark.dialmart.source.dir"
WAREHOUSE_SETTING = "spark.dialmart.warehouse.dir"


class Warehouse:
    """Provides access to a job's input and output tables.

    Args:
        spark: the Spark session; defaults to the active session, or a new one.
        source_dir: directory with one `<name>.parquet` file or directory per raw table; defaults to
            the session's `spark.dialmart.source.dir`.
        warehouse_dir: root directory of the stored tables; defaults to `spark.dialmart.warehouse.dir`.
            If neither is set, the job gets its own empty warehouse in the shared scratch directory.
        inputs: stored tables to read in place of raw ones, such as `{"sales_current": "sales_records"}`.
        rules: overrides of `Rules` fields, such as `cutover=date(2025, 2, 28)`.
    """

    def __init__(
        self,
        spark: SparkSession | None = None,
        source_dir: str | None = None,
        warehouse_dir: str | None = None,
        inputs: Mapping[str, str] | None = None,
        **rules,
    ):
        self.spark = spark or SparkSession.getActiveSession() or build_session()
        self.source_dir = source_dir or self.spark.conf.get(SOURCE_SETTING, None)
        self.warehouse_dir = warehouse_dir or self.spark.conf.get(
            WAREHOUSE_SETTING, None
        )
        self.inputs = dict(inputs or {})
        self.rules = Rules(**rules)
        if unknown_sources := sorted(self.inputs.keys() - SCHEMAS.keys()):
            raise ValueError(f"no raw table is called {unknown_sources[0]!r}")

    def reading(self, **inputs: str) -> "Warehouse":
        """Return a copy of this warehouse with additional raw tables overridden by the named stored tables."""
        warehouse = copy(self)
        warehouse.warehouse_dir, warehouse.inputs = (
            self.location.uri,
            self.inputs | inputs,
        )
        return warehouse

    @cached_property
    def location(self) -> Location:
        """The root directory of the stored tables."""
        self.warehouse_dir = (
            self.warehouse_dir or new_scratch_folder(self.spark, "warehouse").uri
        )
        return Location(self.spark, self.warehouse_dir)

    def table(
        self, name: str, partition_by: str | None = None, cluster_by: str | None = None
    ) -> StoredTable:
        """Return a handle to stored table `name`, which may not exist yet."""
        return StoredTable(self.location / name, partition_by, cluster_by)

    def holds(self, name: str, get_lineage: Callable[["Warehouse"], list]) -> bool:
        """Return whether table `name` exists and its recorded lineage (`origin`) matches that of a new build."""
        stored_lineage = self.warehouse_dir and self.table(name).notes().get("origin")
        return bool(stored_lineage) and stored_lineage == get_lineage(self)

    def source(self, name: str) -> DataFrame:
        """Validate a raw table, or its stored override, and read it with the expected schema."""
        if name not in self.inputs:
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                self.checked_source(name).pattern
            )
        stored_df = self.table(self.inputs[name]).read()
        check_schema(name, stored_df.schema)
        return stored_df.select(*SCHEMAS[name].names)

    def checked_source(self, name: str) -> Location:
        """Return the location of raw table `name`. Raise if it is missing or fails schema validation."""
        if name in self.inputs:
            raise ValueError(
                f"this job follows the files of {name}, so no stored table can replace them"
            )
        if not self.source_dir:
            raise ValueError(f"pass source_dir or set {SOURCE_SETTING}")
        source = Location(self.spark, f"{self.source_dir}/{name}.parquet")
        if not source.exists():
            raise FileNotFoundError(f"source {name} is not at {source.uri}")
        _check_schema_cached(self.spark, name, source.pattern, source.modified_at())
        return source

    def address(self, name: str) -> str:
        """Return the URI from which `source` reads table `name`."""
        return (
            self.table(self.inputs[name]).location.uri
            if name in self.inputs
            else self.checked_source(name).uri
        )

    def fingerprint(self, *names: str) -> str:
        """Return a hash of the named sources that changes when a file is added, removed or modified."""
        source_states = [
            (self.address(name), self.table(self.inputs[name]).version())
            for name in names
            if name in self.inputs
        ]
        if listings := [
            self.checked_source(name).listing()
            for name in names
            if name not in self.inputs
        ]:
            source_states.append(
                reduce(DataFrame.union, listings)
                .selectExpr("bit_xor(xxhash64(*))")
                .first()[0]
            )
        return hashlib.sha256(repr(source_states).encode()).hexdigest()

    def create_views(self) -> list[str]:
        """Register each raw and stored table as a temporary view of the same name for ad-hoc SQL, and return the names."""
        source_entries = (
            Location(self.spark, self.source_dir).names() if self.source_dir else []
        )
        views = {
            name: self.source(name)
            for name in SCHEMAS
            if f"{name}.parquet" in source_entries
        }
        views |= {
            name: self.table(name).read()
            for name in self.location.names()
            if self.table(name).exists()
        }
        for name, df in views.items():
            df.createOrReplaceTempView(f"`{name}`")
        return sorted(views)

    def current_sales(self) -> DataFrame:
        """Return all conformed sales from the current feed."""
        return conform_sales(self.source(CURRENT.sales), CURRENT)

    def all_sales(self) -> DataFrame:
        """Return all conformed sales from both feeds, with `sale_rec_id` cast to string."""
        record_id = col("sale_rec_id").cast("string")
        feed_dfs = [
            conform_sales(self.source(feed.sales), feed).withColumn(
                "sale_rec_id", record_id
            )
            for feed in FEEDS
        ]
        return reduce(DataFrame.unionByName, feed_dfs)

    def booked_sales(self) -> DataFrame:
        """Return sales with a valid date, from the legacy feed through the cutover and the current feed after it."""
        return self.all_sales().filter(is_from_system_of_record(self.rules.cutover))

    def all_calls(self) -> DataFrame:
        """Return all call legs from both feeds, tagged with their `feed`."""
        feed_dfs = [
            self.source(feed.calls).withColumn("feed", lit(feed.name)) for feed in FEEDS
        ]
        return reduce(DataFrame.unionByName, feed_dfs)

    def booked_calls(self) -> DataFrame:
        """Return call legs with a start time, from the legacy feed through the cutover and the current feed after it."""
        is_after_cutover = col("call_start") >= start_of_day(
            self.rules.cutover + timedelta(days=1)
        )
        return (
            self.source(LEGACY.calls)
            .filter(~is_after_cutover)
            .unionByName(self.source(CURRENT.calls).filter(is_after_cutover))
        )

    def product_file(self) -> DataFrame:
        """Return the lookup of product verticals, weights and fees, with the sales join key `css_product_id`."""
        return self.source("product_file").withColumnRenamed(
            "product_id", "css_product_id"
        )

    def product_map(self) -> DataFrame:
        """Return the lookup of product reporting names, with the sales join key `css_product_id`."""
        products = self.source("product_map").withColumn(
            "css_product_id", readable_integer("product_id")
        )
        return products.drop("product_id")


@lru_cache(maxsize=256)
def _check_schema_cached(
    spark: SparkSession, name: str, path: str, modified_at: int
) -> None:
    """Validate a source's schema. Cached while the source is unchanged, since reading a Parquet footer runs a Spark job."""
    check_schema(name, spark.read.parquet(path).schema)
