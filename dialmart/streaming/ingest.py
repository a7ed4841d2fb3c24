"""Streaming ingestion of order forms: deduplicate messages, store valid lines and quarantine rejected messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from dialmart.functions.dates import to_day, start_of_month
from dialmart.functions.measures import sum_if
from dialmart.operators.rows import distinct_days
from dialmart.operators.running import read_days
from dialmart.plans.intake.forms import (
    BAD_PAYLOAD,
    UNKNOWN_VERTICAL,
    accepted_lines,
    parse_forms,
)
from dialmart.session import materialized
from dialmart.sources.warehouse import Warehouse
from dialmart.streaming.runner import LiveWarehouse

LATENESS_THRESHOLD = timedelta(hours=24)


def is_late() -> Column:
    """Return whether an order line's message arrived more than `LATENESS_THRESHOLD` after the sale."""
    return col("received_at") > col("sold_at") + LATENESS_THRESHOLD


def build_message_log(forms: DataFrame) -> DataFrame:
    """Build one row per message with its status, accepted line and unit counts, and `payload` if any part was rejected."""
    is_accepted = col("reason").isNull()
    reason = col("reason")
    status = (
        when(bool_or(is_accepted), "accepted")
        .when(bool_or(reason == UNKNOWN_VERTICAL), UNKNOWN_VERTICAL)
        .when(bool_or(reason == BAD_PAYLOAD), BAD_PAYLOAD)
        .otherwise("no_valid_line")
    )
    return forms.groupBy("message_id", "received_at", "vertical").agg(
        status.alias("status"),
        count_if(is_accepted).alias("accepted_lines"),
        sum_if(is_accepted, "quantity").alias("units"),
        bool_or(when(is_accepted, is_late())).alias("late"),
        F.max("payload").alias("payload"),
    )


class IntakeTables:
    """Sink for the `live_intake_lines`, `live_intake_quarantine` and `live_intake_log` tables."""

    def __init__(self, warehouse: Warehouse):
        self.lines = warehouse.table("live_intake_lines")
        self.quarantine = warehouse.table("live_intake_quarantine")
        self.log = warehouse.table(
            "live_intake_log", partition_by="received_month", cluster_by="received_day"
        )

    def take_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Idempotently write the messages of a micro-batch that are not yet in the log.

        The log is committed last, so a retry after a partial failure treats the same messages as new.
        """
        if batch_id <= self.log.notes().get("batch", -1):
            return
        with materialized(self._new_forms(messages)) as forms:
            log_df = build_message_log(forms)
            rejected_df = log_df.filter(col("status") != "accepted")
            layout_cols = {
                "received_month": start_of_month("received_at"),
                "received_day": to_day("received_at"),
            }
            for table, df in (
                (self.lines, accepted_lines(forms)),
                (
                    self.quarantine,
                    rejected_df.select(
                        "message_id", "received_at", "vertical", "status", "payload"
                    ),
                ),
                (self.log, log_df.drop("payload").withColumns(layout_cols)),
            ):
                if batch_id > table.notes().get("batch", -1):
                    table.append(df, batch=batch_id)

    def _new_forms(self, messages: DataFrame) -> DataFrame:
        """Parse and deduplicate messages. Redeliveries keep their original `received_at`, so only those log dates are read."""
        forms = parse_forms(messages).distinct()
        if not self.log.exists():
            return forms
        return forms.join(
            read_days(self.log, distinct_days(messages, to_day("received_at"))),
            "message_id",
            "anti",
        )


def stream_intake_ingest(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Ingest each order form message from the stream exactly once and return the full message log."""
    warehouse = LiveWarehouse(spark, source_dir, **options)
    tables = IntakeTables(warehouse)
    log_df = warehouse.run(
        warehouse.stream("intake_messages"), tables.take_batch, tables.log
    )
    return log_df.drop("received_month", "received_day")
