"""Parse the order forms of all verticals into a single table of order lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    lower,
    md5,
    size,
    struct,
    transform,
    when,
)

from dialmart.functions.parsing import readable_integer
from dialmart.operators.rows import ensure_parallelism
from dialmart.plans.intake.layouts import FORM_FIELDS, LAYOUTS, LINE_FIELDS, FormLayout
from dialmart.session import materialize
from dialmart.sources.warehouse import Warehouse

LINE_COLUMNS = ("message_id", "line_no", "vertical", *FORM_FIELDS, *LINE_FIELDS)
UNKNOWN_VERTICAL = "unknown_vertical"
BAD_PAYLOAD = "bad_payload"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_forms(messages: DataFrame) -> DataFrame:
    """Parse messages into one row per order line, with a `reason` on rejected rows.

    A message without lines yields one row. Only rejected rows keep their `payload`, and redelivered
    messages produce duplicates. All fields come from a single generator, because Spark would push
    down a filter on any other column and parse the payload again.
    """
    form = when(
        _is_json_object(col("payload")),
        _coalesce_by_vertical(lambda layout: layout.texts(col("payload"))),
    )
    forms = ensure_parallelism(messages).withColumn("form", form)
    with_header_fields = forms.withColumns(
        {
            "order_id": col("form.order_id"),
            "agent": lower("form.agent"),
            "sold_ban": readable_integer("form.sold_ban"),
            "sold_at": _coalesce_by_vertical(
                lambda layout: layout.read_time(col("form.sold_at"))
            ),
            "is_object": col("form").isNotNull(),
        }
    )

    def build_line_struct(line: Column, index: Column) -> Column:
        line_no = when(size("form.lines") > 0, index + 1).alias("line_no")
        return struct(
            *FORM_FIELDS,
            "is_object",
            line_no,
            *[readable_integer(line[n]).alias(n) for n in LINE_FIELDS]
        )

    padded_lines = when(size("form.lines") > 0, col("form.lines")).otherwise(
        array(lit(None))
    )
    lines = with_header_fields.select(
        *messages.columns, inline_outer(transform(padded_lines, build_line_struct))
    )
    rejected_payload = when(col("reason").isNotNull(), col("payload")).alias("payload")
    return lines.withColumn("reason", _rejection_reason()).select(
        *LINE_COLUMNS, "received_at", "reason", rejected_payload
    )


def accepted_lines(forms: DataFrame) -> DataFrame:
    """Return the valid lines from `parse_forms`, with their message's `received_at` timestamp."""
    return forms.filter(col("reason").isNull()).drop("reason", "payload")


def get_rejected_rows(forms: DataFrame) -> DataFrame:
    """Return the rejected rows from `parse_forms`; `line_no` is null for message-level errors."""
    rejected = forms.filter(col("reason").isNotNull())
    return rejected.select(
        "message_id", "line_no", "received_at", "vertical", "reason", "payload"
    )


def intake_conformed(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write deduplicated order lines to `intake_lines` and rejected rows to `intake_rejections`."""
    warehouse = Warehouse(spark, source_dir, **options)
    forms = materialize(parse_forms(warehouse.source("intake_messages")).distinct())
    warehouse.table("intake_rejections").replace(get_rejected_rows(forms))
    return (
        warehouse.table("intake_lines")
        .replace(accepted_lines(forms).select(*LINE_COLUMNS))
        .read()
    )


def _coalesce_by_vertical(build_expr: Callable[[FormLayout], Column]) -> Column:
    return coalesce(
        *[
            when(col("vertical") == name, build_expr(layout))
            for name, layout in LAYOUTS.items()
        ]
    )


def _is_json_object(payload: Column) -> Column:
    """Check that a payload is a single JSON object with no trailing content.

    Spark's parser ignores anything after the first value, so the payload is wrapped in an array and
    followed by a sentinel. The sentinel is the payload's own hash, which the payload cannot contain.
    """
    sentinel = md5(payload)
    parsed = from_json(
        concat(lit("["), payload, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return payload.rlike(r"^\s*\{") & (get(parsed, 1) == sentinel)


def _rejection_reason() -> Column:
    return (
        when(
            col("vertical").isNull() | ~col("vertical").isin(*LAYOUTS), UNKNOWN_VERTICAL
        )
        .when(~col("is_object"), BAD_PAYLOAD)
        .when(col("line_no").isNull(), "no_lines")
        .when(col("order_id").isNull() | (col("order_id") == ""), "no_order_id")
        .when(col("sold_at").isNull(), "bad_sold_at")
        .when(col("product_id").isNull(), "bad_product_id")
        .when(col("quantity").isNull() | (col("quantity") < 1), "bad_quantity")
    )
