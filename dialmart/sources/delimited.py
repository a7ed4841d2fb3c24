"""Splittable CSV reader that isolates malformed lines.

Spark's CSV reader supports either file splitting or multiline quoted fields, and an unclosed quote
makes it consume the lines that follow. This module reads files as plain text instead. A multiline
record must run from a line with an odd number of quotes (an "odd line") to the next odd line, and
its lines are merged only if they form one well-formed record. All other lines are parsed individually.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    get,
    inline,
    lag,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    stack,
    struct,
    transform,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from dialmart.operators.joins import skew_join
from dialmart.session import materialize
from dialmart.sources.files import Location

# Matches a field and its trailing comma: either quoted (inner quotes escaped by doubling) or unquoted.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def read_numbered_lines(spark: SparkSession, files: Sequence[Location]) -> DataFrame:
    """Read each non-header `line` with its `source_file`, position (`place`) and running `odd_lines` count."""
    text_df = spark.read.option("lineSep", "\n").text([file.pattern for file in files])
    lines = text_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
        (regexp_count("value", lit('"')) % 2 == 1).alias("is_odd"),
    )
    split_keys = ["source_file", "split"]
    prior_odd_count = F.sum("odd").over(
        Window.partitionBy("source_file").orderBy("split")
    ) - col("odd")
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(count_if("is_odd").alias("odd"))
        .select(*split_keys, prior_odd_count.alias("earlier"))
    )
    data_lines = (
        _with_split_counters(lines)
        .join(broadcast(split_offsets), split_keys)
        .filter((col("split") > 0) | (col("row") > 1))
    )
    position = struct("split", "row")
    odd_line_count = col("earlier") + col("odd")
    return data_lines.select(
        "source_file",
        position.alias("place"),
        "line",
        "is_odd",
        odd_line_count.alias("odd_lines"),
    )


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into the `schema` columns, `source_file` and `malformed_line` (the raw text of invalid records).

    An unquoted empty field becomes null and a quoted one becomes an empty string. Records may end
    in LF or CRLF; both are preserved inside quotes. Blank lines are skipped.
    """
    record_text = regexp_replace("record", r"\r\z", "")
    records = (
        _assemble_records(lines, len(schema))
        .select("source_file", record_text.alias("record"))
        .filter(col("record") != "")
    )
    # Use a generator so that fields are split once and not re-evaluated in a pushed-down filter.
    tokenized = records.withColumn("fields", explode(array(_fields(col("record")))))
    string_cols = {
        field.name: _unquote(get("fields", index)) for index, field in enumerate(schema)
    }
    typed_cols = {
        field.name: string_cols[field.name].try_cast(field.dataType) for field in schema
    }
    cast_checks = [
        string_cols[name].isNull() | typed_cols[name].isNotNull()
        for name in schema.names
    ]
    matches_schema = reduce(
        and_, cast_checks, array_size("fields").eqNullSafe(len(schema))
    )
    output_cols = [column.alias(name) for name, column in typed_cols.items()]
    return tokenized.select(
        *output_cols,
        "source_file",
        when(~matches_schema, col("record")).alias("malformed_line"),
    )


def _with_split_counters(lines: DataFrame) -> DataFrame:
    """Add a row number (`row`) and running odd-line count (`odd`) per split. Lines must still be in read order.

    A window function would shuffle and sort every line just to restore that order.
    """

    def add_counters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, row_count, odd_count = None, 0, 0
        for batch in batches:
            run_ends = np.union1d(
                *[
                    pc.run_end_encode(batch[name]).run_ends
                    for name in ("source_file", "split")
                ]
            )
            for start, stop in pairwise([0, *run_ends.tolist()]):
                chunk = batch[start:stop]
                if (
                    split_key := (
                        chunk["source_file"][0].as_py(),
                        chunk["split"][0].as_py(),
                    )
                ) != current_key:
                    current_key = split_key
                    row_count = 0
                    odd_count = 0
                row_numbers = row_count + np.arange(1, len(chunk) + 1)
                running_odd_counts = odd_count + np.cumsum(
                    chunk["is_odd"].to_numpy(zero_copy_only=False)
                )
                row_count = row_numbers[-1]
                odd_count = running_odd_counts[-1]
                yield chunk.append_column("row", pa.array(row_numbers)).append_column(
                    "odd", pa.array(running_odd_counts)
                )

    counter_fields = [StructField(name, LongType()) for name in ("row", "odd")]
    return lines.mapInArrow(add_counters, StructType([*lines.schema, *counter_fields]))


def _fields(text: Column) -> Column:
    """Split `text` into raw CSV fields, or return null if it cannot be parsed in full."""
    matches = array(regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN), 1))
    return transform(
        matches, lambda fields: when(array_join(fields, ",") == text, fields)
    )[0]


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _assemble_records(lines: DataFrame, num_columns: int) -> DataFrame:
    """Assemble lines into one `record` string per record. Span n runs from a file's n-th odd line through the next."""
    lines_with_span = _with_span(lines, _find_record_spans(lines, num_columns))
    record_text = array_join(
        sort_array(collect_list(struct("place", "line"))).line, "\n"
    )
    multiline_records = (
        lines_with_span.dropna(subset="span")
        .groupBy("source_file", "span")
        .agg(record_text.alias("record"))
    )
    return multiline_records.drop("span").union(
        lines_with_span.filter(col("span").isNull()).select("source_file", "line")
    )


def _with_span(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the `span` that contains each line, or null if the line is outside all `spans`.

    Span boundaries are materialized as bitmaps of 64 odd lines each. This gives Spark an accurate
    size estimate, so it can broadcast them instead of shuffling the lines.
    """
    word_index = shiftright("odd_lines", 6)
    bit_mask = expr("shiftleft(1L, int(odd_lines & 63))")
    boundaries = stack(
        lit(2), "span", lit("opens"), col("span") + 1, lit("closes")
    ).alias("odd_lines", "role")
    bitmap_aggs = [
        bit_or(when(col("role") == role, bit_mask)).alias(role)
        for role in ("opens", "closes")
    ]
    bitmaps = materialize(
        spans.select("source_file", boundaries)
        .groupBy("source_file", word_index.alias("word"))
        .agg(*bitmap_aggs)
    )
    opens_span, closes_span = (
        col(role).bitwiseAND(bit_mask) != 0 for role in ("opens", "closes")
    )
    span_id = when(opens_span, col("odd_lines")).when(
        closes_span & col("is_odd"), col("odd_lines") - 1
    )
    return skew_join(
        lines.withColumn("word", word_index), bitmaps, ["source_file", "word"]
    ).withColumn("span", span_id)


def _find_record_spans(lines: DataFrame, num_columns: int) -> DataFrame:
    """Find the spans that form records. Lines are validated individually, so malformed spans are never assembled.

    Adjacent spans share a line, so only every other span in a run of consecutive valid spans is a record.
    """

    def parse_fragment(span_id: Column, prefix: str, suffix: str) -> Column:
        delimiter_count = (
            array_size(
                _fields(
                    concat(
                        lit(prefix), regexp_replace("line", r"\r\z", ""), lit(suffix)
                    )
                )
            )
            - 1
        )
        return struct(
            span_id.alias("span"),
            delimiter_count.alias("commas"),
            lit(not suffix).alias("closes"),
        )

    span_id = col("odd_lines")
    boundary_fragments = when(
        col("is_odd"),
        array(parse_fragment(span_id, "", '"'), parse_fragment(span_id - 1, '"', "")),
    )
    fragments = lines.filter(span_id > 0).select(
        "source_file",
        inline(boundary_fragments.otherwise(array(parse_fragment(span_id, '"', '"')))),
    )
    is_valid = (
        bool_or("closes")
        & bool_and(col("commas").isNotNull())
        & (F.sum("commas") == num_columns - 1)
    )
    valid_spans = (
        fragments.filter(col("span") > 0)
        .groupBy("source_file", "span")
        .agg(is_valid.alias("sound"))
        .filter("sound")
    )
    file_window = Window.partitionBy("source_file").orderBy("span")
    span_runs = valid_spans.withColumn(
        "follows", lag("span").over(file_window).eqNullSafe(col("span") - 1)
    )
    span_runs = span_runs.withColumn(
        "first", F.max(when(~col("follows"), col("span"))).over(file_window)
    )
    return span_runs.filter((col("span") - col("first")) % 2 == 0).select(
        "source_file", "span"
    )
