"""JSON field mappings and sale timestamp parsers for each vertical's order form."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    from_json,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    substr,
    transform,
    when,
)

from dialmart.functions.parsing import (
    TIME_PATTERN,
    DAY_PATTERN,
    readable_integer,
    readable_timestamp,
)

FORM_FIELDS = ("order_id", "agent", "sold_ban", "sold_at")
LINE_FIELDS = ("product_id", "quantity")

_MILLIS_TO_YEAR_10000 = 253_402_300_800_000

# When reading a field as a string, Spark's parser reformats numbers and returns an object the same way as a
# string containing one. So all strings (including keys) and numbers are first rewritten as strings with this prefix.
_STRING_PREFIX = "_"
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'


def day_first_time(text: Column) -> Column:
    """Parse a timestamp in the exact format `dd/MM/yyyy HH:mm`."""
    pattern = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
    return when(
        text.rlike(pattern),
        readable_timestamp(regexp_replace(text, pattern, "$3-$2-$1 $4:00")),
    )


def epoch_millis_time(text: Column) -> Column:
    """Parse a timestamp given in milliseconds since the Unix epoch."""
    millis = readable_integer(text)
    since_epoch = make_dt_interval(secs=millis.cast("decimal(18,0)") / 1000)
    return when(
        millis < _MILLIS_TO_YEAR_10000,
        lit("1970-01-01").cast("timestamp_ntz") + since_epoch,
    )


def offset_time(text: Column) -> Column:
    """Parse a local timestamp in the exact format `yyyy-MM-ddTHH:mm:ss[+-]HH:mm` and convert it to UTC."""
    pattern = (
        rf"^({DAY_PATTERN})T({TIME_PATTERN})([+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
    )
    local_time = readable_timestamp(regexp_replace(text, pattern, "$1 $2"))
    offset = regexp_extract(text, pattern, 3).try_cast("interval hour to minute")
    return when(text.rlike(pattern), local_time - offset)


@dataclass(frozen=True)
class FormLayout:
    """Maps each order form field to its JSON path.

    If `lines` names an array, each of its elements is an order line, and `product_id` and
    `quantity` are relative to that element. Otherwise the form itself is the only line.
    """

    order_id: str
    agent: str
    sold_ban: str
    sold_at: str
    read_time: Callable[[Column], Column]
    product_id: str
    quantity: str
    lines: str | None = None

    def texts(self, payload: Column) -> Column:
        """Parse a valid JSON form into a struct with canonical field names and a `lines` array.

        Strings and numbers keep their original text; all other values become null.
        """
        field_types = self._text_types(FORM_FIELDS)
        field_types |= (
            {self.lines: "array<string>"}
            if self.lines
            else self._text_types(LINE_FIELDS)
        )
        prefixed_json = regexp_replace(
            payload, _STRING_OR_NUMBER_PATTERN, f'"{_STRING_PREFIX}$1$2"'
        )
        # Bind the form to a lambda argument so it is parsed once instead of once per reference.
        return transform(
            array(from_json(prefixed_json, _build_struct_type(field_types))),
            self._named,
        )[0]

    def _named(self, form: Column) -> Column:
        lines = array(form)
        if self.lines:
            line_schema = _build_struct_type(self._text_types(LINE_FIELDS))
            json_objects = transform(
                _get_nested_field(form, self.lines),
                lambda line: when(line.startswith("{"), line),
            )
            lines = transform(json_objects, lambda line: from_json(line, line_schema))
        canonical_lines = transform(
            lines, lambda line: F.struct(*self._fields(line, LINE_FIELDS))
        )
        return F.struct(
            *self._fields(form, FORM_FIELDS), canonical_lines.alias("lines")
        )

    def _text_types(self, names: Sequence[str]) -> dict[str, str]:
        return {getattr(self, name): "string" for name in names}

    def _fields(self, struct_col: Column, names: Sequence[str]) -> list[Column]:
        return [
            _strip_string_prefix(
                _get_nested_field(struct_col, getattr(self, name))
            ).alias(name)
            for name in names
        ]


def _strip_string_prefix(value: Column) -> Column:
    return when(
        value.startswith(_STRING_PREFIX), substr(value, lit(len(_STRING_PREFIX) + 1))
    )


def _get_nested_field(struct_col: Column, path: str) -> Column:
    return reduce(
        lambda struct, name: struct[_STRING_PREFIX + name], path.split("."), struct_col
    )


def _build_struct_type(field_types: dict[str, str]) -> str:
    """Build the DDL string for a nested struct from a mapping of dotted paths to data types."""
    children = defaultdict(dict)
    for path, data_type in field_types.items():
        name, _, subpath = path.partition(".")
        children[name][subpath] = data_type
    fields = (
        f"`{_STRING_PREFIX}{name}`: {inner.get('') or _build_struct_type(inner)}"
        for name, inner in children.items()
    )
    return f"struct<{', '.join(fields)}>"


LAYOUTS = {
    "mobility": FormLayout(
        "order_id", "agent", "ban", "sold_at", readable_timestamp, "sku", "lines"
    ),
    "home": FormLayout(
        "order.no",
        "order.rep",
        "account",
        "when",
        day_first_time,
        "sku",
        "qty",
        lines="services",
    ),
    "security": FormLayout(
        "contract",
        "advisor",
        "customer",
        "signed_ms",
        epoch_millis_time,
        "kit",
        "devices",
    ),
    "health": FormLayout(
        "ref", "agent_id", "member", "enrolled", offset_time, "plan", "seats"
    ),
}
