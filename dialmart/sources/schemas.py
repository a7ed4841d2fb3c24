"""Expected schemas of the raw tables. The feeds have no schema contract, so they are validated on read."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


class SchemaMismatch(ValueError):
    """Raised when an expected source column is missing or has the wrong data type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _sales(record_id: DataType, number: DataType) -> StructType:
    return _build_schema(
        ban=_LONG,
        connect_rec_id=_TEXT,
        cons_id=_LONG,
        css_portfolio_id=_LONG,
        css_product_id=number,
        due_date=_TEXT,
        due_date_driven_by=_TEXT,
        ffh_order_id=_TEXT,
        file_export_dt=_TEXT,
        miscnum1=_DOUBLE,
        miscnum2=_DOUBLE,
        miscvar1=_TEXT,
        miscvar2=_TEXT,
        orig_agent_id=_TEXT,
        phone1=number,
        referred=_INT,
        sale_rec_id=record_id,
        sold_ban=_LONG,
        sold_phone_num=number,
        agent_id=_TEXT,
        term_months=_INT,
        vendor_id=number,
        wls_order_id=_TEXT,
        wls_soc_code=_TEXT,
        data_dt=_TEXT,
    )


_CALLS_SCHEMA = _build_schema(
    connect_rec_id=_TEXT,
    queue=_TEXT,
    call_release_code=_LONG,
    agent_id=_TEXT,
    call_start=_TIME,
    caller_phone=_LONG,
    talk_seconds=_INT,
    hold_seconds=_INT,
    wrap_seconds=_INT,
)

SCHEMAS = {
    "sales_legacy": _sales(record_id=_TEXT, number=_LONG),
    "sales_current": _sales(record_id=_LONG, number=_TEXT),
    "calls_legacy": _CALLS_SCHEMA,
    "calls_current": _CALLS_SCHEMA,
    "agent_roster_scd": _build_schema(
        agent_roster_key=_LONG,
        agent_id=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        sup_id=_TEXT,
        sup_first_name=_TEXT,
        sup_last_name=_TEXT,
        mgr_id=_TEXT,
        mgr_first_name=_TEXT,
        mgr_last_name=_TEXT,
        program=_TEXT,
        location=_TEXT,
        effective_start_date=_DATE,
        effective_end_date=_DATE,
        lob_start_dt=_DATE,
    ),
    "roster_changes": _build_schema(
        change_id=_LONG,
        agent_id=_TEXT,
        effective_date=_DATE,
        change_type=_TEXT,
        sup_id=_TEXT,
        program=_TEXT,
        location=_TEXT,
        recorded_at=_TIME,
    ),
    "agent_targets": _build_schema(
        target_id=_LONG,
        agent_id=_TEXT,
        target_month=_DATE,
        core_target=_INT,
        pay_plan=_TEXT,
        set_at=_TIME,
    ),
    "intake_messages": _build_schema(
        message_id=_LONG, received_at=_TIME, vertical=_TEXT, payload=_TEXT
    ),
    "cancellations": _build_schema(
        cancellation_id=_LONG,
        recorded_at=_TIME,
        order_id=_TEXT,
        sold_ban=_LONG,
        product_id=_LONG,
        cancelled_on=_DATE,
        reason=_TEXT,
    ),
    "product_file": _build_schema(
        product_id=_LONG,
        prod_lob=_TEXT,
        prod_name=_TEXT,
        core_sale=_INT,
        unit_weight=DecimalType(5, 2),
        monthly_fee=DecimalType(8, 2),
    ),
    "product_map": _build_schema(
        product_id=_TEXT,
        prod_name=_TEXT,
        prod_name_fr=_TEXT,
        core_sale=_INT,
        bundle_lob=_TEXT,
    ),
    "queue_portfolio_map": _build_schema(portfolio_id=_LONG, queue=_TEXT),
    "commission_tiers": _build_schema(
        tier_id=_LONG, pay_plan=_TEXT, lo_pct=_INT, hi_pct=_INT, rate=DecimalType(8, 2)
    ),
}


def check_schema(source_name: str, actual_schema: StructType) -> None:
    """Raise `SchemaMismatch` if an expected column is missing or has the wrong type; extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[source_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{source_name}: " + "; ".join(mismatches))
