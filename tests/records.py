"""Factories for one valid row of each raw table, with per-test overrides. All ids, names and numbers are synthetic.

The default rows are mutually consistent: a tenured agent sells fibre on a successful call in June 2025.
"""

import json
from datetime import date, datetime
from decimal import Decimal

from dialmart.rules import OPEN_END_DATE

AGENT = "X000001"
SUPERVISOR = "X000900"
MANAGER = "X000990"


def make_sale(record_id: int = 1, day: str = "2025-06-10", **overrides) -> dict:
    return {
        "sale_rec_id": record_id,
        "connect_rec_id": "C1",
        "data_dt": f"{day} 10:00:00",
        "file_export_dt": day,
        "agent_id": AGENT,
        "orig_agent_id": AGENT,
        "ban": 70,
        "sold_ban": 70,
        "sold_phone_num": "555",
        "css_portfolio_id": 192,
        "css_product_id": "1",
        "vendor_id": "2",
        "ffh_order_id": f"F{record_id}",
        **overrides,
    }


def make_legacy_sale(record_id: int = 1, day: str = "2025-03-10", **overrides) -> dict:
    int_fields = {"sold_phone_num": 555, "css_product_id": 1, "vendor_id": 2}
    return {
        **make_sale(record_id, day),
        **int_fields,
        "sale_rec_id": str(record_id),
        "data_dt": f"{day}:10:00:00",
        **overrides,
    }


def leg(**overrides) -> dict:
    return {
        "connect_rec_id": "C1",
        "queue": "HOME",
        "call_release_code": 100,
        "agent_id": AGENT,
        "call_start": datetime(2025, 6, 10, 9, 50),
        "caller_phone": 555,
        "talk_seconds": 600,
        **overrides,
    }


def product(record_id: int = 1, **overrides) -> dict:
    return {
        "product_id": record_id,
        "prod_lob": "FFH",
        "prod_name": f"Fibre {record_id}",
        "core_sale": 1,
        "monthly_fee": Decimal("50.00"),
        **overrides,
    }


def mapping(record_id: int = 1, **overrides) -> dict:
    reporting_fields = {
        "product_id": str(record_id),
        "prod_name_fr": f"Net {record_id}",
        "bundle_lob": "FFH",
    }
    return {**product(record_id), **reporting_fields, **overrides}


def version(
    roster_key: int = 1,
    start: date | None = date(2024, 1, 1),
    end: date | None = OPEN_END_DATE,
    **overrides,
) -> dict:
    return {
        "agent_roster_key": roster_key,
        "agent_id": AGENT,
        "first_name": "Ana",
        "last_name": "Ode",
        "sup_id": SUPERVISOR,
        "sup_first_name": "Bo",
        "sup_last_name": "Lee",
        "mgr_id": MANAGER,
        "program": "Home",
        "location": "North",
        "effective_start_date": start,
        "effective_end_date": end,
        "lob_start_dt": date(2023, 1, 1),
        **overrides,
    }


def change(record_id: int, day: date | None, **overrides) -> dict:
    return {
        "change_id": record_id,
        "agent_id": AGENT,
        "effective_date": day,
        "change_type": "move",
        "sup_id": SUPERVISOR,
        "program": "Home",
        "location": "South",
        "recorded_at": datetime(2025, 10, 1),
        **overrides,
    }


def target(record_id: int = 1, **overrides) -> dict:
    return {
        "target_id": record_id,
        "agent_id": AGENT,
        "target_month": date(2025, 6, 1),
        "core_target": 2,
        "pay_plan": "standard",
        "set_at": datetime(2025, 5, 25),
        **overrides,
    }


def tier(
    record_id: int = 1, lo_pct: int = 0, hi_pct: int | None = None, rate: str = "10.00"
) -> dict:
    return {
        "tier_id": record_id,
        "pay_plan": "standard",
        "lo_pct": lo_pct,
        "hi_pct": hi_pct,
        "rate": Decimal(rate),
    }


def cancellation(record_id: int, day: str, **overrides) -> dict:
    return {
        "cancellation_id": record_id,
        "recorded_at": datetime(2025, 11, 1),
        "order_id": f"F{record_id}",
        "sold_ban": 70,
        "product_id": 1,
        "cancelled_on": date.fromisoformat(day),
        "reason": "PRICE",
        **overrides,
    }


def make_mobility_form(**overrides) -> dict:
    form = {
        "order_id": "W1",
        "agent": AGENT,
        "ban": 70,
        "sold_at": "2025-06-10 10:00:00",
        "sku": 1,
        "lines": 1,
    }
    return {**form, **overrides}


def message(
    record_id: int,
    form: dict | str | None,
    vertical: str | None = "mobility",
    **overrides,
) -> dict:
    return {
        "message_id": record_id,
        "received_at": datetime(2025, 6, 10, 10, 5),
        "vertical": vertical,
        "payload": json.dumps(form) if isinstance(form, dict) else form,
        **overrides,
    }
