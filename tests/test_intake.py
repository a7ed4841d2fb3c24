"""Test intake of valid and malformed order forms for each vertical. All test data is synthetic."""

import json
from datetime import datetime

from dialmart.plans.intake.forms import intake_conformed
from tests.records import AGENT, message, make_mobility_form
from tests.support import collect_sorted_rows

SOLD_AT = datetime(2025, 6, 10, 10)


def test_all_four_layouts_conform_to_common_schema(sandbox):
    order = {"no": "F1", "rep": AGENT}
    services = [{"sku": "2", "qty": 1}, {"sku": 3, "qty": 0}, {"sku": 4, "qty": " 2 "}]
    forms = {
        "mobility": make_mobility_form(note="ignored"),
        "home": {
            "order": order,
            "account": "70",
            "when": "10/06/2025 10:00",
            "services": services,
        },
        "security": {
            "contract": 17,
            "customer": "n/a",
            "signed_ms": 1749549600000,
            "kit": 5,
            "devices": 3,
        },
        "health": {
            "ref": "H1",
            "agent_id": True,
            "enrolled": "2025-06-10T05:00:00-05:00",
            "plan": 6,
            "seats": 4,
        },
    }
    messages = [
        message(message_id, form, vertical)
        for message_id, (vertical, form) in enumerate(forms.items())
    ]
    sandbox.deliver(intake_messages=messages * 2)
    assert collect_sorted_rows(sandbox.run(intake_conformed)) == [
        (0, 1, "mobility", "W1", "x000001", 70, SOLD_AT, 1, 1),
        (1, 1, "home", "F1", "x000001", 70, SOLD_AT, 2, 1),
        (1, 3, "home", "F1", "x000001", 70, SOLD_AT, 4, 2),
        (2, 1, "security", "17", None, None, SOLD_AT, 5, 3),
        (3, 1, "health", "H1", None, None, SOLD_AT, 6, 4),
    ]
    assert collect_sorted_rows(
        sandbox.stored("intake_rejections"), "message_id", "line_no", "reason"
    ) == [(1, 2, "bad_quantity")]


def test_preserves_numeric_literals_and_does_not_reparse_json_strings(sandbox):
    order_ids = ["1.50", "12e3", "-0", '"{\\"a\\": 1}"', '"true"']
    forms = [
        json.dumps(make_mobility_form()).replace('"W1"', order_id)
        for order_id in order_ids
    ]
    services = [json.dumps({"sku": 7, "qty": 1}), {"sku": 8, "qty": 1}]
    home_form = {
        "order": {"no": "F1"},
        "when": "10/06/2025 10:00",
        "services": services,
    }
    sandbox.deliver(
        intake_messages=[
            *(message(*pair) for pair in enumerate(forms)),
            message(9, home_form, "home"),
        ]
    )
    order_lines = collect_sorted_rows(
        sandbox.run(intake_conformed), "message_id", "order_id", "product_id"
    )
    assert order_lines == [
        (0, "1.50", 1),
        (1, "12e3", 1),
        (2, "-0", 1),
        (3, '{"a": 1}', 1),
        (4, "true", 1),
        (9, "F1", 8),
    ]


def test_rejections_include_payload_and_reason(sandbox):
    valid_json = json.dumps(make_mobility_form())
    cases = [
        ("Mobility", valid_json, "unknown_vertical"),
        (None, valid_json, "unknown_vertical"),
        *[
            ("mobility", payload, "bad_payload")
            for payload in (None, "", "7", "null", valid_json[:-1], f"[{valid_json}]")
        ],
        *[
            ("mobility", valid_json + suffix, "bad_payload")
            for suffix in (" junk", ",", "]}", "," + valid_json, ',"more":1')
        ],
        *[
            ("mobility", valid_json + suffix, "bad_payload")
            for suffix in ('],"x":[1', '],"sealed":true} junk', ',"a"] junk')
        ],
        *[
            ("mobility", valid_json.replace("70", value), "bad_payload")
            for value in ("NaN", "070", "'70'", '"7\n0"')
        ],
        ("home", '{"order": {"no": F1}, "services": []}', "bad_payload"),
        *[
            ("home", {"services": services}, "no_lines")
            for services in ([], None, {"sku": 1}, '[{"sku": 1}]')
        ],
        ("home", {"order": "F1", "services": [7]}, "no_order_id"),
        ("mobility", make_mobility_form(order_id=""), "no_order_id"),
        ("mobility", make_mobility_form(sold_at="2025-06-10"), "bad_sold_at"),
        ("mobility", make_mobility_form(sku=1.0), "bad_product_id"),
        *[
            ("mobility", make_mobility_form(lines=quantity), "bad_quantity")
            for quantity in ("two", 1.5, 0, True, None)
        ],
    ]
    messages = [
        message(message_id, form, vertical)
        for message_id, (vertical, form, _) in enumerate(cases)
    ]
    sandbox.deliver(intake_messages=messages)
    assert sandbox.run(intake_conformed).count() == 0
    expected = [
        (msg["message_id"], msg["payload"], case[2])
        for msg, case in zip(messages, cases, strict=True)
    ]
    assert (
        collect_sorted_rows(
            sandbox.stored("intake_rejections"), "message_id", "payload", "reason"
        )
        == expected
    )
