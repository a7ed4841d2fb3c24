"""Small raw tables with deliberate data quality issues. All ids, names and payloads are synthetic.

Values come from low-cardinality domains, so that nulls, duplicates, ties, key collisions, overlapping
versions and dates on either side of each cutoff all occur frequently.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

AGENTS = [f"X{number:06d}" for number in range(100, 112)]
EDGE_CASE_AGENTS = [
    None,
    "",
    "SYS",
    "s-ys",
    "x000101",
    " X000102",
    "X000103\n",
    "X00010",
    "000104",
    "X０００１０５",
    "É1",
]
QUEUES = ["HOME", "home", " HOME", "MOBILE", "Équipe", None]
PRODUCT_NAMES = [
    "Fibre",
    "Fibre1",
    "TV",
    "tv",
    "Alarme é",
    "Main Handset",
    "Value BYOD Tablet",
    "Stream Pack",
]
BOUNDARY_DATES = [
    date(2024, 7, 1),
    *(date(2025, month, 1) for month in (1, 4, 6, 7, 8, 9, 10)),
]
DAYS = [
    boundary + timedelta(days=offset)
    for boundary in BOUNDARY_DATES
    for offset in (-8, -2, -1, 0, 1, 6)
]
TIMES = [time(0), time(0, 14, 59), time(2), time(9, 30), time(11, 30), time(23, 59, 59)]
UTC_OFFSETS = ["+05:30", "-00:30", "-05:00", "Z"]
MALFORMED_DATES = [
    None,
    "",
    "n/a",
    "2025-02-30",
    "0000-01-01",
    "2025-6-01",
    " 2025-06-01",
    "31/03/2025",
    "2025-06-01\n",
]
NOTES = [
    None,
    "",
    " ",
    "NULL",
    "007",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline\r",
    '""',
    "é😀",
    "￮",
]


class MessyTableGenerator:
    """Generate random raw table rows. Output is deterministic for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        legacy, current = self.sales(1500)
        return {
            "sales_legacy": self.with_repeats(legacy),
            "sales_current": self.with_repeats(current),
            "calls_legacy": self.with_repeats([self.leg() for _ in range(900)]),
            "calls_current": self.with_repeats([self.leg() for _ in range(900)]),
            "agent_roster_scd": [
                self.version(key) for key in self.random.sample(range(500), 90)
            ],
            "roster_changes": [
                self.change(key) for key in self.random.sample(range(500), 30)
            ],
            "agent_targets": [
                self.target(key) for key in self.random.sample(range(900), 300)
            ],
            "intake_messages": self.with_repeats([self.message(n) for n in range(600)]),
            "product_file": self.with_repeats(
                [self.product(n % 11) for n in range(15)]
            ),
            "product_map": self.with_repeats(
                [self.mapping(1 + n % 11) for n in range(18)]
            ),
            "queue_portfolio_map": [self.queue_pair() for _ in range(20)],
            "commission_tiers": [self.tier(key) for key in range(16)],
            "cancellations": self.with_repeats(
                [self.cancellation(n, self.pick(*legacy)) for n in range(900)]
            ),
        }

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, value, *alternatives):
        return (
            value
            if self.random.random() < 0.9
            else self.pick(*(alternatives or [None]))
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def agent(self):
        return self.mostly(
            self.pick(AGENTS[0], self.pick(*AGENTS), self.pick(*AGENTS)),
            *EDGE_CASE_AGENTS,
        )

    def number_text(self, number: int):
        return self.mostly(
            str(number),
            None,
            "",
            f" 0{number} ",
            f"{number}.0",
            f"-{number}",
            f"{number}\n",
            "9" * 19,
        )

    def moment(self, day: date) -> datetime:
        return datetime.combine(day, self.pick(*TIMES))

    def call(self) -> tuple[str | None, date]:
        call_number = self.random.randrange(400)
        return (
            self.mostly(f"C{call_number}", None, "C0"),
            DAYS[(call_number + self.mostly(0, 1)) % len(DAYS)],
        )

    def sales(self, count: int) -> tuple[list[dict], list[dict]]:
        legacy, current = [], []
        for _ in range(count):
            call_id, day = self.call()
            sold_at = self.moment(self.mostly(day, date(2025, 9, 2)))
            numeric_fields = {
                "css_product_id": self.random.randrange(13),
                "vendor_id": self.mostly(2, 1, 3),
                "phone1": self.pick(1, 23),
                "sold_phone_num": self.pick(3, 23),
            }
            record_id = self.random.randrange(count)
            common_fields = self.sale_details(call_id, sold_at.date())
            if self.random.random() < 0.8:
                data_dt = self.mostly(
                    f"{sold_at:%Y-%m-%d:%H:%M:%S}",
                    str(day),
                    str(sold_at),
                    *MALFORMED_DATES,
                )
                int_fields = {
                    name: self.mostly(value) for name, value in numeric_fields.items()
                }
                record_id_str = self.mostly(str(record_id), f"0{record_id}")
                legacy.append(
                    {
                        **common_fields,
                        **int_fields,
                        "sale_rec_id": record_id_str,
                        "data_dt": data_dt,
                    }
                )
            if self.random.random() < 0.9:
                data_dt = self.mostly(
                    str(sold_at),
                    str(day),
                    sold_at.isoformat(),
                    f"{day} 24:00:00",
                    *MALFORMED_DATES,
                )
                string_fields = {
                    name: self.number_text(value)
                    for name, value in numeric_fields.items()
                }
                current.append(
                    {
                        **common_fields,
                        **string_fields,
                        "sale_rec_id": record_id,
                        "data_dt": data_dt,
                    }
                )
        return legacy, current

    def sale_details(self, call_id: str | None, day: date) -> dict:
        account = self.pick(1, 12, self.random.randrange(400))
        return {
            "connect_rec_id": call_id,
            "ban": self.mostly(account, None, account + 1, account + 7),
            "sold_ban": self.mostly(account),
            "css_portfolio_id": self.pick(190, 192, 193, None),
            "wls_order_id": self.mostly(None, "", "W1", "F1"),
            "ffh_order_id": self.mostly(
                f"F{self.pick(1, self.random.randrange(60))}", None, "", "1F1"
            ),
            "agent_id": self.agent(),
            "orig_agent_id": self.agent(),
            "due_date": self.mostly(
                str(day + timedelta(days=self.random.randint(-2, 9))), *MALFORMED_DATES
            ),
            "due_date_driven_by": self.pick("CUSTOMER", "COMPANY", None),
            "file_export_dt": self.mostly(
                str(day + timedelta(days=self.pick(-1, 0, 1, 1, 2, 40))),
                *MALFORMED_DATES,
            ),
            "term_months": self.pick(None, -1, 0, 1, 6, 24, 2**31 - 1),
            "miscnum1": self.pick(None, 0.0, -0.0, 0.1 + 0.2, 1e300),
            "miscvar1": self.pick(*NOTES),
        }

    def duration(self) -> int | None:
        return self.mostly(self.random.randrange(900), None, -5, 2**31 - 1)

    def leg(self) -> dict:
        call_id, day = self.call()
        return {
            "connect_rec_id": call_id,
            "queue": self.pick(*QUEUES),
            "call_release_code": self.pick(100, 100, 104, 101, None),
            "agent_id": self.agent(),
            "call_start": self.mostly(
                self.moment(day), None, self.moment(day) - timedelta(microseconds=1)
            ),
            "caller_phone": self.mostly(
                self.pick(1, self.random.randrange(40)), None, 1000000000
            ),
            **{
                f"{phase}_seconds": self.duration()
                for phase in ("talk", "hold", "wrap")
            },
        }

    def assignment(self) -> dict:
        return {
            "agent_id": self.agent(),
            "sup_id": self.mostly(self.pick(*AGENTS), None, "X999999", "x000100"),
            "program": self.mostly("Home", "home", None),
            "location": self.mostly("North"),
        }

    def version(self, roster_key: int) -> dict:
        start_date = self.pick(*DAYS)
        end_dates = [day for day in DAYS if day >= start_date] + [date(9999, 1, 1)] * 6
        name_columns = [
            f"{role}{part}_name"
            for role in ("", "sup_", "mgr_")
            for part in ("first", "last")
        ]
        return {
            **self.assignment(),
            **{
                column: self.mostly(self.pick("Ana", "Bo ", "Çé"))
                for column in name_columns
            },
            "agent_roster_key": roster_key,
            "mgr_id": self.mostly("X000111", None, "x000111", "X000110"),
            "effective_start_date": self.mostly(start_date),
            "effective_end_date": self.mostly(self.pick(*end_dates), None, DAYS[9]),
            "lob_start_dt": self.mostly(
                start_date - timedelta(days=self.pick(-1, 0, 29, 30, 59, 60, 400))
            ),
        }

    def change(self, change_id: int) -> dict:
        return {
            **self.assignment(),
            "change_id": change_id,
            "effective_date": self.mostly(self.pick(*BOUNDARY_DATES)),
            "change_type": self.pick("hire", "move", "leave", "Leave", None),
            "recorded_at": self.moment(self.pick(*DAYS)),
        }

    def target(self, target_id: int) -> dict:
        month = self.pick(*DAYS)
        return {
            "target_id": target_id,
            "agent_id": self.agent(),
            "target_month": self.mostly(month),
            "core_target": self.mostly(self.pick(1, 2, 4), None, 0, -1, 2**31 - 1),
            "pay_plan": self.mostly(self.pick("ramp", "senior"), None, "Ramp"),
            "set_at": datetime.combine(
                month + timedelta(days=self.pick(-40, 0, 0, 70)), time(self.pick(0, 12))
            ),
        }

    def queue_pair(self) -> dict:
        return {
            "portfolio_id": self.pick(190, 192, 199, None),
            "queue": self.pick(*QUEUES),
        }

    def tier(self, tier_id: int) -> dict:
        lo_pct = self.pick(0, 50, 100, 150)
        return {
            "tier_id": tier_id,
            "pay_plan": self.mostly(self.pick("ramp", "senior")),
            "lo_pct": self.mostly(lo_pct),
            "hi_pct": self.pick(lo_pct + 50, lo_pct + 50, None),
            "rate": self.mostly(Decimal(self.pick("4.55", "11.25"))),
        }

    def product(self, product_id: int) -> dict:
        return {
            "product_id": product_id,
            "prod_lob": self.pick("WLS", "FFH", "SHS", "HLT", "ffh", None),
            "prod_name": self.mostly(PRODUCT_NAMES[product_id % len(PRODUCT_NAMES)]),
            "core_sale": self.mostly(int(product_id % 3 > 0), None, 0, 2),
            "unit_weight": self.mostly(Decimal(self.pick("0.25", "1.50"))),
            "monthly_fee": self.mostly(Decimal(self.pick("0.00", "19.99", "68.20"))),
        }

    def mapping(self, product_id: int) -> dict:
        return {
            **self.product(product_id),
            "product_id": self.number_text(product_id),
            "prod_name_fr": self.mostly(self.pick(*PRODUCT_NAMES)),
            "bundle_lob": self.mostly("FFH", "WLS", None),
        }

    def cancellation(self, cancellation_id: int, sale: dict) -> dict:
        return {
            "cancellation_id": cancellation_id,
            "recorded_at": self.moment(self.pick(*DAYS)),
            "order_id": self.mostly(
                sale["wls_order_id"] or sale["ffh_order_id"], None, "", "f1"
            ),
            "sold_ban": self.mostly(sale["sold_ban"]),
            "product_id": self.mostly(sale["css_product_id"]),
            "cancelled_on": self.mostly(
                self.pick(*DAYS) + timedelta(days=self.pick(0, 0, 30, 31))
            ),
            "reason": self.pick("PRICE", "déménagé", "", None),
        }

    def message(self, message_id: int) -> dict:
        vertical = self.pick("mobility", "home", "security", "health")
        sold_at = self.moment(self.pick(*DAYS[-16:-8]))
        payload = json.dumps(self.form(vertical, sold_at))
        edge_cases = [
            None,
            "",
            "null",
            "{}",
            f" {payload}\n",
            payload[:-1],
            f"{payload}]",
            f"[{payload}]",
            payload * 2,
        ]
        return {
            "message_id": message_id,
            "received_at": sold_at
            + timedelta(hours=self.pick(0, 0, 24), seconds=self.pick(0, 1)),
            "vertical": self.mostly(vertical, None, vertical.title()),
            "payload": self.mostly(payload, *edge_cases),
        }

    def form(self, vertical: str, sold_at: datetime) -> dict:
        def fuzz_number(value: int):
            edge_cases = [
                None,
                f" {value} ",
                float(value),
                -value,
                0,
                "two",
                True,
                [value],
            ]
            return self.mostly(self.pick(value, str(value)), *edge_cases)

        def make_line_item() -> tuple:
            return fuzz_number(self.random.randrange(1, 13)), fuzz_number(
                self.pick(1, 2, 3)
            )

        order_id = self.mostly(
            f"F{self.random.randrange(80)}", None, "", 17, 2.0, True, "true", {"no": 1}
        )
        agent_id = self.mostly(self.agent(), 101, False)
        account = fuzz_number(self.pick(1, 12))
        if vertical == "home":
            line_items = (
                dict(zip(("sku", "qty"), make_line_item(), strict=True))
                for _ in range(self.pick(1, 2, 6))
            )
            services = [self.mostly(service, None, 5) for service in line_items]
            timestamp = self.mostly(
                f"{sold_at:%d/%m/%Y %H:%M}",
                "31/02/2025 10:00",
                "1/8/2025 10:00",
                str(sold_at),
            )
            services = self.mostly(
                services, [], None, services[0], json.dumps(services)
            )
            order_header = self.mostly({"no": order_id, "rep": agent_id}, "F1")
            return {
                "order": order_header,
                "account": account,
                "when": timestamp,
                "services": services,
            }
        epoch_millis = (sold_at - datetime(1970, 1, 1)) // timedelta(
            milliseconds=1
        ) + self.pick(0, 1)
        fields, timestamp = {
            "mobility": ("order_id agent ban sold_at sku lines", str(sold_at)),
            "security": (
                "contract advisor customer signed_ms kit devices",
                fuzz_number(epoch_millis),
            ),
            "health": (
                "ref agent_id member enrolled plan seats",
                sold_at.isoformat() + self.pick(*UTC_OFFSETS),
            ),
        }[vertical]
        values = (
            order_id,
            agent_id,
            account,
            self.mostly(timestamp, None, "yesterday", 10**17, sold_at.isoformat()),
            *make_line_item(),
        )
        return dict(zip(fields.split(), values, strict=True))
