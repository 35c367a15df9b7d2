"""A small shop dataset with a high rate of edge cases.

All data, including the corrupted export lines, is synthetic and generated from a fixed seed. The
first value of each list is a hot key and gets over a third of the rows.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.shop import july, object_id

CUSTOMERS = ["guest", "", "C1 ", "c1", *(f"C{number}" for number in range(20))]
CITIES = ["São Paulo", "SP", " são luís ", "SAO LUIS", "São Paulo", "\tSP", "", " "]
CITIES += [
    "Curitiba",
    "Curitibaa",
    "Curitba",
    "Kuritba",
    "Recife",
    "Recif",
    "😀 Town",
    "Ａ Town",
]
STATES = ["KV", "ZN", "kv", ""]
ZIP_CODES = [
    "12345-678",
    "12345678",
    " 12399-000 ",
    "00007-000",
    "99999-999",
    "1234-678",
    "x",
]
METHODS = ["Wallet", "Bank Slip", "wallet", ""]
STATUSES = [
    "COMPLETED",
    "REFUNDED",
    "FAILED",
    "FAILED",
    "PENDING",
    "completed",
    " REFUNDED",
    "",
]
SKUS = ["LAMP", "lamp", "", *(f"SKU-{number}" for number in range(6))]
NAMES = ["Desk Lamp", 'Ruler 12"', "A\\B", "Mug ☕\n小型", "desk lamp"]
PRICES = [Decimal(text) for text in ("29.90", "0.01", "0", "-85.50", "150", "99999.99")]
QUANTITIES = [1, 2, 3, 0, -2, 500]
DISCOUNTS = [Decimal(text) for text in ("0.05", "0", "0.3333", "1", "-0.1")]
AGES = [30, 0, 19, 20, -3, 130]
MALFORMED_REPLACEMENTS = [
    ('"quantity": ', '"quantity": 2.5, "was": '),
    ('"unit_price": ', '"unit_price": "49,90", "was": '),
    ('"discount_applied": ', '"discount_applied": "5%", "was": '),
    ('"age": ', '"age": 3000000000, "was": '),
    ('"is_premium": ', '"is_premium": "maybe", "was": '),
    ('"$date": ', '"$date": "2026-02-30T10:00:00Z", "was": '),
    ('"cart": ', '"cart": {"sku": "LAMP"}, "was": '),
]


class EdgeCaseGenerator(Random):
    """Random row generator for the shop tables."""

    def pick(self, values: list, nulls: float = 0.08):
        return self.maybe(
            values[0] if self.random() < 0.35 else self.choice(values), nulls
        )

    def maybe(self, value, nulls: float = 0.04):
        return None if self.random() < nulls else value

    def transaction(self, cardinality: int) -> str | None:
        return self.pick([f"T{number}" for number in range(cardinality)], nulls=0.02)

    def order(self, number: int) -> dict:
        """Generate a typed order document."""
        day = datetime(2026, 7, 28) + timedelta(days=self.choice([0, 0, 1, 6, -45]))
        timestamp = day + timedelta(
            minutes=15 * self.randrange(12), milliseconds=self.choice([0, 250])
        )
        profile = {"age": self.pick(AGES), "is_premium": self.pick([False, True])}
        address = {
            "city": self.pick(CITIES),
            "state": self.pick(STATES),
            "zip_code": self.pick(ZIP_CODES),
        }
        customer = {
            "customer_id": self.pick(CUSTOMERS),
            "profile": self.maybe(profile),
            "shipping_address": self.maybe(address),
        }
        return {
            "_id": object_id(number << 80),
            "transaction_id": self.transaction(150),
            "processed_at": self.maybe(timestamp),
            "customer": self.maybe(customer),
            "cart": self.maybe([self.cart_line() for _ in range(self.randrange(4))]),
            "payment": self.maybe(
                {"method": self.pick(METHODS), "status": self.pick(STATUSES)}
            ),
        }

    def cart_line(self) -> dict | None:
        line = {"sku": self.pick(SKUS), "product_name": self.pick(NAMES)}
        return self.maybe(line | {"financials": self.maybe(self.financials())})

    def financials(self) -> dict:
        return {
            "unit_price": self.pick(PRICES),
            "quantity": self.pick(QUANTITIES),
            "discount_applied": self.pick(DISCOUNTS),
        }

    def text_of(self, order: dict) -> str:
        """Serialize the order using one of the JSON formats that source systems produce."""
        timestamp = order["processed_at"]
        extended_fields = {
            "_id": self.pick([{"$oid": order["_id"]}, order["_id"]], nulls=0),
            "processed_at": timestamp
            and {"$date": timestamp.isoformat() + self.choice(["Z", "-03:00"])},
            "notes": self.maybe([{"tags": [1, "two", None]}, []], nulls=0.9),
        }
        return json.dumps(
            self.respell(order | extended_fields), ensure_ascii=self.random() < 0.5
        )

    def respell(self, value):
        if isinstance(value, dict):
            keys = [
                key for key in value if value[key] is not None or self.random() < 0.5
            ]
            return {
                key: self.respell(value[key]) for key in self.sample(keys, len(keys))
            }
        if isinstance(value, list):
            return [self.respell(element) for element in value]
        if isinstance(value, (int, Decimal)) and self.random() < 0.2:
            return str(value).lower()
        return float(value) if isinstance(value, Decimal) else value

    def export_line(self) -> str:
        text = self.text_of(self.order(self.pick(list(range(100, 300)), nulls=0)))
        invalid_lines = [
            "",
            "[]",
            "null",
            "no JSON",
            text[:-1],
            text + "x",
            text + text,
            f"[{text}]",
        ]
        invalid_lines += [
            text.replace('"_id": ', '"_id": 7, "was": '),
            text.replace('"_id"', '"id"'),
        ]
        variants = [
            text,
            text.replace(*self.choice(MALFORMED_REPLACEMENTS)),
            self.choice(invalid_lines),
        ]
        return self.choices(variants, weights=[7, 1, 2])[0]

    def staged_order(self) -> list[dict]:
        """Generate one order's staged lines. 2025-09-07 00:30 is in the test time zone's DST gap."""
        day_offset = self.pick(list(range(0, 110)) + list(range(-20, 0)), nulls=0)
        order = {
            "transaction_id": self.transaction(400),
            "processed_at": self.maybe(
                datetime(2025, 9, 7, 0, 30) + timedelta(day_offset)
            ),
            "customer_id": self.pick(CUSTOMERS),
            "customer_age": self.pick(AGES),
            "is_premium": self.pick([False, True]),
            "shipping_city": self.pick(CITIES),
            "shipping_state": self.pick(STATES),
            "payment_method": self.pick(METHODS),
            "payment_status": self.pick(STATUSES),
        }
        lines = [
            {
                "order_item_id": self.transaction(2000),
                "sku": self.pick(SKUS),
                "product_name": self.pick(NAMES),
                **order,
                **self.financials(),
            }
            for _ in range(self.randint(1, 4))
        ]
        return lines + lines[: self.random() < 0.1]


def edge_case_tables() -> dict[str, list]:
    """Return the generated rows, keyed by table name."""
    generator = EdgeCaseGenerator(7)
    stored_orders = [generator.order(number) for number in range(200)]
    load_dates = [datetime(2026, 6, day) for day in (1, 14, 20, 21)]
    return {
        "order_documents": [
            generator.order(number) for number in range(120, 420) if number % 4
        ],
        "bronze_orders": [
            (o["_id"], generator.text_of(o), generator.choice(load_dates))
            for o in stored_orders
        ],
        "order_exports": [
            (number, july(generator.randint(2, 5)), generator.export_line())
            for number in range(0, 1200, 3)
        ],
        "staged_items": [line for _ in range(500) for line in generator.staged_order()],
        "product_catalog": [
            (sku, generator.pick(NAMES), generator.pick(PRICES))
            for sku in [*SKUS[:6], "NEVER SOLD"]
        ],
        "city_aliases": [
            ("SP", "São Paulo"),
            ("SP", "São Paulo"),
            (" sp", "Santos"),
            ("são luís", "São Luís"),
            ("CURITIBA", "Curitiba"),
            ("RECIFE", None),
            (None, "Recife"),
            ("", "Nowhere"),
        ],
        "postal_ranges": [
            (12000, 12999, "Wide", "KV"),
            (12340, 12349, "Narrow", "ZN"),
            (12340, 12349, "Narrow", None),
            (12340, 12349, None, "KV"),
            (-5, 10, "Low", None),
            (99999, 50000, "Reversed", "KV"),
        ],
        "orders": [
            (key, generator.maybe(key % 5), generator.maybe(july(1)))
            for key in range(30)
        ],
        "lineitem": [
            (
                generator.randrange(5, 40),
                *(generator.pick([1, 2, 3, 9], nulls=0.2) for _ in range(4)),
            )
            for _ in range(200)
        ],
        "part": [(1, "bolt", 1.5), (2, None, None), (3, "nut", 0.25)],
    }
