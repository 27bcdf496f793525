"""A small synthetic catalogue covering the edge cases the schemas allow.

Columns have low cardinality, so ties, duplicates and reverts to earlier states are common. One hot
product accounts for a third of every table, timestamps fall on the jobs' cutoffs, and some messages
are intentionally malformed.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support.rows import (
    commit,
    make_correction,
    make_message,
    product,
    record,
    rule,
)

HOT_PRODUCT = 7
PRODUCT_IDS = [-4, 0, 2**62, *range(10, 40)]
COLUMN_VALUES = {
    "product_name": [
        "Sữa tắm",
        "SỮA TẮM",
        "Mint soap",
        " mint SOAP ",
        "a||b",
        "",
        "50% 'off' 🎁",
        "Ａ wide",
    ],
    "product_description": [
        "",
        "Line\nbreak\tand \\ backslash",
        'Say "soap"',
        "long " * 3000,
    ],
    "category": ["Body Care", "body care", " Body Care\t", "Đồ uống", "Kitchen"],
    "brand": [None, "", "Velquon", "VELQUON", "No Brand", "Élqo", "élqo"],
    "product_rating": [None, 1.0, 4.0, 4.3, 5.5],
    "product_image": [None, "", "stock.jpg", "stock.jpg", "stock.jpg"],
    "shop_link": [None, "https://market.example/1"],
    "revenue": ["0", "-1200", "0.5", "100", "100", "99999999999.99"],
    "sale_month": [
        "2024-12",
        "2025-01",
        "2025-02",
        "2025-04",
        "2025-05",
        "2025-13",
        "03/2025",
        "",
        "2025-05\n",
    ],
    "price": ["0", "-1", "7", "10", "10", "12.99", "13", "250000"],
    "quantity": [0, 0, -1, 3, 40],
}
DEAL_NAMES = [
    "Velquon",
    "velquon",
    "Cheap",
    "50% = 'half'",
    "007",
    "Đồ/uống ",
    "",
    "unknown",
    "Retired",
    "🎁",
    "Ａ",
]
BASE_TIMESTAMPS = [
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 15),
    datetime(2025, 4, 1),
    datetime(2025, 4, 14),
    datetime(2025, 4, 15),
    datetime(2025, 5, 1),
    datetime(2025, 5, 4),
    datetime(2025, 5, 15),
    datetime(2025, 6, 1),
    datetime(2025, 6, 6, 12),
]
OFFSET_SECONDS = [0, 0, 0, -1, 1, 60, 61, 300, 600, 1200, 1801]
DELAYS_MS = [0, 1, 250, 250, -2000, 300_000, 300_001, 86_400_000, 86_400_001]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{",
    "42",
    "[]",
    '{"op":"x"}',
    '{"after":{}}',
    '{"op":"d","before":{"product_base_id":"a"}}',
]

RULES = [
    rule("Velquon", 1, "brand", "CONTAINS", "velq"),
    rule("Velquon", 2, "price", "GREATER_THAN", "7", "OR"),
    rule("Velquon", 10, " category ", "in ", "Body Care , Kitchen", None),
    rule("velquon", 1, "brand", "EQUALS", "ÉLQO", " or"),
    rule("velquon", 2, "product_rating", "BETWEEN", "4.3,5"),
    rule("Cheap", 1, "price", "LESS_THAN", "1.3e1"),
    rule("Cheap", 2, "price", "LIKE", "%"),
    rule("50% = 'half'", 1, "product_name", "CONTAINS", "% 'OFF"),
    rule("007", 1, "product_base_id", "IN", "7, 0,-4"),
    rule("007", 2, "product_base_id", "IN", "7, 0,-4"),
    rule("Đồ/uống ", 1, "category", "STARTS_WITH", "đồ"),
    rule("", 1, "brand", "EQUALS", ""),
    rule("unknown", 1, "quantity", "EQUALS", "3"),
    rule("Bath", 1, "product_name", "CONTAINS", "sữa"),
    rule("Bath", 2, None, "EQUALS", "x"),
    rule("Soap", 1, "product_name", "ENDS_WITH", "soap"),
    rule("Faulty", 1, "colour", "EQUALS", "red", "OR"),
    rule("Faulty", 2, "sale_month", "EQUALS", "2025-05"),
    rule("Draft", 1, "brand", "MATCHES", ".*"),
    rule("Blank", 1, None, None, None),
]
NEXT_RULES = [
    *(
        row
        for row in RULES
        if row["deal_name"] not in ("Cheap", "unknown", "007", "Soap")
    ),
    rule("Cheap", 1, "price", "LESS_THAN", "10"),
    rule("007", 5, "product_base_id", "in", "7, 0,-4"),
    rule("Soap", 1, "product_name", "ENDS_WITH", None),
    rule("Dear", 1, "price", "BETWEEN", "13, 250000"),
]


def generate_edge_case_catalogue(seed=1):
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    versions = _generate_versions(rng, 420)
    changes = [
        row
        | {
            "operation_type": rng.choice("uuuuucrdUx"),
            "change_timestamp": _add_random_delay(rng, row["updated_at"]),
        }
        for row in rng.choices(versions, k=400)
    ]
    staged = [
        row
        | {
            "deal_name": _random_deal(rng, row),
            "load_date": _random_timestamp(rng),
            "record_source": source,
        }
        for source in ("initial_load", "cdc_kafka", "cdc_kafka")
        for row in rng.choices(versions, k=170)
    ]
    commits = [
        commit(group, partition, offset, BASE_TIMESTAMPS[timestamp_index])
        for group, partition, offset, timestamp_index in [
            ("vault_loader", 0, 900, 0),
            ("vault_loader", 0, 150, 1),
            ("vault_loader", 0, 120, 1),
            ("vault_loader", 1, 10**12, 1),
            ("audit", 1, 1, 0),
            ("idle", 9, 5, 0),
        ]
    ]
    messages = _generate_messages(rng, changes)
    return {
        "products": _with_duplicates(rng, versions),
        "product_changes_log": _with_duplicates(rng, changes),
        "stg_products": _with_duplicates(rng, staged),
        "deal_rules": RULES,
        "deal_rules_next": NEXT_RULES,
        "cdc_messages": _with_duplicates(rng, messages),
        "cdc_corrections": _with_duplicates(
            rng, _generate_corrections(rng, messages, changes)
        ),
        "consumer_offsets": commits * 2,
    }


def _generate_versions(rng, count):
    """Generate product versions, each changing up to two columns of the product's previous version."""
    latest, versions = {}, []
    for _ in range(count):
        product_id = HOT_PRODUCT if rng.random() < 1 / 3 else rng.choice(PRODUCT_IDS)
        changed_columns = (
            rng.sample(list(COLUMN_VALUES), rng.randrange(3))
            if product_id in latest
            else COLUMN_VALUES
        )
        latest[product_id] = latest.get(product_id, {}) | {
            name: rng.choice(COLUMN_VALUES[name]) for name in changed_columns
        }
        shop = f"Shop {product_id % 11}" if product_id % 11 else ""
        row = product(
            product_id,
            **latest[product_id],
            shop_name=shop,
            updated_at=_random_timestamp(rng),
        )
        image_override = (
            {"product_image": f"{product_id + rng.randrange(2)}.jpg"}
            if rng.random() < 0.1
            else {}
        )
        versions.append(row | image_override)
    return versions


def _generate_messages(rng, changes):
    messages = []
    for offset, row in enumerate(rng.choices(changes, k=450), start=3):
        op, after = row["operation_type"], record(row)
        corrupt_field = rng.choice([*after, "currency"])
        after |= (
            {corrupt_field: rng.choice([None, "n/a", True, [1]])}
            if rng.random() < 0.15
            else {}
        )
        after |= {"price": float(row["price"])} if rng.random() < 0.5 else {}
        after |= {
            name: rng.choice(["A", "A", "A", 7, None])
            for name in ("badge", "Badge")
            if rng.random() < 0.7
        }
        before = rng.choice([None, record(rng.choice(changes)), after, {}])
        payloads = [
            (
                {"op": op, "before": after}
                if op == "d"
                else {"op": op, "before": before, "after": after}
            ),
            after | {"operation_type": op},
            {"after": after},
        ]
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.08
            else json.dumps(rng.choices(payloads, [6, 3, 1])[0])
        )
        arrival = row["change_timestamp"] + timedelta(
            milliseconds=rng.choice(DELAYS_MS)
        )
        key = None if rng.random() < 0.1 else str(row["product_base_id"])
        messages.append(
            make_message(offset * 3, payload, arrival, rng.randrange(3), key)
        )
    return messages


def _generate_corrections(rng, messages, changes):
    target_messages = rng.sample(messages, 120) + [make_message(1, None)]
    payloads = [
        *MALFORMED_PAYLOADS * 9,
        *changes,
        *(product(price=price) for price in [1, 2, 3] * 30),
    ]
    return [
        make_correction(
            correction_id,
            msg["msg_offset"],
            rng.choice(payloads),
            _random_timestamp(rng),
            msg["partition_id"],
        )
        for correction_id, msg in enumerate(rng.choices(target_messages, k=250))
    ]


def _random_deal(rng, row):
    return DEAL_NAMES[
        (row["product_base_id"] + rng.choice([0, 0, 0, row["product_base_id"] % 3]))
        % len(DEAL_NAMES)
    ]


def _random_timestamp(rng):
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _add_random_delay(rng, timestamp):
    return timestamp + timedelta(seconds=rng.choice([0, 0, 60, 61]))


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows
