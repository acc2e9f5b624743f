"""Generate small input tables covering edge cases and data quality issues. All names and corrupted text are synthetic.

Values are drawn from small pools, so ties, duplicates and boundary values are common. One hot key holds a third of the rows.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random
from typing import Any

from tests.brute_force import OPEN_END, version_key
from tests.support import Record, at

_WEEKLY_RUN_START_TIMES = [
    at("2024-02-12 02:08") + timedelta(weeks=weeks) for weeks in range(7)
]
_RUN_START_TIMES = [
    at("2023-09-25 02:00"),
    at("2024-01-01 00:00"),
    *_WEEKLY_RUN_START_TIMES,
]
_RUN_IDS = [f"{start:%Y-%m-%d-%H-%M}" for start in _RUN_START_TIMES]
_FEED_RUN_IDS = [*_RUN_IDS[3:8], "2024-03-13-14-20"]

_IDS = [*range(-1, 40), 5_000_000_001, 2**63 - 1]
_NAMES = [
    "Ann",
    "ann",
    " Ann ",
    "Bo",
    "",
    " ",
    "Bo\u00a0",
    "Zoë",
    "Zoe\u0308",
    "ΟΔΟΣ",
    "οδος",
    "🎁",
    *"CDEFGHIJ",
]
_STATES = ["AA", "BB", "CC", "aa", " BB", "", "ZZ"]
_ITEMS = [
    "oak lamp",
    "Oak Lamp",
    " oak lamp ",
    "café rug",
    "cafe\u0301 rug",
    "",
    "  ",
    "🎁",
    "ｚ",
    "tin lamp",
    "tin rug",
]

# DST edge cases: in New York, 2024-03-10 02:30 does not exist and 2023-11-05 01:30 occurs twice.
_BASE_TIMESTAMPS = [
    *_RUN_START_TIMES,
    *map(at, ["2023-10-01 00:00", "2023-11-05 01:30", "2024-03-10 02:30"]),
    *map(at, ["2024-02-01 06:30:00.25", "2024-03-18 00:00"]),
    *map(
        at,
        [
            "1969-12-31 23:45",
            "2022-05-01 12:00:00.000001",
            "2024-02-29 23:59:59.999999",
            "2042-02-12 00:00",
        ],
    ),
]
_TIME_OFFSETS = [
    *[timedelta(0)] * 4,
    *(
        timedelta(hours=hours, microseconds=micros)
        for hours in (0, 0.5, 1, 24, -72)
        for micros in (-1, 0, 1)
    ),
]

# Synthetic, intentionally malformed payloads.
_MALFORMED_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        "12",
        '"text"',
        "{",
        '{"order_id": "a"',
        '{"order_id": "a",}',
    ],
    *["{} {}", "{},{}"],
    *[
        "{'order_id': 'a'}",
        '{order_id: "a"}',
        '{"n": NaN}',
        '{"n": 01}',
        '{"order_id": "a"} x',
        '{"order_id": "a\tb"}',
    ],
    *[
        '{"order_id": "\\q"}',
        "{}]}",
        '{},{"end":""}]}',
        '{}],"sealed":[{}',
        '{"a": [1, }',
        "\ufeff{}",
        '{"a": tru}',
    ],
]
_JSON_FIELD_VALUES = [
    *[
        None,
        True,
        7,
        -0.0,
        7.0,
        1e3,
        2**63 - 1,
        2**63,
        -(2**63),
        [],
        ["a"],
        {"order_id": "inner"},
    ],
    *["", "7", "s", "true"],
    *[
        'café "x" \\ \n🎁',
        "2024-03-10 02:30:00",
        "2024-02-30 00:00:00",
        "2024-02-29 23:59:59.999999",
        "2024-01-01",
    ],
    *[
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:00.",
        "2024-01-01 00:00:00.1234567",
        "2024-01-01T00:00:00",
    ],
    *[
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ],
]


class _RandomDataGenerator(Random):
    def pick(self, values: list, null_rate: float = 0.08) -> Any:
        return None if self.random() < null_rate else self.choice(values)

    def skewed(self, values: list, null_rate: float = 0.08) -> Any:
        return values[0] if self.random() < 1 / 3 else self.pick(values, null_rate)

    def time(self, null_rate: float = 0.08) -> datetime | None:
        timestamp = self.pick(_BASE_TIMESTAMPS, null_rate)
        return timestamp and timestamp + self.choice(_TIME_OFFSETS)

    def with_repeats(self, rows: list[Record]) -> list[Record]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 8)
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def generate_messy_tables(seed: int) -> dict[str, list[Record]]:
    rng = _RandomDataGenerator(seed)
    dim_rows = rng.with_repeats([_version(rng) for _ in range(110)])
    surrogate_keys = [version["customer_sur_id"] for version in dim_rows]
    for version in rng.sample(dim_rows, 6):
        version["customer_sur_id"] = rng.choice(surrogate_keys)
    replayed_updates = [
        _generate_customer(rng)
        | {"id": version["id"], "datetime_updated": version["valid_from"]}
        for version in rng.sample(dim_rows, 25)
    ]
    orders = rng.with_repeats([_generate_order(rng) for _ in range(500)])
    fact_rows = [
        order
        | {
            "customer_sur_id": rng.skewed(["dangling", *surrogate_keys]),
            "etl_inserted": rng.skewed(_RUN_START_TIMES[::-1], 0),
        }
        for order in rng.sample(orders, 60)
        + [
            _generate_order(rng) | {"run_id": rng.choice(_RUN_IDS[:4])}
            for _ in range(150)
        ]
    ]
    return {
        "customer_feed": rng.with_repeats(
            [_generate_customer(rng) for _ in range(170)] + replayed_updates
        ),
        "order_feed": orders,
        "order_messages": [
            {"message_id": message_id, "received_at": rng.time(0), "payload": payload}
            for message_id, payload in enumerate(
                [
                    *_MALFORMED_PAYLOADS,
                    " {}\n",
                    *(_generate_payload(rng) for _ in range(300)),
                ]
            )
        ],
        "stored_dim_customer": dim_rows,
        "stored_fct_orders": rng.with_repeats(fact_rows),
        "etl_runs": [
            {"run_id": run_id, "started_at": start, "is_pending": i >= 2 and i != 5}
            for i, (run_id, start) in enumerate(zip(_RUN_IDS, _RUN_START_TIMES))
        ],
        "quality_rules": _build_quality_rules(),
        "state_codes": [
            {"state_id": code, "state_name": code, "region_name": region}
            for code, region in [
                ("AA", "North"),
                ("BB", "North"),
                ("CC", "South"),
                ("DD", "West"),
            ]
        ],
        **_generate_tpch_tables(rng),
        "erasure_requests": [
            {
                "request_id": request_id,
                "customer_id": rng.skewed([*_IDS, 77], 0.2),
                "requested_at": rng.time(0),
            }
            for request_id in range(15)
        ],
    }


def _generate_customer(rng: _RandomDataGenerator) -> Record:
    return {
        "id": rng.skewed(_IDS),
        "first_name": rng.skewed(_NAMES),
        "last_name": rng.skewed(_NAMES),
        "state_id": rng.skewed(_STATES),
        "datetime_created": rng.time(),
        "datetime_updated": rng.time(),
        "run_id": rng.choice(_FEED_RUN_IDS),
    }


def _version(rng: _RandomDataGenerator) -> Record:
    row = _generate_customer(rng) | {
        "id": rng.skewed(_IDS[:30], 0),
        "run_id": rng.choice(_RUN_IDS),
    }
    is_current = rng.random() < 0.5
    valid_from = row["datetime_updated"]
    valid_to = (
        OPEN_END
        if is_current
        else rng.choice([valid_from or OPEN_END, rng.time(0), rng.time(0)])
    )
    return row | {
        "customer_sur_id": rng.pick([version_key(row["id"], valid_from)]),
        "datetime_updated": rng.pick([valid_from if is_current else valid_to]),
        "is_current": is_current,
        "valid_from": valid_from,
        "valid_to": valid_to,
    }


def _generate_order(rng: _RandomDataGenerator) -> Record:
    placed_at = rng.time()
    valid_delivery_time = placed_at and placed_at + timedelta(
        seconds=rng.choice([0, 0.5, 3599.9, 3600, rng.uniform(0, 4e5)])
    )
    return {
        "order_id": rng.skewed(["0", "", " ", "A", "a", *map(str, range(1, 200))]),
        "customer_id": rng.skewed([*_IDS, 404, 405]),
        "item_id": rng.skewed([f"item-{i}" for i in range(30)]),
        "item_name": rng.pick(_ITEMS),
        "delivered_on": rng.pick(
            [valid_delivery_time, valid_delivery_time, rng.time()], 0.25
        ),
        "datetime_order_placed": placed_at,
        "run_id": rng.choice([*_FEED_RUN_IDS[1:], _RUN_IDS[8]]),
    }


def _generate_payload(rng: _RandomDataGenerator) -> str:
    fields = {
        name: str(value) if isinstance(value, datetime) else value
        for name, value in _generate_order(rng).items()
        if rng.random() < 0.9
    }
    fields[rng.choice([*fields, "Order_ID", "", "a.b", "end", "né"])] = rng.choice(
        _JSON_FIELD_VALUES
    )
    return json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _build_quality_rules() -> list[Record]:
    columns_by_suite = {
        "customer_feed": ["id", "datetime_updated", "run_id", "ID", "order_id"],
        "order_feed": ["order_id", "order_id", "item_name"],
        "stored_dim_customer": ["id", "is_current", "run_id"],
        "stored_fct_orders": ["customer_sur_id"],
        "sales_mart": ["state_id"],
    }
    rule_kinds = ("not_null", "unique", "x")
    checks = [
        (suite, kind, column)
        for suite in columns_by_suite
        for column in columns_by_suite[suite]
        for kind in rule_kinds
    ]
    checks += [
        ("order_feed", "not_null", "run_id"),
        ("customer_feed", "not_null", "state_id"),
    ]
    return [
        {
            "rule_id": rule_id,
            "suite": suite,
            "rule_kind": kind,
            "checked_column": column,
        }
        for rule_id, (suite, kind, column) in enumerate(checks, start=-1)
    ]


def _generate_tpch_tables(rng: _RandomDataGenerator) -> dict[str, list[Record]]:
    return {
        "nation": [{"n_nationkey": key, "n_name": f"Nation {key}"} for key in range(4)],
        "customer": [
            {"c_custkey": key, "c_name": "Ann", "c_nationkey": rng.pick([*range(5)])}
            for key in range(20)
        ],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": rng.skewed([*range(23)]),
                "o_orderdate": rng.time(),
            }
            for key in range(80)
        ],
        "lineitem": [
            {"l_orderkey": rng.skewed([*range(90)], 0), "l_shipdate": rng.time()}
            for _ in range(200)
        ],
    }
