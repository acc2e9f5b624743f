"""Row-by-row reference implementations for verifying the Spark jobs that cannot be expressed in SQL."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sized
from datetime import date, datetime, timedelta
from typing import Any

from tests.support import Record

OPEN_END = datetime(2099, 1, 1, 12)


def version_key(customer_id: int | None, timestamp: datetime | None) -> str | None:
    if customer_id is None or timestamp is None:
        return None
    fraction = f".{timestamp.microsecond:06d}".rstrip("0").rstrip(".")
    return hashlib.md5(
        f"{customer_id}{timestamp:%Y-%m-%d %H:%M:%S}{fraction}".encode()
    ).hexdigest()


def group_by(rows: Iterable[Record], column: str) -> defaultdict[Any, list[Record]]:
    """Group rows by a column, skipping rows where it is null."""
    groups = defaultdict(list)
    for row in rows:
        if row[column] is not None:
            groups[row[column]].append(row)
    return groups


def get_max_row(rows: Iterable[Record], *order_by: str) -> Record:
    """Return the maximum row by `order_by`, breaking ties on all columns in order. Nulls sort lowest."""
    return max(
        rows,
        key=lambda row: [
            (row[name] is not None, row[name]) for name in (*order_by, *row)
        ],
    )


def day(timestamp: datetime | None) -> date | None:
    return timestamp and timestamp.date()


def get_latest_customer_states(customers: list[Record]) -> dict[int, str | None]:
    by_id = group_by(customers, "id")
    return {
        key: get_max_row(rows, "datetime_updated", "state_id")["state_id"]
        for key, rows in by_id.items()
    }


def get_latest_orders(orders: list[Record]) -> list[Record]:
    return [
        get_max_row(rows, "run_id") for rows in group_by(orders, "order_id").values()
    ]


def merge(dimension: list[Record], customers: list[Record]) -> list[Record] | None:
    """Merge one run's customers into the SCD2 dimension. Return None if multiple changes match one target row."""
    current_by_id = group_by((row for row in dimension if row["is_current"]), "id")
    changes = []
    for customer in customers:
        ts = customer["datetime_updated"]
        superseded = [
            row
            for row in current_by_id[customer["id"]]
            if ts and (row["datetime_updated"] or ts) < ts
        ]
        insert_values = {
            "customer_sur_id": version_key(customer["id"], ts),
            "valid_from": ts,
            "valid_to": OPEN_END,
        }
        expire_values = {
            "valid_to": ts,
            "datetime_updated": ts,
            "run_id": customer["run_id"],
        }
        changes += [customer | insert_values | {"is_current": True}] * max(
            len(superseded), 1
        )
        changes += [row | expire_values | {"is_current": False} for row in superseded]
    changes_by_key = group_by(changes, "customer_sur_id")
    target_by_key = group_by(dimension, "customer_sur_id")
    if any(
        len(rows) > 1 and key in target_by_key for key, rows in changes_by_key.items()
    ):
        return None
    updated_target = [
        changes_by_key.get(row["customer_sur_id"], [row])[0] for row in dimension
    ]
    return updated_target + [
        row for row in changes if row["customer_sur_id"] not in target_by_key
    ]


def merge_forward(dimension: list[Record], customers: list[Record]) -> list[Record]:
    """Merge one run's customers in timestamp order, applying only updates newer than the customer's stored versions."""
    histories = group_by(map(dict, dimension), "id")
    for key, updates in group_by(customers, "id").items():
        for ts, candidates in sorted(group_by(updates, "datetime_updated").items()):
            if all(
                stored_ts < ts
                for stored_ts in group_by(histories[key], "datetime_updated")
            ):
                customer = get_max_row(candidates)
                for row in histories[key]:
                    if row["is_current"]:
                        row.update(
                            is_current=False,
                            valid_to=ts,
                            datetime_updated=ts,
                            run_id=customer["run_id"],
                        )
                insert_values = {
                    "customer_sur_id": version_key(key, ts),
                    "valid_from": ts,
                    "valid_to": OPEN_END,
                }
                histories[key].append(customer | insert_values | {"is_current": True})
    return [row for rows in histories.values() for row in rows]


class ReferenceJob:
    """Reference implementation of the main job that processes runs sequentially."""

    def __init__(
        self,
        dimension: list[Record],
        customers: list[Record],
        orders: list[Record],
        merge: Callable = merge,
        rolls_back: bool = False,
    ):
        self.dimension = dimension
        self.mart = []
        self.log = []
        self.results = []
        self._merge = merge
        customers_by_run = group_by(customers, "run_id")
        orders_by_run = group_by(orders, "run_id")
        for run_id in sorted({*customers_by_run, *orders_by_run}):
            previous_dimension = self.dimension
            outcome = self._run(run_id, customers_by_run[run_id], orders_by_run[run_id])
            if rolls_back and outcome != "published":
                self.dimension = previous_dimension
            row_counts = {
                "customer_rows": len(customers_by_run[run_id]),
                "order_rows": len(orders_by_run[run_id]),
            }
            self.log.append(
                {
                    "run_id": run_id,
                    "outcome": outcome,
                    **row_counts,
                    "dim_rows": len(self.dimension),
                }
            )

    def _run(self, run_id: str, customers: list[Record], orders: list[Record]) -> str:
        def record_check(suite: str, rows: Sized, unexpected_count: int) -> bool:
            counts = {"element_count": len(rows), "unexpected_count": unexpected_count}
            self.results.append(
                {
                    "run_id": run_id,
                    "suite": suite,
                    **counts,
                    "success": not unexpected_count,
                }
            )
            return not unexpected_count

        customers_valid = record_check(
            "customer", customers, sum(row["id"] is None for row in customers)
        )
        if (
            not record_check("orders", orders, _count_duplicate_orders(orders))
            or not customers_valid
        ):
            return "orders" if customers_valid else "customer"
        merged = self._merge(self.dimension, customers)
        if merged is None:
            return "merge"
        self.dimension = merged
        current_rows = [row for row in merged if row["is_current"]]
        by_id = group_by(current_rows, "id")
        by_surrogate_key = group_by(current_rows, "customer_sur_id")
        facts = [
            order | {"key": version.get("customer_sur_id")}
            for order in orders
            for version in by_id.get(order["customer_id"], [{}])
        ]
        record_check("dim_customer", merged, sum(row["id"] is None for row in merged))
        if not record_check("fct_orders", facts, _count_duplicate_orders(facts)):
            return "fct_orders"
        order_counts = Counter(
            (day(fact["delivered_on"]), version.get("state_id"))
            for fact in facts
            for version in by_surrogate_key.get(fact["key"], [{}])
        )
        if not record_check(
            "sales_mart", order_counts, sum(state is None for _, state in order_counts)
        ):
            return "sales_mart"
        self.mart += [
            {
                "run_id": run_id,
                "deliver_date": delivery_date,
                "state_id": state,
                "num_orders": count,
            }
            for (delivery_date, state), count in order_counts.items()
        ]
        return "published"


def _count_duplicate_orders(rows: list[Record]) -> int:
    return sum(
        len(group) for group in group_by(rows, "order_id").values() if len(group) > 1
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    """Map each node to its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def parse_json_object(payload: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def aggregate_message_windows(messages: list[Record]) -> list[Record]:
    """Compute message quality metrics over 24-hour sliding windows that start at multiples of six hours."""
    windows = defaultdict(list)
    for message in messages:
        received_at = message["received_at"]
        last_start = received_at.replace(
            hour=received_at.hour // 6 * 6, minute=0, second=0, microsecond=0
        )
        for hours in (0, 6, 12, 18):
            windows[last_start - timedelta(hours=hours)].append(
                parse_json_object(message["payload"])
            )
    metrics = []
    for start, payloads in windows.items():
        malformed = payloads.count(None)
        missing = sum(
            payload is not None and not isinstance(payload.get("order_id"), str)
            for payload in payloads
        )
        counts = {
            "message_count": len(payloads),
            "malformed_count": malformed,
            "missing_id_count": missing,
        }
        metrics.append(
            {"window_start": start, **counts, "success": malformed + missing == 0}
        )
    return metrics


def parse_order_message(payload: str | None) -> Record:
    """Parse a message into a status and the six order columns."""
    parsers = {
        "order_id": _parse_text,
        "customer_id": _parse_integer,
        "item_id": _parse_text,
        "item_name": _parse_text,
    }
    parsers |= {
        "delivered_on": _parse_timestamp,
        "datetime_order_placed": _parse_timestamp,
    }
    fields = parse_json_object(payload)
    if fields is None:
        return {"status": "malformed", **dict.fromkeys(parsers)}
    try:
        values = {
            name: None if fields.get(name) is None else parse(fields[name])
            for name, parse in parsers.items()
        }
    except ValueError:
        return {"status": "bad_type", **dict.fromkeys(parsers)}
    return {"status": "ok", **values}


def _parse_text(value: Any) -> str:
    if not isinstance(value, str):
        raise ValueError(value)
    return value


def _parse_integer(value: Any) -> int:
    if type(value) is not int or not -(2**63) <= value < 2**63:
        raise ValueError(value)
    return value


def _parse_timestamp(value: Any) -> datetime:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", _parse_text(value), re.ASCII
    ):
        raise ValueError(value)
    return datetime.strptime(
        value, "%Y-%m-%d %H:%M:%S.%f" if "." in value else "%Y-%m-%d %H:%M:%S"
    )
