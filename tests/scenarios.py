"""Hand-written extracts and stored dimension versions for specific load scenarios."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Any

from stratamart.schemas import CUSTOMER_FEED, ORDER_FEED
from tests.brute_force import OPEN_END, version_key
from tests.support import Record, at

_DELIVERED_AT = at("2024-02-01 23:30")


def customer(
    run_id: str,
    customer_id: int | None,
    day_offset: int | None,
    state_id: str | None = "AA",
) -> Record:
    updated_at = day_offset and at("2024-01-01") + timedelta(days=day_offset)
    values = {
        "id": customer_id,
        "state_id": state_id,
        "datetime_updated": updated_at,
        "run_id": run_id,
    }
    return dict.fromkeys(CUSTOMER_FEED.names) | values


def order(
    run_id: str,
    order_id: str | None,
    customer_id: int,
    delivered_on: datetime | None = _DELIVERED_AT,
) -> Record:
    values = {
        "order_id": order_id,
        "customer_id": customer_id,
        "delivered_on": delivered_on,
        "run_id": run_id,
    }
    return dict.fromkeys(ORDER_FEED.names) | values


def stored(customer_id: int | None, day_offset: int | None, **overrides: Any) -> Record:
    row = customer("r00", customer_id, day_offset)
    scd_fields = {
        "is_current": True,
        "valid_from": row["datetime_updated"],
        "valid_to": OPEN_END,
    }
    return (
        row
        | scd_fields
        | {"customer_sur_id": version_key(customer_id, row["datetime_updated"])}
        | overrides
    )


def build_tables_for_all_outcomes() -> dict[str, list[Record]]:
    """Build inputs covering every run outcome. The dimension has a duplicate row and null and colliding surrogate keys."""
    dimension = [
        *[stored(1, 5), stored(2, 5), stored(2, 5), stored(3, 5, customer_sur_id=None)],
        *[
            stored(4, 5, customer_sur_id="shared"),
            stored(5, 5, customer_sur_id="shared", state_id="BB"),
        ],
    ]
    customers = [
        *[
            customer("r01", 1, 6, "CC"),
            customer("r01", 6, 6),
            customer("r01", 6, 6),
            customer("r01", 7, None),
        ],
        customer("r02", None, 7),
        *[customer("r04", 1, 8), customer("r04", 1, 9), customer("r04", 8, 9)],
        customer("r05", 2, 9),
        *[customer("r06", 1, 5), customer("r06", 3, 9), customer("r06", 7, None)],
        *[customer("r07", 1, 10), customer("r07", 9, 10, None)],
        customer("r09", 9, 11, "DD"),
    ]
    orders = [
        *[
            order("r01", "a", 1),
            order("r01", "", 1, None),
            order("r01", None, 2),
            order("r01", "b", 4),
        ],
        *[
            order("r02", "a", 1),
            order("r02", "a", 1),
            order("r03", "", 1),
            order("r03", "", 4),
        ],
        *[
            order("r06", "c", 1),
            order("r07", "d", 9),
            order("r08", "e", 7),
            order("r10", "d", 9),
        ],
    ]
    return {
        "stored_dim_customer": dimension,
        "customer_feed": customers,
        "order_feed": orders,
    }
