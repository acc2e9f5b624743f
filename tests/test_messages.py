"""Tests that parsing of landed messages matches a strict JSON parser. All corrupted payloads are synthetic test data."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from stratamart.operators.frames import create_local_df
from stratamart.schemas import ORDER, ORDER_MESSAGE
from stratamart.sources.messages import (
    member_census,
    message_schema_drift,
    order_messages_typed_load,
    parse_orders,
)
from tests.brute_force import parse_json_object, parse_order_message
from tests.messy import generate_messy_tables
from tests.support import assert_same_rows, read_records, runs

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def assert_parsed_strictly(spark, payloads):
    messages = [
        {"message_id": message_id, "payload": payload}
        for message_id, payload in enumerate(payloads)
    ]
    parsed_df = parse_orders(
        create_local_df(spark, messages, ORDER_MESSAGE).repartition(4)
    ).drop("received_at")
    assert_same_rows(
        parsed_df,
        [message | parse_order_message(message["payload"]) for message in messages],
    )


@runs(order_messages_typed_load)
def test_typed_load_returns_status_and_values_for_every_message(result, data_dir):
    messages = read_records(data_dir, "order_messages")
    expected = [
        {"message_id": message["message_id"], **parse_order_message(message["payload"])}
        for message in messages
    ]
    assert_same_rows(result, expected)


@runs(message_schema_drift)
def test_schema_drift_lists_every_field_and_type(result, data_dir):
    received_times = defaultdict(list)
    for message in read_records(data_dir, "order_messages"):
        for name, value in (parse_json_object(message["payload"]) or {}).items():
            received_times[name, JSON_TYPES.get(type(value), "null")].append(
                message["received_at"]
            )
    expected = [
        {
            "member_name": name,
            "json_type": json_type,
            "message_count": len(times),
            "is_declared": name in ORDER.names,
        }
        | {"first_received": min(times), "last_received": max(times)}
        for (name, json_type), times in received_times.items()
    ]
    assert_same_rows(result, expected)


def test_duplicate_json_keys_count_once_per_message(spark):
    messages_df = create_local_df(
        spark, [{"payload": '{"a": 1, "a": 2, "b": null, "a": "x"}'}], ORDER_MESSAGE
    )
    assert sorted(
        member_census(messages_df).select("member_name", "message_count").collect()
    ) == [("a", 1), ("b", 1)]


def test_fuzzed_payloads_match_strict_parser(spark):
    rng = Random(3)
    payloads = [
        message["payload"]
        for message in generate_messy_tables(seed=3)["order_messages"]
        if message["payload"]
    ]
    # Skip escaped surrogate pairs: corruption could leave a lone surrogate, which has no UTF-8 encoding to compare.
    payloads = [payload for payload in payloads if "\\ud" not in payload]

    def corrupt(payload):
        index = rng.randrange(len(payload))
        return (
            payload[:index]
            + rng.choice(["", *'"\\{}[],:0-.eE+ \n\0/'])
            + payload[index + rng.randrange(3) :]
        )

    assert_parsed_strictly(
        spark, [corrupt(rng.choice(payloads)) for _ in range(20_000)]
    )
    assert_parsed_strictly(
        spark, [" " * 1000 + corrupt(rng.choice(payloads)) for _ in range(5_000)]
    )


def test_long_strings_and_duplicate_keys_are_valid_json(spark):
    long_payload = (
        '{"note": "' + 'a \\"quoted\\" word ' * 100_000 + '", "customer_id": 7}'
    )
    duplicate_key_payloads = [
        '{"order_id": "a", "order_id": "a"}',
        '{"gift": {"wrap": 1, "wrap": 2}, "order_id": "b"}',
    ]
    assert_parsed_strictly(
        spark,
        [
            long_payload,
            long_payload[:-30],
            *duplicate_key_payloads,
            '{"\\u006frder_id": "c"}',
            '{"n": 1e999}',
        ],
    )


def test_long_numbers_and_deeply_nested_fields_are_valid_json(spark):
    digits = "1" * 1100
    nested_json = '[{"a": ' * 1100 + '"]"' + "}]" * 1100
    expected = {
        f'{{"customer_id": {digits}}}': ("bad_type", None),
        f'{{"n": -{digits}.{digits}e{digits}, "order_id": "{digits}"}}': ("ok", digits),
        f'{{"n": 0{digits}}}': ("malformed", None),
        f'{{"gift": {nested_json}, "order_id": "[a"}}': ("ok", "[a"),
        f'{{"order_id": {nested_json}}}': ("bad_type", None),
        f'{{"gift": {nested_json.replace(":", ",", 900).replace(",", ":", 899)}}}': (
            "malformed",
            None,
        ),
        f'{{"gift": {nested_json[:-1]}}}': ("malformed", None),
        f'{{"gift": {nested_json}}}, {{}}': ("malformed", None),
    }
    messages_df = create_local_df(
        spark, [{"payload": payload} for payload in expected], ORDER_MESSAGE
    )
    assert {
        row.payload: (row.status, row.order_id)
        for row in parse_orders(messages_df).collect()
    } == expected
    assert sorted(
        member_census(messages_df)
        .select("member_name", "json_type", "message_count")
        .collect()
    ) == [
        *[("customer_id", "number", 1), ("gift", "array", 1), ("n", "number", 1)],
        *[("order_id", "array", 1), ("order_id", "string", 2)],
    ]
