"""Test that decoding enforces types, is otherwise permissive, and never raises. Malformed messages are synthetic."""

import json
import math
import random

import pytest

from tallyflow import schemas
from tallyflow.operators.decode import decode, parse
from tests.builders import INFINITY, make_document, make_df, item, make_messages
from tests.comparing import assert_same_rows, collect_rows

VALID_JSON = json.dumps(make_document())
NULL_ITEM = dict.fromkeys(schemas.ITEM.names)
NULL_SHIPPING = dict.fromkeys(schemas.SHIPPING.names)

UNPARSEABLE_CASES = {
    "null": None,
    "no bytes": b"",
    "white space": " \n",
    "plain text": "hello",
    "not UTF-8": b"\xff\xfe\xfd",
    "a number": "42",
    "JSON null": "null",
    "an empty array": "[]",
    "an array of one document": f"[{VALID_JSON}]",
    "a string that spells a document": json.dumps(VALID_JSON),
    "cut in a name": VALID_JSON[:40],
    "cut in the items": VALID_JSON[: VALID_JSON.index("unit_price")],
    "cut in a text": VALID_JSON[: VALID_JSON.index("Example")],
    "cut before the last brace": VALID_JSON[:-1],
    "cut after a wrong type": '{"amount": "oops", "currency": "US',
    "a comma too many": '{"amount": 1,}',
    "text in front": f"x {VALID_JSON}",
}

# Each case pairs a payload with the fields expected to be non-null after decoding.
PARSEABLE_CASES = {
    "whole": (VALID_JSON, make_document()),
    "over many lines": (
        f"\r\n\t {json.dumps(make_document(), indent=2)}",
        make_document(),
    ),
    "followed by text": (f"{VALID_JSON} }} trailing", make_document()),
    "followed by a second document": (
        VALID_JSON + json.dumps(make_document(2)),
        make_document(),
    ),
    "empty object": ("{}", {}),
    "single quotes": ("{'currency': 'EUR', 'amount': 'x'}", {"currency": "EUR"}),
    "bad byte in text": (b'{"location": "a\xffb"}', {"location": "a\ufffdb"}),
    "names are case-sensitive": (
        '{"Amount": 1, "currency": "EUR"}',
        {"currency": "EUR"},
    ),
    "a name that the decoder uses itself": (
        '{"_flaw": "x", "amount": 1}',
        {"amount": 1.0},
    ),
    "the last of a name counts": ('{"amount": 1, "amount": 2}', {"amount": 2.0}),
    "the last counts even if wrong": (
        '{"amount": 1, "amount": "x", "currency": "EUR"}',
        {"currency": "EUR"},
    ),
    "the last counts even if null": ('{"amount": 1, "amount": null}', {}),
    "the last counts deeper down": (
        '{"transaction_items": [{"quantity": 1, "quantity": 2}, {"quantity": 1, "quantity": "x"}]}',
        {"transaction_items": [NULL_ITEM | {"quantity": 2}, NULL_ITEM]},
    ),
    "a name repeated inside a wrong type": (
        '{"amount": {"x": {"a": 1, "a": 2}}, "currency": "USD", "transaction_items": [{"quantity": 1}]}',
        {"currency": "USD", "transaction_items": [NULL_ITEM | {"quantity": 1}]},
    ),
    "a string that spells an item beside a repeated name": (
        r'{"transaction_items": ["{\"quantity\":7}", {"quantity": 1, "quantity": 2}]}',
        {"transaction_items": [None, NULL_ITEM | {"quantity": 2}]},
    ),
    "text takes a number beyond the double range as written": (
        r'{"currency": 1e999, "location": "\"Infinity\"", "amount": -1e999, "shipping_info": {"address": -2E+400}}',
        {
            "currency": "1e999",
            "location": '"Infinity"',
            "amount": -INFINITY,
            "shipping_info": NULL_SHIPPING | {"address": "-2E+400"},
        },
    ),
    "quotes, escapes and a long text beside a wrong type": (
        json.dumps(
            {
                "amount": "1",
                "location": 'it\'s "1" \\' * 9999,
                "balance_after_transaction": 2,
            }
        )
        + ' \\"' * 9999,
        {"location": 'it\'s "1" \\' * 9999, "balance_after_transaction": 2.0},
    ),
    "text takes any value": (
        '{"account_number": 123, "currency": true, "location": {"a": [1]}}',
        {"account_number": "123", "currency": "true", "location": '{"a":[1]}'},
    ),
    "text is not a number": (
        '{"amount": "1.25", "currency": "EUR"}',
        {"currency": "EUR"},
    ),
    "text is not a boolean": (
        '{"customer_feedback": "true", "discount_applied": true}',
        {"discount_applied": True},
    ),
    "NaN as text": ('{"amount": "NaN"}', {"amount": math.nan}),
    "bare NaN": ('{"amount": NaN}', {"amount": math.nan}),
    "bare NaN beside a wrong type": (
        '{"amount": NaN, "customer_feedback": 1}',
        {"amount": math.nan},
    ),
    "the infinities": (
        '{"amount": "Infinity", "balance_after_transaction": "-Infinity"}',
        {"amount": INFINITY, "balance_after_transaction": -INFINITY},
    ),
    "other spellings of infinity": (
        '{"amount": "+INF", "shipping_info": {"shipping_cost": "-INF"}}',
        {"shipping_info": NULL_SHIPPING},
    ),
    "another spelling of infinity in an item": (
        '{"transaction_items": [{"unit_price": "+Infinity"}]}',
        {"transaction_items": [NULL_ITEM]},
    ),
    "quantities that are no int": (
        json.dumps(
            {
                "transaction_items": [
                    item(quantity=quantity)
                    for quantity in (2.5, 2.0, "3", 2**31, -(2**31))
                ]
            }
        ),
        {"transaction_items": [item(quantity=None)] * 4 + [item(quantity=-(2**31))]},
    ),
    "an object for the list": (
        '{"transaction_items": {"quantity": 1}, "amount": 1}',
        {"amount": 1.0},
    ),
    "a list for the object": (
        '{"shipping_info": [{"address": "a"}], "amount": 1}',
        {"amount": 1.0},
    ),
    "elements that are no object": (
        json.dumps(
            {"transaction_items": [None, 5, json.dumps(item()), [item()], item()]}
        ),
        {"transaction_items": [None, None, None, None, item()]},
    ),
}


@pytest.fixture(scope="module")
def parsed(spark):
    payloads = UNPARSEABLE_CASES | {
        case: payload for case, (payload, _) in PARSEABLE_CASES.items()
    }
    rows = collect_rows(
        parse(
            make_df(spark, make_messages(*payloads.values()), schemas.MESSAGE)
        ).orderBy("log_offset")
    )
    return dict(zip(payloads, rows, strict=True))


def _extract_document(row: dict) -> dict:
    return {name: row[name] for name in schemas.DOCUMENT.names}


@pytest.mark.parametrize("case", UNPARSEABLE_CASES)
def test_unparseable_payloads_yield_null_fields(parsed, case):
    assert not parsed[case]["readable"]
    assert _extract_document(parsed[case]) == dict.fromkeys(schemas.DOCUMENT.names)


@pytest.mark.parametrize("case", PARSEABLE_CASES)
def test_parseable_payloads_yield_expected_fields(parsed, case):
    assert parsed[case]["readable"]
    assert_same_rows(
        [_extract_document(parsed[case])],
        [dict.fromkeys(schemas.DOCUMENT.names) | PARSEABLE_CASES[case][1]],
    )


def test_decoding_selected_fields_matches_full_decode(spark, odd_tables):
    messages_df = make_df(spark, odd_tables["topic_messages"], schemas.MESSAGE)
    pruned_df = decode(messages_df, ["amount", "transaction_items"])
    assert_same_rows(
        collect_rows(pruned_df),
        collect_rows(decode(messages_df).select(*pruned_df.columns)),
    )


def test_decoding_selected_nested_fields_matches_full_decode(spark, odd_tables):
    messages_df = make_df(spark, odd_tables["topic_messages"], schemas.MESSAGE)
    paths = ["transaction_items.quantity", "shipping_info.shipping_cost"]
    pruned_df, full_df = (
        decode(messages_df, fields).select(*schemas.MESSAGE_ID.names, *paths)
        for fields in (paths, None)
    )
    assert_same_rows(collect_rows(pruned_df), collect_rows(full_df))
    assert (
        dict(decode(messages_df, paths).dtypes)["transaction_items"]
        == "array<struct<quantity:int>>"
    )


def _fuzz_json(value, rng: random.Random):
    """Return the JSON value with fields randomly dropped and values randomly replaced by ones of arbitrary type."""
    if rng.random() < 0.1:
        return rng.choice(
            [
                None,
                True,
                7,
                -1,
                2.5,
                2**40,
                "7",
                "",
                "NaN",
                "true",
                [],
                [1],
                {},
                {"quantity": 1},
            ]
        )
    if isinstance(value, dict):
        return {
            name: _fuzz_json(field_value, rng)
            for name, field_value in value.items()
            if rng.random() < 0.95
        }
    if isinstance(value, list):
        return [_fuzz_json(element, rng) for element in value]
    return value


def _reference_decode(value, data_type):
    """Decode a value using a pure-Python reference implementation of the decoding rules."""
    type_name = data_type.typeName()
    if type_name == "struct" and isinstance(value, dict):
        return {
            field.name: _reference_decode(value.get(field.name), field.dataType)
            for field in data_type
        }
    if type_name == "array" and isinstance(value, list):
        return [_reference_decode(element, data_type.elementType) for element in value]
    if type_name == "string" and value is not None:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if type_name == "double" and (type(value) in (int, float) or value == "NaN"):
        return float(value)
    if type_name == "integer" and type(value) is int and -(2**31) <= value < 2**31:
        return value
    return value if type_name == "boolean" and isinstance(value, bool) else None


def test_decoding_fuzzed_documents_matches_reference_implementation(spark):
    rng = random.Random(0)
    documents = [_fuzz_json(make_document(number), rng) for number in range(2_000)]
    expected = [
        {"log_offset": offset} | _reference_decode(value, schemas.DOCUMENT)
        for offset, value in enumerate(documents)
        if isinstance(value, dict)
    ]
    decoded_df = decode(
        make_df(spark, make_messages(*map(json.dumps, documents)), schemas.MESSAGE)
    )
    assert_same_rows(
        collect_rows(decoded_df.select("log_offset", *schemas.DOCUMENT.names)), expected
    )
