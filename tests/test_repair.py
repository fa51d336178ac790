"""Quarantined messages are repaired only when the fix is unambiguous. The invalid messages are synthetic."""

import json

import pytest

from tallyflow import schemas
from tallyflow.operators.conform import get_quarantined_messages
from tallyflow.operators.feed import to_json_records
from tallyflow.operators.repair import repair_messages
from tests.builders import make_document, make_df, make_messages, make_uuid
from tests.comparing import collect_rows, collect_sorted_values

TRANSACTION_ID = make_uuid(1)


def _document_with_renamed_field(old_name: str, new_name: str, **overrides) -> dict:
    return {
        new_name if key == old_name else key: value
        for key, value in make_document(**overrides).items()
    }


REPAIRABLE_CASES = {
    "in a list": (f" [{json.dumps(make_document())}]", "malformed", "unwrapped"),
    "type in camel case": (
        _document_with_renamed_field("transaction_type", "transactionType"),
        "no_type",
        "renamed",
    ),
    "id in title case": (
        _document_with_renamed_field("transaction_id", "Transaction ID"),
        "no_id",
        "renamed",
    ),
    "id without hyphens": (
        make_document(transaction_id=TRANSACTION_ID.replace("-", "")),
        "bad_id",
        "reformatted",
    ),
    "id in braces and spaces": (
        make_document(transaction_id=f" {{{TRANSACTION_ID}}}\n"),
        "bad_id",
        "reformatted",
    ),
    "all at once": (
        json.dumps(
            [
                _document_with_renamed_field(
                    "transaction_id",
                    "transaction-id",
                    transaction_id=f"{TRANSACTION_ID} ",
                )
            ]
        ),
        "malformed",
        "unwrapped,renamed,reformatted",
    ),
}
UNCHANGED_CASES = {
    "faultless": make_document(),
    "no bytes": None,
    "cut short": json.dumps(make_document())[:-1],
    "a list that is cut short": json.dumps([make_document()])[:-1],
    "a list of two": json.dumps([make_document(1), make_document(2)]),
    "a list of text": json.dumps([json.dumps(make_document())]),
    "another kind of id": make_document(transaction_id="TX-1"),
    "a digit too few": make_document(transaction_id=TRANSACTION_ID[:-1]),
    "another name": _document_with_renamed_field("transaction_type", "type"),
    "still without items": make_document(
        transaction_id=f"{TRANSACTION_ID} ", transaction_items=[]
    ),
}


@pytest.fixture(scope="module")
def repaired(spark):
    payloads = {
        case: payload for case, (payload, _, _) in REPAIRABLE_CASES.items()
    } | UNCHANGED_CASES
    rows = collect_rows(
        repair_messages(
            get_quarantined_messages(
                make_df(spark, make_messages(*payloads.values()), schemas.MESSAGE)
            )
        )
    )
    return {list(payloads)[row["log_offset"]]: row for row in rows}


@pytest.mark.parametrize("case", REPAIRABLE_CASES)
def test_repair_restores_intended_document(repaired, case):
    row = repaired[case]
    assert {name: row[name] for name in schemas.DOCUMENT.names} == make_document()
    assert (row["reason"], row["repairs"]) == REPAIRABLE_CASES[case][1:]


def test_repair_skips_valid_and_unrepairable_messages(repaired):
    assert not repaired.keys() & UNCHANGED_CASES.keys()


def test_repaired_documents_pass_validation_when_republished(spark, repaired):
    records = collect_sorted_values(
        to_json_records(make_df(spark, repaired.values(), schemas.DOCUMENT)), "value"
    )
    assert len(records) == len(REPAIRABLE_CASES)
    assert get_quarantined_messages(
        make_df(spark, make_messages(*records), schemas.MESSAGE)
    ).isEmpty()
