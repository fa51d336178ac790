"""Edge-case tests for the keyed table audits and ledger data quality checks."""

import pytest

from tests.builders import (
    INFINITY,
    NAN,
    at,
    make_document,
    item,
    make_messages,
    make_stored_row,
    make_uuid,
)
from tests.by_hand import day, make_ledger


def test_reconciliation_uses_latest_document_per_case_insensitive_id(report):
    def make_topic_document(number, **overrides):
        return make_document(number, transaction_date="2024-06-01") | overrides

    versions = [
        make_topic_document(1, amount=5),
        make_topic_document(1, transaction_id=make_uuid(1).upper(), amount=None),
    ]
    messages = make_messages(
        *versions,
        make_topic_document(2, currency="usd", transaction_date="June"),
        make_topic_document(4)
    )
    tables = {
        "topic_messages": messages,
        "stored_transactions": [
            make_stored_row(1, amount=NAN),
            make_stored_row(2),
            make_stored_row(3),
        ],
    }
    columns = "transaction_id status differing_columns topic_amount stored_amount"
    assert report("reconcile_topic_with_store", columns, **tables) == [
        (make_uuid(1), "same", None, 0, 0),
        (make_uuid(2), "different", "currency,transaction_date", 10, 10),
        (make_uuid(3), "only_in_store", None, None, 10),
        (make_uuid(4), "only_in_topic", None, 10, None),
    ]


def test_conflict_detection_ignores_items_but_flags_id_case_differences(report):
    consistent_docs = [make_document(1), make_document(1, transaction_items=[item()])]
    conflicting_docs = [
        make_document(2),
        make_document(2, transaction_id=make_uuid(2).upper()),
        make_document(2, amount="NaN"),
        make_document(2),
    ]
    columns = "transaction_id variant_count message_count min_amount max_amount last_amount last_received_at"
    actual = report(
        "conflicting_transaction_ids",
        columns,
        topic_messages=make_messages(*consistent_docs, *conflicting_docs),
    )
    assert actual == [(make_uuid(2), 3, 4, 0, 10, 10, at(seconds=5))]


def test_only_byte_identical_payloads_count_as_redeliveries(report):
    reordered_doc = dict(reversed(make_document().items()))
    null_price_doc = make_document(
        account_number=None, transaction_items=[item(price=None)]
    )
    messages = make_messages(
        *[make_document()] * 3,
        reordered_doc,
        null_price_doc,
        null_price_doc,
        make_document(account_number="200")
    )
    columns = "account_number message_count redelivery_count counted_price excess_price excess_quantity"
    actual = report("redelivery_overcount", columns, topic_messages=messages)
    assert actual == [(None, 2, 1, 0, 0, 1), ("100", 4, 2, 20.8, 10.4, 6)]


def test_double_charges_match_on_normalized_merchant_and_treat_earliest_write_as_original(
    report,
):
    rows = make_ledger(
        "merchant_name written_at currency",
        (" corner\t SHOP", at(hours=1), None),
        ("Corner Shop", at(), None),
        ("Corner Shop", at(), None),
        ("Corner Shop", at(), "USD"),
    )
    columns = "transaction_id original_transaction_id merchant_name group_size"
    actual = report("suspected_double_charges", columns, stored_transactions=rows)
    assert actual == [
        (make_uuid(0), make_uuid(1), " corner\t SHOP", 3),
        (make_uuid(2), make_uuid(1), "Corner Shop", 3),
    ]


def test_half_cents_round_away_from_zero_and_balance_breaks_do_not_propagate(report):
    rows = make_ledger(
        "transaction_type amount balance_after_transaction",
        ("deposit", 1.0, 10.0),
        ("deposit", 0.125, 10.13),
        (None, -0.125, 10.25),
        ("withdrawal", INFINITY, 0.0),
        ("Deposit", 0.25, 10.0),
    )
    columns = "transaction_id previous_transaction_id expected_balance difference"
    assert report("balance_breaks", columns, stored_transactions=rows) == [
        (make_uuid(2), make_uuid(1), 10.26, -0.01)
    ]


def test_discount_suppresses_undercharge_but_not_overcharge_findings(report):
    rows = make_ledger(
        "amount total_price_spent shipping_cost discount_applied",
        (10.13, 5.125, 5.0, False),
        (10.12, 5.125, 5.0, None),
        (1.0, 5.0, 5.0, True),
        (5.01, 5.0, NAN, True),
    )
    actual = report(
        "amount_basket_gaps",
        "transaction_id expected_amount gap finding",
        stored_transactions=rows,
    )
    assert actual == [
        (make_uuid(1), 10.13, -0.01, "undercharged"),
        (make_uuid(3), 5.0, 0.01, "overcharged"),
    ]


def test_outliers_require_z_score_above_three_and_five_amounts_from_prior_days(report):
    histories = {
        "varied": [9.0, 9.0, 10.0, 11.0, 11.0],
        "short": [9.0, 9.0, 11.0, 11.0],
        "constant": [10.0] * 5,
    }
    history_rows = [
        (account, day(0), amount)
        for account, amounts in histories.items()
        for amount in amounts
    ]
    candidate_rows = [
        (account, day(1), amount)
        for account in histories
        for amount in (13.0, 13.5, 50.0)
    ]
    rows = make_ledger(
        "account_number transaction_date amount", *history_rows, *candidate_rows
    )
    actual = report(
        "unusual_amounts",
        "account_number history_count history_stddev z_score",
        stored_transactions=rows,
    )
    assert actual == [
        pytest.approx(("varied", 5, 1.0, z_score)) for z_score in (3.5, 40.0)
    ]
