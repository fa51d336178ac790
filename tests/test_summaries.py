"""Summaries, totals and keyed table rows built from messages, using cases small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from tallyflow import schemas
from tallyflow.operators import conform, rollups
from tallyflow.operators.decode import decode
from tallyflow.operators.dedup import deduplicate_transactions
from tallyflow.operators.documents import (
    decode_transactions,
    explode_line_items,
    price_items,
)
from tallyflow.operators.summaries import (
    message_baskets,
    summarize_account_pages,
    summarize_accounts,
    summarize_messages,
    summarize_transactions,
)
from tallyflow.schemas import BASKET_TOTALS, MESSAGE_ORDER
from tests.builders import (
    at,
    make_document,
    make_df,
    item,
    make_message,
    make_messages,
    make_shipping,
    make_uuid,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values


@pytest.fixture
def topic(spark):
    return lambda *payloads: make_df(spark, make_messages(*payloads), schemas.MESSAGE)


@pytest.fixture
def received(topic):
    return lambda *payloads: decode_transactions(topic(*payloads))


def _build_table_rows(transactions_df):
    return conform.build_table_rows(message_baskets(transactions_df, *MESSAGE_ORDER))


def test_item_totals_ignore_nulls(received):
    cases = [
        ([item("x", 2, 1.1), item("y", 1, 3.0)], ("x,y", 5.2, 3)),
        ([item("x"), item(None), None, item("y")], ("x,y", 3.0, 3)),
        ([item(None)], ("", 1.0, 1)),
        ([item(""), item("")], (",", 2.0, 2)),
        (
            [item("x", 2, None), item("y", None, 3.0), item("z", 1, 0.1)],
            ("x,y,z", 0.1, 3),
        ),
        ([item("x", 2, None)], ("x", None, 2)),
        ([None], ("", None, None)),
        ([item("x", 2**31 - 1), item("y", 1)], ("x,y", 2.0**31, 2**31)),
    ]
    transactions_df = received(
        *[
            make_document(index, transaction_items=items)
            for index, (items, _) in enumerate(cases)
        ]
    )
    expected = [(make_uuid(index), *totals) for index, (_, totals) in enumerate(cases)]
    for summaries_df in (
        summarize_transactions(transactions_df),
        summarize_messages(transactions_df, []),
    ):
        assert (
            collect_sorted_values(summaries_df, "transaction_id", *BASKET_TOTALS.names)
            == expected
        )
    # The last basket's quantity overflows the table's int column.
    expected_table_rows = [*expected[:-1], (*expected[-1][:-1], None)]
    assert (
        collect_sorted_values(
            _build_table_rows(transactions_df), "transaction_id", *BASKET_TOTALS.names
        )
        == expected_table_rows
    )


def test_transactions_require_type_and_items(received):
    invalid_docs = [
        make_document(transaction_type=None),
        make_document(transaction_items=[]),
        make_document(transaction_items=None),
        "{",
    ]
    valid_docs = [
        make_document(2, transaction_type=""),
        make_document(3, transaction_items=[None]),
    ]
    assert collect_sorted_values(
        received(*invalid_docs, *valid_docs), "transaction_id"
    ) == [make_uuid(2), make_uuid(3)]


def test_cleaning_fills_missing_amounts_and_keeps_rows_with_invalid_dates_or_no_shipping(
    received,
):
    dirty_doc = make_document(
        amount="NaN",
        balance_after_transaction=None,
        transaction_date="2024-02-30",
        shipping_info=None,
    )
    columns = [
        "amount",
        "balance_after_transaction",
        "transaction_date",
        "shipping_address",
        "shipping_cost",
    ]
    assert collect_sorted_values(
        summarize_transactions(received(dirty_doc)), *columns
    ) == [(0.0, 0.0, None, None, None)]


def test_explode_line_items_preserves_position_and_optionally_keeps_empty_documents(
    topic,
):
    documents_df = decode(
        topic(
            make_document(transaction_items=[item("x", 3, 0.1), None]),
            make_document(transaction_items=[]),
        )
    )
    columns = ["log_offset", "item_position", "product_name", "total_item_price"]
    expected = [(0, 0, "x", 0.3), (0, 1, None, None)]
    assert (
        collect_sorted_values(
            price_items(explode_line_items(documents_df, ["log_offset"])), *columns
        )
        == expected
    )
    with_empty_df = price_items(
        explode_line_items(documents_df, ["log_offset"], keep_empty=True)
    )
    assert collect_sorted_values(with_empty_df, *columns) == [
        *expected,
        (1, None, None, None),
    ]


def test_transaction_summary_includes_duplicate_messages(received):
    summaries_df = summarize_transactions(
        received(
            make_document(),
            make_document(transaction_items=[item("z")]),
            make_document(),
        )
    )
    assert collect_sorted_values(summaries_df, *BASKET_TOTALS.names) == [
        ("x,y,z,x,y", 11.4, 7)
    ]


def test_products_are_ordered_by_arrival_time_partition_and_offset(spark):
    arrivals = {
        "d": (at(days=2), 0, 1),
        "c": (at(), 1, 0),
        "b": (at(), 0, 9),
        "a": (at(), 0, 3),
    }
    messages = [
        make_message(
            make_document(transaction_items=[item(name)]),
            offset,
            received_at=received_at,
            partition_id=partition,
        )
        for name, (received_at, partition, offset) in arrivals.items()
    ]
    summaries_df = summarize_transactions(
        decode_transactions(make_df(spark, messages, schemas.MESSAGE).repartition(3))
    )
    assert collect_sorted_values(summaries_df, "products_list") == ["a,b,c,d"]


def test_account_products_are_ordered_by_date_and_id_with_nulls_first(received):
    def make_purchase(product_name, number, transaction_date, **overrides):
        return make_document(
            number,
            transaction_date=transaction_date,
            transaction_items=[item(product_name)],
            **overrides,
        )

    transactions_df = received(
        make_purchase("e", 1, "2024-12-02"),
        make_purchase("d", 3, "2024-12-01"),
        make_purchase("c", 2, "2024-12-01"),
        make_purchase("again", 2, "2024-12-01"),
        make_purchase("b", 4, "2024-12-01", transaction_id=None),
        make_purchase("a", 5, None),
    )
    assert collect_sorted_values(
        summarize_accounts(transactions_df, MESSAGE_ORDER), *BASKET_TOTALS.names
    ) == [("a,b,c,d,e", 5.0, 5)]


def test_account_pages_stay_bounded_with_skewed_ids_and_match_full_summary(received):
    # All transactions have the same account and date, and their IDs differ only in the last digits.
    transactions_df = received(
        *[
            make_document(index, transaction_items=[item(f"p{index}"), item(None)])
            for index in range(500)
        ]
    )
    pages = collect_sorted_values(
        summarize_account_pages(transactions_df, MESSAGE_ORDER, 100),
        "page",
        *BASKET_TOTALS.names,
    )
    assert len(pages) == 24 and max(
        len(product_names) for _, product_names, _, _ in pages
    ) <= 100 + len("p499")
    _, product_lists, prices, quantities = zip(*pages)
    full_summary = collect_sorted_values(
        summarize_accounts(transactions_df, MESSAGE_ORDER), *BASKET_TOTALS.names
    )
    assert full_summary == [(",".join(product_lists), sum(prices), sum(quantities))]


def test_details_differing_only_in_null_position_are_not_merged(received):
    first = make_document(merchant_category="A", location=None)
    second = make_document(merchant_category=None, location="A")
    assert collect_sorted_values(
        _build_table_rows(received(first, second)), "location", "products_list"
    ) == [("A", "x,y")]


def test_latest_message_overwrites_entire_table_row(received):
    original_doc = make_document(amount=1.0)
    updated_doc = make_document(
        transaction_id=make_uuid(1).upper(), amount=2.0, location=None
    )
    columns = ["transaction_id", "amount", "location", "products_list"]
    overwritten_df = _build_table_rows(received(original_doc, updated_doc))
    assert collect_sorted_values(overwritten_df, *columns) == [
        (make_uuid(1), 2.0, None, "x,y")
    ]
    reverted_df = _build_table_rows(received(original_doc, updated_doc, original_doc))
    assert collect_sorted_values(reverted_df, *columns) == [
        (make_uuid(1), 1.0, "Alder", "x,y,x,y")
    ]


def test_uncastable_values_become_null_and_invalid_keys_are_rejected(received):
    uncastable_doc = make_document(
        transaction_items=[item(quantity=2**31 - 1), item()],
        shipping_info=make_shipping(tracking_number="T-1", estimated_delivery="soon"),
    )
    keyed_df = _build_table_rows(
        received(
            uncastable_doc,
            make_document(transaction_id="abc"),
            make_document(transaction_id=None),
        )
    )
    accepted_df = conform.accepted(keyed_df)
    assert accepted_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.TARGET
    ]
    assert collect_sorted_values(
        accepted_df, "tracking_number", "estimated_delivery", "total_quantity_bought"
    ) == [(None, None, None)]
    assert collect_sorted_values(
        conform.get_rejected_rows(keyed_df), "transaction_id"
    ) == [None, "abc"]


def test_rejected_summaries_preserve_original_details(received):
    invalid_shipping = make_shipping(
        tracking_number="T-1",
        estimated_delivery="soon",
        shipping_cost="NaN",
        address='"\r\n',
    )
    transactions_df = received(
        *[
            make_document(
                transaction_id="ABC",
                shipping_info=invalid_shipping,
                location="",
                amount=amount,
            )
            for amount in (0.0, -0.0)
        ]
    )
    rejected_df = conform.get_rejected_rows(_build_table_rows(transactions_df))
    assert_same_rows(
        collect_rows(rejected_df),
        collect_rows(
            summarize_transactions(transactions_df).select(*schemas.SUMMARY.names)
        ),
    )


def test_quarantine_records_first_failure_reason_and_original_bytes(topic):
    # Synthetic invalid messages.
    reason_by_payload = {
        b"": "empty",
        b"\xff{": "malformed",
        b'{"transaction_id": "abc"}': "no_items",
        b'{"transaction_items": [null]}': "no_type",
        b'{"transaction_items": [null], "transaction_type": ""}': "no_id",
        b'{"transaction_items": [null], "transaction_type": "", "transaction_id": 1}': "bad_id",
    }
    quarantined_df = conform.get_quarantined_messages(
        topic(*reason_by_payload, make_document(transaction_date="never", amount=None))
    )
    assert {
        row["value"]: row["reason"] for row in collect_rows(quarantined_df)
    } == reason_by_payload


def test_rollups_exclude_duplicate_transactions_and_null_ids(received):
    transactions_df = received(
        make_document(1),
        make_document(1, merchant_category="Retail"),
        make_document(1, amount=0.1),
        make_document(transaction_id=None),
    )
    totals_df = rollups.rollup(
        deduplicate_transactions(transactions_df, MESSAGE_ORDER, "merchant_category")
    )
    assert collect_sorted_values(totals_df, *totals_df.columns) == [("Food", 20.1, 2)]


def test_windows_start_at_midnight_utc_and_exclude_null_dates(received):
    days = ["2024-01-04", "2024-01-05", "2024-01-05", None]
    transactions_df = received(
        *[
            make_document(index, transaction_date=day, amount=index + 1)
            for index, day in enumerate(days)
        ]
    )
    columns = [
        "window_start",
        "window_end",
        "total_amount",
        "avg_amount",
        "transaction_count",
    ]
    jan_4, jan_5, jan_6 = (datetime(2024, 1, day) for day in (4, 5, 6))
    daily_df = rollups.aggregate_account_windows(transactions_df)
    assert collect_sorted_values(daily_df, *columns) == [
        (jan_4, jan_5, 1.0, 1.0, 1),
        (jan_5, jan_6, 5.0, 2.5, 2),
    ]
    weekly_df = rollups.aggregate_account_windows(transactions_df, timedelta(weeks=1))
    assert collect_sorted_values(weekly_df, *columns) == [
        (jan_4, datetime(2024, 1, 11), 6.0, 2.0, 3)
    ]


def test_running_totals_by_date_and_by_entry(spark):
    entries = [
        (None, 100.0),
        (date(2024, 1, 1), 10.0),
        (date(2024, 1, 1), 5.0),
        (date(2024, 1, 2), 1.0),
    ]
    rows = [
        {"no": index, "transaction_date": day, "amount": amount}
        for index, (day, amount) in enumerate(entries)
    ]
    transactions_df = make_df(
        spark,
        rows,
        "no int, account_number string, transaction_date date, amount double",
    )
    assert collect_sorted_values(
        rollups.running_total_by_date(transactions_df), "running_total"
    ) == [100, 115, 115, 116]
    assert collect_sorted_values(
        rollups.running_total_by_entry(transactions_df, ["no"]), "running_total"
    ) == [100, 110, 115, 116]
