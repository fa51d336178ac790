"""Boundary-condition tests for the data quality reports. The malformed messages are synthetic."""

from datetime import date

from tests.builders import (
    NAN,
    at,
    make_document,
    item,
    make_landed_document,
    make_message,
    make_messages,
    make_shipping,
    make_uuid,
)

FIRST = date(2024, 12, 1)
SECOND = date(2024, 12, 2)
ONE_MICROSECOND = 1e-6
# Documents that lag the latest transaction date seen so far by 0, 1, 2, 0 and 5 days, plus one with an invalid date.
LATE_ARRIVING_ROWS = [
    make_landed_document(1, at(), transaction_date="2024-12-01"),
    make_landed_document(2, at(), transaction_date="2024-11-30", amount=1.0),
    make_landed_document(3, at(), transaction_date="2024-11-29", amount=2.5),
    make_landed_document(4, at(), transaction_date="2024-12-06"),
    make_landed_document(5, at(days=1), transaction_date="2024-12-01", amount=NAN),
    make_landed_document(6, at(days=1), transaction_date="2024-2-3"),
]


def _build_saved_rows(*rows: tuple) -> list[dict]:
    columns = ("partition_id", "saved_at", "next_offset", "is_committed")
    return [
        dict(zip(columns, (partition, at(hours=hour), *rest)))
        for partition, hour, *rest in rows
    ]


def test_ingest_totals_use_first_matching_class_and_count_duplicates_by_arrival_date(
    report,
):
    messages = make_messages(
        "{",
        make_document(transaction_items=[], transaction_type=None),
        make_document(transaction_type=None),
    )
    messages += [
        make_message(make_document(amount=None), 3),
        make_message(
            make_document(2), 4, received_at=at(days=1, seconds=-ONE_MICROSECOND)
        ),
    ]
    messages += [make_message(make_document(amount="NaN"), 5, received_at=at(days=1))]
    count_columns = "message_count unreadable_count no_items_count no_type_count duplicate_count kept_count"
    assert report(
        "daily_ingest_totals",
        f"arrival_date {count_columns} kept_amount kept_items",
        topic_messages=messages,
    ) == [
        (FIRST, 5, 1, 1, 1, 0, 2, 10.0, 4),
        (SECOND, 1, 0, 0, 0, 1, 0, 0.0, 0),
    ]


def test_two_day_lag_is_late_but_one_day_lag_is_not(report):
    columns = "arrival_date document_count late_count late_amount max_lag_days"
    actual = report("late_arrival_audit", columns, transaction_docs=LATE_ARRIVING_ROWS)
    assert actual == [(FIRST, 4, 1, 2.5, 2), (SECOND, 1, 1, 0, 5)]


def test_documents_are_lost_only_when_lag_exceeds_allowed_delay(report):
    columns = "delay_days document_count lost_count lost_share lost_amount"
    actual = report(
        "allowed_delay_tradeoff", columns, transaction_docs=LATE_ARRIVING_ROWS
    )
    assert actual == [
        (0, 2, 3, 0.6, 3.5),
        (1, 1, 2, 0.4, 2.5),
        (2, 1, 1, 0.2, 0),
        (5, 1, 0, 0, 0),
    ]


def test_dedup_window_catches_duplicate_at_exact_boundary(report):
    # The gaps between arrivals are zero, one minute, two minutes, and just over two minutes.
    docs = [
        make_landed_document(doc_id, at(seconds=seconds), number=1)
        for doc_id, seconds in enumerate([0, 0, 60, 180, 300 + ONE_MICROSECOND])
    ]
    actual = report(
        "repeat_memory_tradeoff",
        "memory_minutes document_count passed_amount",
        transaction_docs=docs,
    )
    assert actual == [(1, 2, 20.0), (2, 1, 10.0), (4, 1, 0.0)]


def test_fields_are_classified_as_missing_null_wrong_type_or_valid(report):
    items = [{"quantity": 2.5}, {"quantity": 1}, {"Quantity": 1}, None, 7]
    duplicate_key_json = '{"amount": 1, "amount": null}'
    messages = make_messages(
        {"amount": "NaN", "transaction_items": items},
        {"amount": "1"},
        duplicate_key_json,
        {},
        "[",
    )
    columns = (
        "field_path object_count missing_count null_count wrong_type_count valid_count"
    )
    actual = {
        path: counts
        for path, *counts in report(
            "field_quality_profile", columns, topic_messages=messages
        )
    }
    assert len(actual) == 24
    assert actual["amount"] == [4, 1, 1, 1, 1]
    assert actual["transaction_items.quantity"] == [3, 1, 0, 1, 1]
    assert actual["shipping_info.address"] == [0, 0, 0, 0, 0]


def test_unknown_fields_count_once_per_message_and_are_not_traversed(report):
    unknown_fields_doc = {
        "Amount": None,
        "transaction_items": [{"size": 1}, {"size": 2}],
        "shipping_info": {"via": {"deep": 1}},
    }
    messages = make_messages(
        unknown_fields_doc,
        {"shipping_info": [{"hidden": 1}]},
        {"Amount": 1},
        '{"broken": 1',
    )
    columns = "found_in field_name message_count first_seen_at last_seen_at"
    assert report("unknown_field_report", columns, topic_messages=messages) == [
        ("document", "Amount", 2, at(), at(seconds=2)),
        ("shipping_info", "via", 1, at(), at()),
        ("transaction_items", "size", 1, at(), at()),
    ]


def test_values_just_outside_target_types_are_reported(report):
    max_quantity_item = item(quantity=2**31 - 1)
    invalid_shipping = make_shipping(estimated_delivery="", tracking_number="T")
    docs = [
        make_landed_document(
            1,
            at(),
            transaction_id=make_uuid(1).upper(),
            transaction_date=None,
            transaction_items=[max_quantity_item],
        ),
        make_landed_document(
            2, at(), transaction_id=None, transaction_items=[max_quantity_item, item()]
        ),
        make_landed_document(
            3, at(), transaction_date="2023-02-29", shipping_info=invalid_shipping
        ),
    ]
    assert report(
        "target_type_violations",
        "doc_id column_name raw_value outcome",
        transaction_docs=docs,
    ) == [
        (2, "total_quantity_bought", "2147483648", "stored_as_null"),
        (2, "transaction_id", None, "row_rejected"),
        (3, "estimated_delivery", "", "stored_as_null"),
        (3, "tracking_number", "T", "stored_as_null"),
        (3, "transaction_date", "2023-02-29", "stored_as_null"),
    ]


def test_value_ranges_are_inclusive_and_exclude_nan(report):
    docs = [
        make_landed_document(doc_id, at(), amount=amount)
        for doc_id, amount in enumerate([1.0, 10_000.0, None, 10_000.01, NAN])
    ]
    docs.append(
        make_landed_document(
            5,
            at(),
            currency="usd",
            transaction_items=[None, item(quantity=5), item(quantity=6)],
        )
    )
    columns = "field_name value_count null_count violation_count example_doc_id"
    actual = {
        name: counts
        for name, *counts in report(
            "value_range_violations", columns, transaction_docs=docs
        )
    }
    assert len(actual) == 9
    assert (actual["amount"], actual["currency"]) == ([6, 1, 2, 3], [6, 0, 1, 5])
    assert (actual["quantity"], actual["shipping_cost"]) == (
        [13, 1, 1, 5],
        [6, 0, 0, None],
    )


def test_offset_gap_can_start_at_committed_offset_before_first_message(report):
    offsets_by_partition = {0: [10, 11, 63, 64, 66], 1: [0, 5, 9], 2: [7, 9]}
    messages = [
        make_message(None, offset, partition_id=partition)
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    saved_offsets = _build_saved_rows(
        (0, 1, 4, True), (1, 1, 7, True), (2, 1, 0, False), (3, 1, 0, True)
    )
    columns = "partition_id first_missing last_missing missing_count unread_count"
    assert report(
        "offset_gaps", columns, topic_messages=messages, consumer_offsets=saved_offsets
    ) == [
        (0, 4, 9, 6, 6),
        (0, 12, 62, 51, 51),
        (0, 65, 65, 1, 1),
        (1, 1, 4, 4, 0),
        (1, 6, 8, 3, 2),
        (2, 8, 8, 1, 1),
    ]


def test_consumer_lag_uses_latest_commit_even_after_offset_rewind(report):
    messages = [make_message("ab", offset) for offset in range(503)] + [
        make_message(None, 9, partition_id=1)
    ]
    saved_offsets = _build_saved_rows(
        (0, 1, 400, True),
        (0, 2, 2, True),
        (0, 2, 2, True),
        (0, 3, 500, False),
        (2, 1, 8, True),
    )
    columns = "partition_id saved_offset end_offset unread_count unread_bytes oldest_unread_at catch_up_seconds"
    assert report(
        "consumer_lag", columns, topic_messages=messages, consumer_offsets=saved_offsets
    ) == [
        (0, 2, 503, 501, 1002, at(seconds=2), 2),
        (1, None, 10, 1, 0, at(seconds=9), 1),
        (2, 8, None, 0, 0, None, 0),
    ]
