"""Exact time boundaries across micro-batches and state eviction in streaming jobs."""

from datetime import datetime, timedelta

import pytest

from tallyflow.streaming.first_seen import drop_local_duplicates
from tests.builders import (
    at,
    make_document,
    item,
    make_landed_document,
    make_message,
    make_uuid,
)
from tests.comparing import collect_sorted_values
from tests.streaming import Feed

ONE_MICROSECOND = 1e-6
DAYS = [(0, "a"), (3, "b"), (40, "c")]


@pytest.fixture
def feed(spark, tmp_path):
    return lambda record_type, output_name: Feed(
        spark, tmp_path, record_type, {output_name: {}}
    )


def test_daily_window_closes_after_two_days_and_evicts_state(feed):
    def make_dated_message(number, transaction_date, received_at):
        return make_message(
            make_document(number, transaction_date=transaction_date),
            number,
            received_at=received_at,
        )

    on_time = make_dated_message(1, "2024-12-01", at())
    just_before_cutoff = make_dated_message(
        2, "2024-12-01", at(days=2, seconds=-ONE_MICROSECOND)
    )
    future_dated = make_dated_message(3, "2025-06-01", at(days=1))
    too_late = make_dated_message(4, "2024-12-01", at(days=2))
    stream = (
        feed("messages", "daily_windows")
        .land([on_time, future_dated], [just_before_cutoff, too_late])
        .run()
    )
    assert stream.read("daily_windows").isEmpty()

    stream.land([make_dated_message(5, "2024-12-03", at(days=2, hours=1))]).run()
    closed_windows = collect_sorted_values(
        stream.read("daily_windows"),
        "window_start",
        "total_amount",
        "transaction_count",
    )
    assert closed_windows == [(datetime(2024, 12, 1), 20.0, 2)]
    # The only remaining state is the deduplication entry for the open window's single transaction.
    assert [
        stream.state("daily_windows", operator_id).count() for operator_id in (0, 1)
    ] == [0, 1]


def test_duplicate_id_is_emitted_only_after_more_than_one_day_of_inactivity(feed):
    arrival_hours = {1: 0, 2: 24, 3: 48, 4: 72.001}
    first, second, third, fourth = (
        make_landed_document(doc_id, at(hours=hour), number=1)
        for doc_id, hour in arrival_hours.items()
    )
    null_id_docs = [
        make_landed_document(doc_id, at(), transaction_id=None) for doc_id in (5, 6)
    ]
    stream = (
        feed("documents", "repeat_filter")
        .land([first, *null_id_docs], [second, third], [fourth])
        .run()
    )
    assert collect_sorted_values(stream.read("repeat_filter"), "doc_id") == [1, 4, 5, 6]

    stream.land([make_landed_document(7, at(days=10))]).run()
    assert set(
        collect_sorted_values(stream.state("repeat_filter"), "key.transaction_id")
    ) == {make_uuid(7)}


def test_thirty_minute_session_gap_is_inclusive_and_state_keeps_only_open_sessions(
    feed,
):
    other_account_doc = make_landed_document(9, at(), account_number="200")
    stream = feed("documents", "sessions").land(
        [make_landed_document(1, at()), other_account_doc],
        [make_landed_document(2, at(minutes=30), number=1, merchant_name="Big Mart")],
        [
            make_landed_document(
                3, at(minutes=60, seconds=ONE_MICROSECOND), merchant_name=None
            )
        ],
    )
    count_columns = ["document_count", "transaction_count", "merchant_count"]
    assert collect_sorted_values(
        stream.run().read("sessions"),
        "account_number",
        "session_start",
        "session_end",
        *count_columns,
    ) == [
        ("100", at(), at(minutes=30), 2, 1, 2),
        (
            "100",
            at(minutes=60, seconds=ONE_MICROSECOND),
            at(minutes=60, seconds=ONE_MICROSECOND),
            1,
            1,
            0,
        ),
        ("200", at(), at(), 1, 1, 1),
    ]
    assert collect_sorted_values(
        stream.job("sessions").open_sessions.read(), "session_start"
    ) == [at(minutes=60, seconds=ONE_MICROSECOND)]


def test_dormancy_is_detected_without_account_events_and_ends_when_activity_resumes(
    feed,
):
    def run_and_collect_dormant_periods():
        return collect_sorted_values(
            stream.run().read("dormant_accounts"), "last_seen_at", "resumed_at"
        )

    stream = feed("documents", "dormant_accounts")
    stream.land(
        [make_landed_document(1, at())],
        [make_landed_document(2, at(days=14), account_number=None)],
    )
    assert run_and_collect_dormant_periods() == []
    stream.land(
        [
            make_landed_document(
                3, at(days=14, seconds=ONE_MICROSECOND), account_number=None
            )
        ]
    )
    assert run_and_collect_dormant_periods() == [(at(), None)]
    stream.land([make_landed_document(4, at(days=20))])
    assert run_and_collect_dormant_periods() == [(at(), at(days=20))]


def test_outflow_matches_within_one_hour_after_deposit_inclusive(feed):
    too_early = make_landed_document(1, at(seconds=-ONE_MICROSECOND))
    simultaneous = make_landed_document(2, at())
    deposit = make_landed_document(3, at(), transaction_type="deposit")
    later_outflows = [
        make_landed_document(4, at(hours=1)),
        make_landed_document(5, at(hours=1), number=4),
        make_landed_document(6, at(hours=1, seconds=ONE_MICROSECOND)),
    ]
    stream = (
        feed("documents", "deposit_outflow_pairs")
        .land([too_early, simultaneous], [deposit], later_outflows)
        .run()
    )
    assert collect_sorted_values(
        stream.read("deposit_outflow_pairs"), "outflow_id"
    ) == [make_uuid(2), make_uuid(4)]


def test_velocity_alerts_ignore_duplicates_and_evict_expired_windows(feed):
    docs_with_duplicate = [
        make_landed_document(doc_id, at(minutes=doc_id), number=min(doc_id, 3))
        for doc_id in (1, 2, 3, 4)
    ]
    stream = feed("documents", "velocity_alerts").land(docs_with_duplicate).run()
    assert stream.read("velocity_alerts").isEmpty()

    stream.land(
        [
            make_landed_document(5, at(minutes=9), location="Birch"),
            make_landed_document(6, at(minutes=10)),
            make_landed_document(7, at(days=1)),
        ]
    ).run()
    actual = collect_sorted_values(
        stream.read("velocity_alerts"),
        "window_start",
        "transaction_count",
        "location_count",
    )
    assert actual == [(at(), 4, 2)]
    assert sorted(
        stream.state("velocity_alerts", operator_id).count() for operator_id in (0, 1)
    ) == [2, 4]


def test_expired_traffic_windows_remain_in_table_after_state_eviction(feed):
    batches = [[make_message(None, 0, received_at=at(hours=hour))] for hour in (0, 5)]
    stream = feed("messages", "traffic_windows").land(*batches).run()
    assert collect_sorted_values(
        stream.read("traffic_windows"), "unreadable_count", "total_amount"
    ) == [(1, None), (1, None)]
    assert stream.state("traffic_windows").count() == 1


def test_lagging_partition_does_not_overwrite_newer_row(feed):
    newer = make_message(make_document(amount=2.0), 0, received_at=at(hours=1))
    older = make_message(make_document(amount=1.0), 0, partition_id=1)
    stream = (
        feed("messages", "table")
        .land([newer], [older, make_message(make_document(transaction_id="abc"), 1)])
        .run()
    )
    assert collect_sorted_values(stream.read("table"), "amount") == [2.0]
    assert collect_sorted_values(stream.job("table").rejects(), "transaction_id") == [
        "abc"
    ]


def test_bounded_state_drops_recent_duplicates_and_evicts_old_transactions(
    spark, tmp_path
):
    arrivals = [(1, 23), (1, 47), (2, 120), (1, 200)]
    batches = [
        [make_message(make_document(number), hour, received_at=at(hours=hour))]
        for number, hour in arrivals
    ]
    outputs = dict.fromkeys(
        ["category_totals", "running_totals"], {"remember": timedelta(days=1)}
    )
    stream = Feed(spark, tmp_path, "messages", outputs).land(*batches[:2]).run()
    assert collect_sorted_values(
        stream.read("category_totals"), "transaction_count"
    ) == [1]

    stream.land(batches[2]).run().land(batches[3]).run()
    assert collect_sorted_values(
        stream.read("category_totals"), "transaction_count"
    ) == [3]
    assert collect_sorted_values(
        stream.read("running_totals"), "log_offset", "running_count"
    ) == [(23, 1), (120, 2), (200, 3)]
    # Only the last message's two windows remain in state.
    assert stream.state("category_totals").count() == 2


def test_basket_table_aggregates_messages_days_apart_without_state_store(
    feed, tmp_path
):
    batches = [
        [
            make_message(
                make_document(transaction_items=[item(name)]),
                day,
                received_at=at(days=day),
            )
        ]
        for day, name in DAYS
    ]
    stream = feed("messages", "basket_table").land(*batches).run()
    assert collect_sorted_values(
        stream.read("basket_table"), "products_list", "total_quantity_bought"
    ) == [("a,b,c", 3)]
    assert not list(tmp_path.glob("checkpoints/*/progress/state"))


def test_running_totals_distinguish_large_offsets_and_propagate_non_finite_values(feed):
    records = [
        (0, 2**48 + 5, 1.0),
        (1, 5, 2.0),
        (1, 6, "Infinity"),
        (1, 7, "-Infinity"),
        (1, 8, 1.0),
    ]
    messages = [
        make_message(
            make_document(index, amount=amount),
            partition_id=partition,
            log_offset=offset,
        )
        for index, (partition, offset, amount) in enumerate(records)
    ]
    totals_df = (
        feed("messages", "running_totals")
        .land(messages[:3], messages[3:4], messages[4:])
        .run()
        .read("running_totals")
    )
    actual = collect_sorted_values(
        totals_df, "partition_id", "log_offset", "running_total"
    )
    assert [row[:2] for row in actual] == [record[:2] for record in records]
    assert [str(total) for *_, total in actual] == ["1.0", "3.0", "inf", "nan", "nan"]


def test_drop_local_duplicates_keeps_distinct_rows_per_partition(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    assert collect_sorted_values(drop_local_duplicates(df), "key") == [None] * 3 + [
        key for key in range(30_000) if key % 3
    ]
