"""A small synthetic dataset covering all input tables, with deliberately malformed and edge-case values.

Values are drawn from short lists to force frequent key collisions, and timestamps are coarse-grained so that
ties and exact boundaries are common. The data is skewed: one account has a third of all rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from typing import Any

from tallyflow import schemas
from tests.builders import (
    INFINITY,
    NAN,
    at,
    make_document,
    item,
    make_landed_document,
    make_message,
    make_shipping,
    make_stored_row,
    make_uuid,
)

HOT_ACCOUNT = "7"
_ACCOUNTS = [str(number) for number in range(8, 20)]
_PRODUCTS = [
    "tea",
    "jam",
    "nuts",
    "oil",
    "rye",
    "salt, coarse",
    'the "best"',
    "Tea",
    "th\u00e9",
    "the\u0301",
    "",
]
_ADDRESSES = [f"{number} Mill Lane\nAlder" for number in range(40)]
_EDGE_CASE_ADDRESSES = [
    " 1  MILL lane\r\nalder ",
    "",
    " ",
    'back\\slash, "quoted"',
    "\U0001f3e0",
    "\\",
    "\r",
    "#1",
]
_FIELDS_CHANGED_IN_DUPLICATES = [
    [],
    [],
    ["transaction_items"],
    ["account_number", "merchant_category"],
    ["amount"],
    ["transaction_id", "transaction_type"],
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"   ",
    b"not json",
    b"\xff\xfe",
    b"[]",
    b"null",
    b"42",
    b'{"amount": 1',
    b"{}",
]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        return {
            "topic_messages": self._topic_messages(),
            "consumer_offsets": self._consumer_offsets(),
            "transaction_docs": self._transaction_docs(),
            "stored_transactions": self._stored_transactions(),
            "summary_changes": self._summary_changes(),
            "fx_rates": self._fx_rates(),
            **self._outbox(),
            "fraud_reports": self._fraud_reports(),
        }

    def _pick(self, typical_values: list, edge_cases: list | None = None) -> Any:
        """Return a typical value most of the time, otherwise an edge case or null."""
        return self._random.choice(
            typical_values
            if self._random.random() < 0.85
            else [None, *(edge_cases or [])]
        )

    def _payment(self) -> dict:
        pick = self._pick
        return {
            "account_number": (
                HOT_ACCOUNT
                if self._random.random() < 1 / 3
                else pick(_ACCOUNTS, ["", " 7"])
            ),
            "account_holder": pick(["Sam Example"], ["sam  EXAMPLE", "Kim Sample", ""]),
            "transaction_type": pick(schemas.TRANSACTION_TYPES, ["", "Deposit"]),
            "amount": pick([10.0, 10.0, 0.1, 19.99], [NAN, 0.0, -0.0, -5.5, 9_000.01]),
            "currency": pick(["USD", "USD", "EUR"], ["GBP", "usd", "XXX", ""]),
            "merchant_name": pick(
                ["Corner Shop", "Big Mart"], [" corner\tSHOP", "", "7", *"abcdefghijkl"]
            ),
            "merchant_category": pick(schemas.MERCHANT_CATEGORIES, ["food", ""]),
            "location": pick(
                ["Alder", "Birch", "Cedar"], [" ALDER ", "", " ", "Dunes", "Elm"]
            ),
            "balance_after_transaction": pick(
                [1000.0, 990.0, 1010.0], [NAN, -INFINITY, -3.25]
            ),
            "customer_feedback": pick([True, False]),
            "discount_applied": pick([True, False]),
        }

    def _item(self) -> dict:
        quantity = self._pick([1, 2, 3], [0, -1, 2_000_000_000])
        return item(
            self._pick(_PRODUCTS),
            quantity,
            self._pick([0.1, 5.0, 19.99], [0.0, -2.5, NAN]),
        )

    def _shipping(self) -> dict:
        return make_shipping(
            address=self._pick(_ADDRESSES, _EDGE_CASE_ADDRESSES),
            shipping_method=self._pick(schemas.SHIPPING_METHODS, ["", "express"]),
            shipping_cost=self._pick([5.0, 4.99], [NAN, INFINITY]),
            estimated_delivery=self._pick(["2024-12-04"], ["2024-02-30", "soon", ""]),
            tracking_number=self._pick(
                [make_uuid(0)], [make_uuid(0).upper(), "T-1", ""]
            ),
        )

    def _document(self, received_at: datetime) -> dict:
        number = self._random.randrange(600)
        day = received_at.date() - timedelta(
            days=self._random.choice([0, 0, 0, 0, 1, 1, 2, 9, -1])
        )
        items = [self._item() for _ in range(self._random.randint(1, 4))]
        return make_document(
            transaction_id=self._pick(
                [make_uuid(number)],
                [make_uuid(number).upper(), f" {make_uuid(number)}", "abc", ""],
            ),
            transaction_date=self._pick(
                [day.isoformat()], ["2024-02-30", "2024-1-5", f"{day} 10:00", ""]
            ),
            transaction_items=self._pick([items], [[], [None], [None, *items]]),
            shipping_info=self._pick([self._shipping()]),
            **self._payment(),
        )

    def _arrivals(self, count: int) -> list[datetime]:
        """Generate bursty arrival timestamps, with ties and with gaps at and just above the jobs' time thresholds."""
        short_gaps = [0, 0, 0, 0, 0, 0, 1, 1, 1, 1, 5, 5, 10, 30, 31, 60]
        long_gaps = [24 * 60, 24 * 60 + 1, 3 * 24 * 60, 14 * 24 * 60]
        minutes, timestamps = -20 * 24 * 60, []
        for _ in range(count):
            minutes += self._random.choice(
                short_gaps if self._random.random() < 0.96 else long_gaps
            )
            timestamps.append(at(minutes=minutes))
        return timestamps

    def _deliveries(self, count: int) -> list[tuple[datetime, dict]]:
        """Generate timestamped documents, many of them exact duplicates or duplicates with some fields changed."""
        deliveries: list[tuple[datetime, dict]] = []
        for received_at in self._arrivals(count):
            document = self._document(received_at)
            if deliveries and self._random.random() < 0.4:
                _, original = self._random.choice(
                    deliveries[-self._random.choice([3, 30, count]) :]
                )
                changed_fields = self._random.choice(_FIELDS_CHANGED_IN_DUPLICATES)
                document = original | {name: document[name] for name in changed_fields}
            deliveries.append((received_at, document))
        return deliveries

    def _encoded(self, document: dict) -> bytes | None:
        payload = json.dumps(document)
        mistyped_fields = {
            "amount": "1.25",
            "discount_applied": "true",
            "shipping_info": 3,
            "transaction_items": {},
        }
        invalid_item = {
            "quantity": self._random.choice([2.5, "3", 10**12]),
            "colour": "red",
            "unit_price": "NaN",
        }
        edge_cases = [
            payload[: len(payload) // 2],
            f"[{payload}]",
            f"\n {payload} and more",
            json.dumps(
                document | dict([self._random.choice(list(mistyped_fields.items()))])
            ),
            json.dumps(
                document
                | {"transaction_items": [item() | invalid_item, 5, invalid_item]}
            ),
            json.dumps(
                document
                | {"Amount": 1, "note": None, "shipping_info": {"carrier": {"deep": 1}}}
            ),
            json.dumps(
                {name: value for name, value in document.items() if value is not None}
                | {"account_number": 7}
            ),
            '{"currency": "GBP", ' + payload[1:],
        ]
        if self._random.random() < 0.05:
            return self._random.choice(_MALFORMED_PAYLOADS)
        return (
            self._random.choice(edge_cases) if self._random.random() < 0.2 else payload
        ).encode()

    def _topic_messages(self) -> list[dict]:
        offsets = {0: 0, 1: 1000, 2: 60, 3: 2**40}
        rows = []
        for received_at, document in self._deliveries(400):
            partition = self._random.choice([0, 0, 1, 2, 3])
            offsets[partition] += self._pick([1], [2, 70]) or 1
            metadata = {
                "partition_id": partition,
                "received_at": received_at,
                "topic": "payments",
            }
            metadata["message_key"] = [None, "", HOT_ACCOUNT][len(rows) % 3]
            rows.append(
                make_message(
                    self._encoded(document), log_offset=offsets[partition], **metadata
                )
            )
        return self._shuffled(rows)

    def _consumer_offsets(self) -> list[dict]:
        # One case per partition: a rewind followed by an uncommitted batch, an offset before the earliest message,
        # no committed offset, and an empty partition.
        checkpoints = [
            (0, 1, 300, True),
            (0, 2, 90, True),
            (0, 3, 400, False),
            (1, 1, 5, True),
            (2, 1, 99, False),
        ]
        return [
            {
                "partition_id": partition,
                "saved_at": at(hours=hour),
                "next_offset": offset,
                "is_committed": committed,
            }
            for partition, hour, offset, committed in [
                *checkpoints,
                *checkpoints[:2],
                (9, 1, 4, True),
            ]
        ]

    def _transaction_docs(self) -> list[dict]:
        deliveries = self._deliveries(500)
        doc_ids = self._shuffled(list(range(len(deliveries))))
        rows = [
            {"doc_id": doc_id, "received_at": ts} | document
            for doc_id, (ts, document) in zip(doc_ids, deliveries)
        ]
        large_basket = [item(f"rare {number}") for number in range(40)] + [
            item(name) for name in _PRODUCTS[:3]
        ]
        rows.append(
            rows[0]
            | {
                "doc_id": 999,
                "transaction_id": make_uuid(999),
                "transaction_items": large_basket,
            }
        )
        return self._shuffled(rows) + self._passing_through()

    def _passing_through(self) -> list[dict]:
        """Generate deposits and equal outflows that are simultaneous, exactly an hour apart, or just over an hour."""
        transactions = [
            (0, "transfer"),
            (0, "deposit"),
            (30, "deposit"),
            (60, "withdrawal"),
            (61, "transfer"),
        ]
        return [
            make_landed_document(
                1_000 + i,
                at(minutes=minute),
                account_number="20",
                transaction_type=transaction_type,
            )
            for i, (minute, transaction_type) in enumerate(transactions)
        ]

    def _stored_transactions(self) -> list[dict]:
        return (
            [self._stored(number) for number in range(100, 700)]
            + self._subscriptions()
            + self._sudden_spending()
        )

    def _stored(self, number: int) -> dict:
        day = date(2024, 1, 1) + timedelta(
            days=self._random.choice([0, 1, 6, 7, 29, 30, 31, 59, 60, 182, 300, 301])
        )
        shipping = self._shipping()
        return make_stored_row(
            number,
            transaction_date=self._pick([day]),
            estimated_delivery=self._pick(
                [day + timedelta(days=self._random.randint(-1, 9))]
            ),
            shipping_address=(
                shipping["address"]
                if self._random.random() < 0.1
                else self._pick([""], _EDGE_CASE_ADDRESSES)
            ),
            shipping_method=shipping["shipping_method"],
            shipping_cost=shipping["shipping_cost"],
            total_price_spent=self._pick([5.0, 15.0], [NAN, 4.995]),
            total_quantity_bought=self._pick([1, 3], [0, -1, 2_000_000_000]),
            written_at=at(hours=-self._random.randrange(3)),
            **self._payment(),
        )

    def _subscriptions(self) -> list[dict]:
        days = [0, 28, 28, 60, 93, 121, 150, 177]
        return [
            make_stored_row(
                800 + i,
                amount=7.77,
                currency=None,
                transaction_date=date(2024, 1, 1) + timedelta(days=day),
            )
            for i, day in enumerate(days)
        ]

    def _sudden_spending(self) -> list[dict]:
        """Generate outlier amounts after three histories: minimum length, one row too short, and zero variance."""
        histories = {
            "20": [9.0, 10.0, 11.0, 10.0, 10.0],
            "21": [9.0, 10.0, 11.0, 10.0],
            "22": [0.1] * 6,
        }
        return [
            make_stored_row(
                int(account) * 100 + i,
                account_number=account,
                amount=amount,
                transaction_date=date(2024, 3, day),
            )
            for account, history in histories.items()
            for i, (day, amount) in enumerate(
                [*enumerate(history, start=1), (20, 500.0), (20, 40.0), (20, 12.0)]
            )
        ]

    def _summary_changes(self) -> list[dict]:
        versions: dict[tuple[int, int], dict] = {}
        for epoch in sorted(self._random.choices(range(40), k=200)):
            number = (
                100
                if self._random.random() < 1 / 3
                else self._random.randrange(80, 130)
            )
            history = [
                row
                for (_, other_number), row in versions.items()
                if other_number == number
            ]
            row = (
                self._random.choice(history[-2:])
                if history and self._random.random() < 0.4
                else self._stored(number)
            )
            versions[epoch, number] = row | {
                "epoch_id": epoch,
                "written_at": at(hours=-epoch),
            }
        rows = list(versions.values())
        return self._shuffled(rows + rows[:30])

    def _fx_rates(self) -> list[dict]:
        rows = [
            {
                "rate_date": date(2024, 1, 2) + timedelta(days=day),
                "currency": currency,
                "published_at": at(hours=hour),
                "usd_per_unit": self._pick(
                    [1.1, 1.25, 0.9], [NAN, 0.0, -1.0, INFINITY]
                ),
            }
            for day in (0, 6, 30, 200, 400)
            for currency in ("EUR", "GBP", "USD")
            for hour in (1, 2)
        ]
        return rows + rows[:5]

    def _fraud_reports(self) -> list[dict]:
        rows = [
            {
                "report_id": report_id - 200,
                "transaction_id": self._pick(
                    [make_uuid(number)], [make_uuid(number).upper(), "ABC", ""]
                ),
                "reported_at": at(days=self._random.randint(-1, 1)),
                "verdict": self._pick(["fraud", "cleared"], ["Fraud", ""]),
            }
            for report_id, number in enumerate(self._random.choices(range(400), k=800))
        ]
        return self._shuffled(rows + rows[:40])

    def _outbox(self) -> dict[str, list[dict]]:
        transaction_ids = [make_uuid(number) for number in range(50)] + [
            make_uuid(50).upper(),
            "abc",
            "",
        ]
        transactions = [
            self._payment()
            | {
                "transaction_id": transaction_id,
                "account_number": self._pick([7, 9_999_999_999], [0, -1]),
                "transaction_date": self._pick(
                    [date(2024, 12, 24)], [date(1999, 1, 1)]
                ),
            }
            for transaction_id in transaction_ids[3:]
        ]
        items = [
            self._item() | {"transaction_id": transaction_id, "line_no": line_no}
            for transaction_id in transaction_ids
            for line_no in self._random.sample(
                [-1, 1, 2, 10], self._random.randint(0, 4)
            )
        ]
        shipments = [
            self._shipping()
            | {
                "transaction_id": transaction_id,
                "estimated_delivery": self._pick([date(2025, 1, 2)]),
            }
            for transaction_id in self._random.sample(transaction_ids, 45)
        ]
        return {
            "outbox_transactions": transactions,
            "outbox_items": self._shuffled(items + items[:20]),
            "outbox_shipments": self._shuffled(shipments + shipments[:10]),
        }

    def _shuffled(self, rows: list) -> list:
        return self._random.sample(rows, len(rows))
