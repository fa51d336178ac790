"""Sketch estimates stay within their error bounds on tables too large for exact results."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tallyflow.plans.sales import estimates
from tests.builders import (
    INFINITY,
    NAN,
    make_document,
    item,
    make_messages,
    write_tables,
)
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def large_tables():
    """Synthetic transactions with edge-case values, many ties, and more products and accounts than a sketch can hold."""
    rng = random.Random(0)
    stored_rows = [
        {
            "account_number": (
                rng.choice(["hot", "", None])
                if i % 3 == 0
                else str(rng.randrange(10**6))
            ),
            "transaction_date": date(2024, 1, 1)
            + timedelta(days=rng.choice([0, 1, 29, 30, 31, 90])),
            "merchant_category": rng.choice(["Food"] * 20 + [None]),
            "currency": rng.choice(["USD"] * 200 + [None]),
            "amount": (
                rng.choice([10.0, NAN, INFINITY, None])
                if i % 4 == 0
                else rng.gauss(50, 40)
            ),
        }
        for i in range(90_000)
    ]
    line_counts = {
        "staple": 20_000,
        "just in": 301,
        "": 400,
        "just out": 239,
        None: 5_000,
    }
    names = [name for name, count in line_counts.items() for _ in range(count)]
    names += [f"rare {i}" for i in range(65_000 - len(names))]
    rng.shuffle(names)
    baskets = [
        [item(name) for name in names[start : start + 100]]
        for start in range(0, len(names), 100)
    ]
    untyped_doc = make_document(
        transaction_type=None, transaction_items=[item("untyped")] * 1_000
    )
    docs = [make_document(transaction_items=basket) for basket in baskets]
    return {
        "stored_transactions": stored_rows,
        "topic_messages": make_messages(*docs, untyped_doc, "{"),
    }, Counter(names)


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory, large_tables):
    return write_tables(tmp_path_factory.mktemp("large"), **large_tables[0])


def test_active_accounts_are_within_five_percent(spark, large_tables, large_dir):
    accounts = defaultdict(list)
    for row in large_tables[0]["stored_transactions"]:
        if row["account_number"] is not None:
            accounts[row["merchant_category"], row["transaction_date"]].append(
                row["account_number"]
            )

    actual = collect_rows(estimates.approx_active_accounts(spark, large_dir))
    assert len(actual) == len(accounts)
    for row in actual:
        daily_accounts = [
            accounts[
                row["merchant_category"], row["transaction_date"] - timedelta(days=n)
            ]
            for n in range(30)
        ]
        assert row["transaction_count"] == len(daily_accounts[0])
        assert row["daily_accounts"] == pytest.approx(
            len(set(daily_accounts[0])), rel=0.05
        )
        assert row["accounts_30d"] == pytest.approx(
            len(set().union(*daily_accounts)), rel=0.05
        )


def test_quantiles_are_observed_amounts_within_rank_error_bound(
    spark, large_tables, large_dir
):
    amounts = defaultdict(list)
    for row in large_tables[0]["stored_transactions"]:
        if row["amount"] is not None and math.isfinite(row["amount"]):
            amounts[row["merchant_category"], row["currency"]].append(row["amount"])

    actual = collect_rows(estimates.approx_amount_quantiles(spark, large_dir))
    assert len(actual) == len(amounts)
    for row in actual:
        group = sorted(amounts[row["merchant_category"], row["currency"]])
        assert (row["transaction_count"], row["min_amount"], row["max_amount"]) == (
            len(group),
            group[0],
            group[-1],
        )
        for percentile in (50, 90, 99):
            low_rank, high_rank = (
                search(group, row[f"p{percentile}"])
                for search in (bisect.bisect_left, bisect.bisect_right)
            )
            tolerance = 0.002 * len(group) + 1
            assert (
                low_rank < high_rank
                and low_rank - tolerance
                <= percentile / 100 * len(group)
                <= high_rank + tolerance
            )


def test_frequent_products_exclude_those_just_below_threshold(
    spark, large_tables, large_dir
):
    line_counts = large_tables[1]
    actual = collect_rows(estimates.approx_frequent_products(spark, large_dir))
    assert {row["product_name"] for row in actual} == {"staple", "just in", ""}
    for row in actual:
        assert row["total_lines"] == 60_000
        assert row["estimated_lines"] == pytest.approx(
            line_counts[row["product_name"]], abs=60
        )
