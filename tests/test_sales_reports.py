"""Edge cases for the spending, product, shipping and discount reports."""

from tests.builders import INFINITY, NAN, at, item, make_landed_document
from tests.by_hand import APRIL, FEBRUARY, JANUARY, day, make_ledger


def test_spending_cube_distinguishes_subtotals_from_null_values(report):
    rows = make_ledger(
        "merchant_category account_number amount",
        ("Food", "1", 6.0),
        (None, "1", NAN),
        (None, None, 3.0),
    )
    columns = "rolled_up merchant_category transaction_count total_amount avg_amount account_count"
    by_category = [(None, 2, 3, 1.5, 1), ("Food", 1, 6, 6, 1)]
    all_categories = [(None, 3, 9, 3, 1)]
    expected = [
        (level, *row)
        for level in range(8)
        for row in (all_categories if level in (2, 3, 6, 7) else by_category)
    ]
    assert report("spending_cube", columns, stored_transactions=rows) == expected


def test_latest_valid_fx_rate_applies_until_next_valid_rate(report):
    published_rates = [
        (1, 1, 9.0),
        (1, 2, 2.0),
        (1, 2, 2.0),
        (1, 3, NAN),
        (5, 1, 0.0),
        (40, 1, 4.0),
    ]
    rates = [
        {
            "rate_date": day(day_number),
            "currency": "EUR",
            "published_at": at(hours=hour),
            "usd_per_unit": rate,
        }
        for day_number, hour, rate in published_rates
    ]
    transactions = [
        (0, "EUR"),
        (0, "USD"),
        (1, "EUR"),
        (30, "eur"),
        (39, "EUR"),
        (40, "EUR"),
    ]
    rows = make_ledger(
        "transaction_date currency",
        *[(day(day_number), currency) for day_number, currency in transactions]
    )
    columns = "month total_usd transaction_count unconverted_count"
    actual = report(
        "category_totals_in_usd", columns, stored_transactions=rows, fx_rates=rates
    )
    assert actual == [(JANUARY, 30, 4, 2), (FEBRUARY, 60, 2, 0)]


def test_monthly_growth_requires_previous_calendar_month(report):
    sales = [
        ("A  b", JANUARY, 1.0),
        ("c", JANUARY, 3.0),
        (" a\tB", FEBRUARY, 4.0),
        ("c", FEBRUARY, -1.0),
    ]
    rows = make_ledger(
        "merchant_name transaction_date amount", *sales, ("a b", APRIL, 2.0)
    )
    assert report(
        "merchant_monthly_growth",
        "merchant month market_share growth_factor",
        stored_transactions=rows,
    ) == [
        ("a b", JANUARY, 0.25, None),
        ("a b", FEBRUARY, 1, 4),
        ("a b", APRIL, 1, None),
        ("c", JANUARY, 0.75, None),
    ]


def test_lead_time_percentiles_use_nearest_rank(report):
    express = [
        ("Express", day(1), day(1 + lead_days), 2.0) for lead_days in range(-1, 11)
    ]
    others = [
        (None, day(1), None, INFINITY),
        ("Standard", day(1), day(2), 1.0),
        ("Standard", day(1), day(9), NAN),
    ]
    rows = make_ledger(
        "shipping_method transaction_date estimated_delivery shipping_cost",
        *express,
        *others
    )
    columns = "shipping_method avg_shipping_cost no_estimate_count impossible_count median_lead_days p90_lead_days"
    actual = report("shipping_method_report", columns, stored_transactions=rows)
    assert actual == [
        (None, None, 1, 0, None, None),
        ("Express", 2, 0, 1, 5, 9),
        ("Standard", 1, 0, 0, 1, 8),
    ]


def test_correction_without_items_excludes_transaction_from_feedback_report(report):
    docs = [
        make_landed_document(1, at(), transaction_items=[item(price=4.0)]),
        make_landed_document(
            2, at(), transaction_items=[item(price=None)], customer_feedback=False
        ),
        make_landed_document(
            3,
            at(),
            transaction_items=[item(price=NAN)],
            customer_feedback=None,
            discount_applied=None,
        ),
        make_landed_document(4, at()),
        make_landed_document(5, at(), number=4, transaction_items=[]),
    ]
    columns = "discount_applied transaction_count avg_basket_value answered_count feedback_rate"
    actual = report("discount_feedback_report", columns, transaction_docs=docs)
    assert actual == [(None, 1, None, 0, None), (False, 2, 4, 2, 0.5)]


def test_top_ten_products_break_ties_by_code_point(report):
    invalid_items = [item("z", 0, 99.0), item("z", 1, INFINITY), item(None, 1, 99.0)]
    docs = [
        make_landed_document(1, at(), transaction_items=[item("replaced", 1, 99.0)]),
        make_landed_document(
            2,
            at(),
            number=1,
            transaction_items=[
                *map(item, "ihgfedcbaZ"),
                item("z"),
                item("z", 2),
                *invalid_items,
            ],
        ),
    ]
    columns = "product_rank product_name revenue units_sold transaction_count"
    actual = report("top_products_by_category", columns, transaction_docs=docs)
    assert actual == [
        (1, "z", 3, 3, 1),
        *[(rank, name, 1, 1, 1) for rank, name in enumerate("Zabcdefgh", start=2)],
    ]
