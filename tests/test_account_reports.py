"""Edge-case tests for the account statement and account activity reports."""

from itertools import accumulate

from tests.builders import NAN
from tests.by_hand import FEBRUARY, JANUARY, MARCH, day, make_ledger


def test_statement_groups_by_exact_type_and_forward_fills_balance(report):
    rows = make_ledger(
        "transaction_date transaction_type amount balance_after_transaction",
        (day(0), "deposit", 5.0, 105.0),
        (day(30), "transfer", 1.0, 104.0),
        (day(30), "Deposit", 2.0, NAN),
        (day(60), "withdrawal", NAN, None),
    )
    columns = "month deposits withdrawals transfers other_amount transaction_count closing_balance"
    actual = report("account_monthly_statement", columns, stored_transactions=rows)
    assert actual == [(JANUARY, 5, 0, 1, 2, 3, 104), (MARCH, 0, 0, 0, 0, 1, 104)]


def test_rolling_windows_include_6_and_29_preceding_days(report):
    rows = make_ledger(
        "transaction_date amount",
        *[(day(offset), 2.0**i) for i, offset in enumerate([0, 6, 7, 29, 30])]
    )
    columns = "day_amount amount_7d amount_30d count_7d count_30d"
    actual = report("account_rolling_totals", columns, stored_transactions=rows)
    assert actual == [
        (1, 1, 1, 1, 1),
        (2, 3, 3, 2, 2),
        (4, 6, 7, 2, 3),
        (8, 8, 15, 1, 4),
        (16, 24, 30, 2, 4),
    ]


def test_daily_balance_is_forward_filled_to_latest_date_across_accounts(report):
    rows = make_ledger(
        "account_number transaction_date balance_after_transaction",
        ("1", day(27), -50.0),
        ("1", day(27), 100.0),
        ("1", day(30), 20.0),
        ("2", day(61), 7.0),
        ("2", day(90), NAN),
    )
    columns = "account_number month day_count average_balance lowest_balance"
    assert report("average_daily_balance", columns, stored_transactions=rows) == [
        ("1", JANUARY, 4, 80, 20),
        ("1", FEBRUARY, 29, 20, 20),
        ("1", MARCH, 2, 20, 20),
        ("2", MARCH, 1, 7, 7),
    ]


def test_cohort_retention_includes_inactive_months(report):
    activity = [("1", day(0)), ("2", day(30)), ("1", MARCH), ("1", MARCH), ("3", MARCH)]
    rows = make_ledger("account_number transaction_date", *activity)
    columns = "cohort_month months_since cohort_size active_accounts retention"
    actual = report("account_cohort_retention", columns, stored_transactions=rows)
    assert actual == [
        (JANUARY, 0, 2, 2, 1),
        (JANUARY, 1, 2, 0, 0),
        (JANUARY, 2, 2, 1, 0.5),
        (MARCH, 0, 1, 1, 1),
    ]


def test_recurring_payments_require_intervals_of_28_to_32_days(report):
    day_offsets = accumulate([0, 28, 0, 32, 33, 30, 27, 30, 31, 30])
    rows = make_ledger("transaction_date", *[(day(offset),) for offset in day_offsets])
    actual = report(
        "recurring_payments",
        "first_date last_date payment_count",
        stored_transactions=rows,
    )
    assert actual == [(day(0), day(60), 3), (day(150), day(241), 4)]
