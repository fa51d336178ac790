"""Money arithmetic that is exact and independent of summation order.

Amounts are stored as doubles and converted to cents, still as doubles, for arithmetic. Integer values
add exactly up to 2**53 cents, so totals are the same under any partitioning or batching. Unlike
a cast to decimal, this preserves fractional cents, propagates NaN and infinity, and cannot overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, nanvl, rint, when

from tallyflow.functions.columns import ColumnOrName, as_column

INFINITY = float("inf")


def is_finite(value: ColumnOrName) -> Column:
    """True for ordinary numbers, false for NaN and the infinities, null for null."""
    return F.abs(value) < INFINITY


def is_positive(value: ColumnOrName) -> Column:
    """Return true for finite numbers greater than zero."""
    return is_finite(value) & (as_column(value) > 0)


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null and NaN with 0."""
    zero = lit(0.0)
    return coalesce(nanvl(value, zero), zero)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents. The result is an exact integer if the amount has at most two decimal places."""
    amount = as_column(amount)
    cents = amount * 100
    rounded_cents = rint(cents)
    return when(rounded_cents / 100 == amount, rounded_cents).otherwise(cents)


def to_whole_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents, rounding half away from zero."""
    amount = as_column(amount)
    rounded_cents = rint(amount * 100)
    return when(rounded_cents / 100 == amount, rounded_cents).otherwise(
        rint(F.round(amount, 2) * 100)
    )


def from_cents(cents: ColumnOrName) -> Column:
    return as_column(cents) / 100


def from_cents_rounded(cents: ColumnOrName) -> Column:
    """Convert cents to an amount, rounded to the nearest cent."""
    return from_cents(F.round(cents))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of the amounts."""
    return from_cents(F.sum(to_cents(amount)))


def money_mean(amount: ColumnOrName) -> Column:
    """Aggregate function: return the mean of the amounts, computed from their exact sum."""
    return from_cents(avg(to_cents(amount)))
