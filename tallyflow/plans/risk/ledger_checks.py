"""Reconciliation checks on stored transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from tallyflow.functions.money import (
    finite_or_null,
    from_cents,
    is_finite,
    is_positive,
    or_zero,
    to_whole_cents,
)
from tallyflow.functions.text import normalize
from tallyflow.operators.joins import null_safe_join
from tallyflow.operators.ordered import ordered_window, previous_row
from tallyflow.schemas import LEDGER_ORDER
from tallyflow.sources.tables import read_table


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that duplicate an earlier one under a different transaction id, each with the original's id.

    Charges match on account, date, amount, currency, type and merchant name (normalized for case and whitespace).
    """
    charge_key = [
        "account_number",
        "merchant",
        "transaction_date",
        "amount",
        "currency",
        "transaction_type",
    ]
    charges = (
        read_table(spark, data_dir, "stored_transactions")
        .filter(
            "account_number IS NOT NULL AND merchant_name IS NOT NULL AND transaction_date IS NOT NULL"
        )
        .filter(is_positive("amount"))
        .withColumn("merchant", normalize("merchant_name"))
    )
    duplicate_groups = (
        charges.groupBy(*charge_key)
        .agg(
            F.min(struct("written_at", "transaction_id")).alias("original"),
            count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        null_safe_join(charges, duplicate_groups, charge_key)
        .filter("transaction_id <> original.transaction_id")
        .select(
            "transaction_id",
            col("original.transaction_id").alias("original_transaction_id"),
            "account_number",
            "merchant_name",
            "transaction_date",
            "amount",
            "group_size",
        )
    )


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose balance does not reconcile with the previous one, a sign of lost or altered messages.

    Balances are tracked per account and currency. A deposit should add its amount; any other type should subtract it.
    """
    ledger_key = ["account_number", "currency"]
    balance_col = "balance_after_transaction"
    sign = when(col("transaction_type") == "deposit", 1).otherwise(-1)
    entries = (
        read_table(spark, data_dir, "stored_transactions")
        .filter("account_number IS NOT NULL AND transaction_date IS NOT NULL")
        .filter(is_finite("amount") & is_finite(balance_col))
        .select(
            *ledger_key,
            *LEDGER_ORDER,
            balance_col,
            (sign * to_whole_cents("amount")).alias("moved_cents"),
        )
    )
    expected_cents = to_whole_cents(f"before.{balance_col}") + col("moved_cents")
    return (
        ordered_window(
            entries,
            ledger_key,
            LEDGER_ORDER,
            before=previous_row("transaction_id", balance_col),
        )
        .select(
            "transaction_id",
            *ledger_key,
            col("before.transaction_id").alias("previous_transaction_id"),
            col(f"before.{balance_col}").alias("previous_balance"),
            from_cents(expected_cents).alias("expected_balance"),
            balance_col,
            from_cents(to_whole_cents(balance_col) - expected_cents).alias(
                "difference"
            ),
        )
        .filter("difference <> 0")
    )


def amount_basket_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions charged more than the item total plus shipping, or less with no discount applied."""
    expected_cents = to_whole_cents("total_price_spent") + to_whole_cents(
        or_zero(finite_or_null("shipping_cost"))
    )
    gap = to_whole_cents("amount") - expected_cents
    finding = when(gap > 0, "overcharged").when(
        (gap < 0) & expr("discount_applied IS NOT TRUE"), "undercharged"
    )
    return (
        read_table(spark, data_dir, "stored_transactions")
        .filter(is_finite("amount") & is_finite("total_price_spent"))
        .select(
            "transaction_id",
            "merchant_name",
            "currency",
            "amount",
            from_cents(expected_cents).alias("expected_amount"),
            from_cents(gap).alias("gap"),
            finding.alias("finding"),
        )
        .filter("finding IS NOT NULL")
    )
