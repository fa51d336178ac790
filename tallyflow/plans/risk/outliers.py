"""Outlier detection on transaction amounts, based on each account's history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, try_divide, var_pop

from tallyflow.functions.money import is_positive
from tallyflow.operators.joins import null_safe_join
from tallyflow.sources.tables import read_table

_LEDGER_KEY = ["account_number", "currency"]
_LEDGER_DAY_KEY = [*_LEDGER_KEY, "transaction_date"]
_ROUNDING_TOLERANCE = 1e-12


def unusual_amounts(
    spark: SparkSession, data_dir: str, min_history: int = 5, min_z_score: float = 3.0
) -> DataFrame:
    """Find transactions with a z-score above ``min_z_score`` against prior days for the same account and currency."""
    payments = (
        read_table(spark, data_dir, "stored_transactions")
        .filter("account_number IS NOT NULL AND transaction_date IS NOT NULL")
        .filter(is_positive("amount"))
        .select("transaction_id", *_LEDGER_DAY_KEY, "amount")
    )

    def z_score(amount_col: str) -> Column:
        return try_divide(col(amount_col) - col("history_mean"), "history_stddev")

    # Prevent rounding error from flagging a score that exactly equals min_z_score.
    threshold = min_z_score + _ROUNDING_TOLERANCE
    # Only the few days whose maximum amount is an outlier are joined back to their transactions.
    outlier_days = _compute_daily_history_stats(payments).filter(
        (col("history_count") >= min_history)
        & col("history_varies")
        & (z_score("highest") > threshold)
    )
    return (
        null_safe_join(payments, outlier_days, _LEDGER_DAY_KEY)
        .withColumn("z_score", z_score("amount"))
        .filter(col("z_score") > threshold)
        .select(
            "transaction_id",
            *_LEDGER_KEY,
            "amount",
            "history_count",
            "history_mean",
            "history_stddev",
            "z_score",
        )
    )


def _compute_daily_history_stats(payments: DataFrame) -> DataFrame:
    """Compute each active day's ``highest`` amount and the count, mean and sample stddev of all prior days' amounts.

    The statistics are pooled from daily moments. Centering on the first day's mean avoids catastrophic
    cancellation when computing the variance.
    """
    daily_stats = payments.groupBy(*_LEDGER_DAY_KEY).agg(
        count("*").alias("entries"),
        avg("amount").alias("mean"),
        var_pop("amount").alias("variance"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
    )
    by_day = Window.partitionBy(*_LEDGER_KEY).orderBy("transaction_date")
    prior_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    centered_mean = col("mean") - col("origin")
    history_aggs = {
        "history_count": F.sum("entries").over(prior_days),
        "offsets": F.sum(col("entries") * centered_mean).over(prior_days),
        "squares": F.sum(
            col("entries") * (col("variance") + centered_mean * centered_mean)
        ).over(prior_days),
        "history_varies": F.min("lowest").over(prior_days)
        < F.max("highest").over(prior_days),
    }
    variance_sql = (
        "try_divide(squares - offsets * offsets / history_count, history_count - 1)"
    )
    return (
        daily_stats.withColumn("origin", first("mean").over(by_day))
        .withColumns(history_aggs)
        .selectExpr(
            *_LEDGER_DAY_KEY,
            "highest",
            "history_varies",
            "history_count",
            "origin + offsets / history_count AS history_mean",
            f"sqrt(greatest(0, {variance_sql})) AS history_stddev",
        )
    )
