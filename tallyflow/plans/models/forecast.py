"""Daily transaction volume forecasting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from tallyflow.schemas import MERCHANT_CATEGORIES
from tallyflow.sources.tables import read_table
from tallyflow.storage import materialize

# Training uses the full history, but each day's weight decays exponentially with this half-life.
_HALF_LIFE_DAYS = 364


def forecast_category_volume(
    spark: SparkSession, data_dir: str, start: date = date(2024, 11, 1), days: int = 28
) -> DataFrame:
    """Return forecast and actual daily counts per merchant category for ``days`` days from ``start``.

    The forecast is the category's linear trend times a day-of-week seasonal factor, both fitted on earlier days.
    The factors are shared across categories to keep them stable when counts are small.
    """
    daily_counts = materialize(
        _daily_counts(read_table(spark, data_dir, "stored_transactions"), start, days)
    )
    daily_counts = daily_counts.withColumns(
        {"offset": datediff("day", lit(start)), "weekday": weekday("day")}
    )
    history = daily_counts.filter("offset < 0")
    offset = col("offset").cast("double")
    count = col("actual_count")
    offset_variance = (
        _recency_weighted_mean(offset * offset) - _recency_weighted_mean(offset) ** 2
    )
    slope = when(
        F.count("*") > 1,
        try_divide(
            _recency_weighted_mean(offset * count)
            - _recency_weighted_mean(offset) * _recency_weighted_mean(count),
            offset_variance,
        ),
    )
    trends = history.groupBy("merchant_category").agg(
        (_recency_weighted_mean(count) - slope * _recency_weighted_mean(offset)).alias(
            "level"
        ),
        slope.alias("slope"),
    )
    trend = col("level") + col("slope") * offset
    weekday_factors = (
        history.join(trends, "merchant_category")
        .groupBy("weekday")
        .agg(
            try_divide(
                _recency_weighted_mean(count), _recency_weighted_mean(trend)
            ).alias("factor")
        )
    )
    forecast = greatest(trend * coalesce("factor", lit(1.0)), lit(0.0))
    return (
        daily_counts.filter("offset >= 0")
        .join(trends, "merchant_category", "left")
        .join(weekday_factors, "weekday", "left")
        .withColumns({"forecast_date": col("day"), "forecast_count": forecast})
        .select("merchant_category", "forecast_date", "forecast_count", "actual_count")
    )


def _recency_weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the exponentially weighted mean, giving older days less weight."""
    weight = F.pow(2.0, col("offset") / _HALF_LIFE_DAYS)
    return try_divide(F.sum(weight * value), F.sum(weight))


def _daily_counts(transactions: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Return actual_count per category and day over the history and forecast horizon, filling missing days with 0."""
    counts = materialize(
        transactions.filter(col("merchant_category").isin(*MERCHANT_CATEGORIES))
        .groupBy("merchant_category", col("transaction_date").alias("day"))
        .agg(F.count("*").alias("actual_count"))
    )
    first_day = least(F.min("day"), lit(start))
    return (
        counts.agg(
            sequence(first_day, lit(start + timedelta(days=horizon_days - 1))).alias(
                "days"
            )
        )
        .select(explode("days").alias("day"))
        .withColumn("merchant_category", explode(lit(list(MERCHANT_CATEGORIES))))
        .join(counts, ["merchant_category", "day"], "left")
        .fillna(0, ["actual_count"])
    )
