"""Linear models that train on stored transactions dated before a cutoff and score those on or after it.

The features are a short, fixed list of small integers, so nulls, outliers and unseen values need no special
handling. They also occur in only a few hundred combinations, so one pass reduces the table to one weighted
example per combination, which gives the same fit as training on all rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    least,
    lit,
    lower,
    trim,
    when,
)

from tallyflow.functions.columns import alias_columns
from tallyflow.functions.money import is_finite, money_mean
from tallyflow.schemas import MERCHANT_CATEGORIES, SHIPPING_METHODS
from tallyflow.sources.tables import read_table
from tallyflow.storage import materialize

DEFAULT_CUTOFF = date(2024, 10, 1)

# A minimal ridge penalty to stabilize the fit when features are collinear.
_RIDGE_REG_PARAM = 1e-3
# Feature caps: lead times and order quantities above these are assumed to have no additional effect.
_LONG_DELIVERY_DAYS = 10
_BULK_QUANTITY = 30


def predict_customer_feedback(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of positive feedback with logistic regression.

    The features are shipping method, merchant category, discount and lead time.
    """
    train_df, test_df = _split(spark, data_dir, cutoff)
    lead_days = datediff("estimated_delivery", "transaction_date")
    lead_days = when(lead_days >= 0, least(lead_days, lit(_LONG_DELIVERY_DAYS)))
    features = _numbers(
        *_one_hot_encode("shipping_method", SHIPPING_METHODS),
        *_one_hot_encode("merchant_category", MERCHANT_CATEGORIES),
        col("discount_applied"),
        col("discount_applied").isNull(),
        lead_days,
        lead_days.isNull(),
    )
    label = col("customer_feedback").cast("double").alias("label")
    examples = (
        train_df.filter("customer_feedback IS NOT NULL")
        .groupBy(*alias_columns(features), label)
        .count()
    )
    log_odds = _fit_linear_predictor(
        LogisticRegression(weightCol="count", regParam=_RIDGE_REG_PARAM, tol=1e-5),
        examples,
        features,
    )
    scored = test_df.select(
        "transaction_id",
        "customer_feedback",
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )
    return scored.withColumn("predicted", col("probability") >= 0.5)


def predict_shipping_cost(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict shipping cost by fitting a base price, per-unit price and flat bulk rate for each shipping method."""
    train_df, test_df = _split(spark, data_dir, cutoff)
    quantity = when(col("total_quantity_bought") > 0, col("total_quantity_bought"))
    size_features = [
        when(quantity < _BULK_QUANTITY, quantity),
        quantity >= _BULK_QUANTITY,
        quantity.isNull(),
    ]
    method_flags = _one_hot_encode("shipping_method", SHIPPING_METHODS)
    features = _numbers(
        *method_flags,
        *size_features,
        *[when(method, size) for method in method_flags for size in size_features],
    )
    examples = (
        train_df.filter(is_finite("shipping_cost"))
        .groupBy(*alias_columns(features))
        .agg(money_mean("shipping_cost").alias("label"), count("*").alias("count"))
    )
    cost = _fit_linear_predictor(
        LinearRegression(weightCol="count", regParam=_RIDGE_REG_PARAM, solver="normal"),
        examples,
        features,
    )
    return test_df.select(
        "transaction_id",
        "shipping_cost",
        greatest(cost, lit(0.0)).alias("predicted_cost"),
    )


def _split(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    transactions = read_table(spark, data_dir, "stored_transactions")
    return transactions.filter(col("transaction_date") < cutoff), transactions.filter(
        col("transaction_date") >= cutoff
    )


def _one_hot_encode(column: str, values: Sequence[str]) -> list[Column]:
    """Return one indicator column per value, ignoring case and leading or trailing spaces."""
    return [lower(trim(column)) == value.lower() for value in values]


def _numbers(*features: Column) -> dict[str, Column]:
    return {
        f"x{index}": coalesce(feature.cast("double"), lit(0.0))
        for index, feature in enumerate(features)
    }


def _fit_linear_predictor(
    estimator: Estimator, examples: DataFrame, features: dict[str, Column]
) -> Column:
    """Fit the estimator and return its linear predictor as a column expression, or 0 if ``examples`` is empty."""
    examples = materialize(examples)
    if examples.isEmpty():
        return lit(0.0)
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(array(*features)))
    )
    terms = [
        feature * float(weight)
        for feature, weight in zip(features.values(), model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))
