"""Naive Bayes classification of merchant category from purchased items.

The model is a table with one row per feature (``clue``), trained with an aggregation and applied with a join,
so the product vocabulary can scale with the data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    struct,
    transform,
)

from tallyflow.functions.columns import alias_columns
from tallyflow.functions.items import NAMES, PRICES, joined_product_names
from tallyflow.functions.money import is_positive
from tallyflow.operators.dedup import latest_documents
from tallyflow.operators.joins import null_safe_join
from tallyflow.schemas import MERCHANT_CATEGORIES
from tallyflow.sources.tables import read_table
from tallyflow.storage import materialize

# Additive smoothing: a pseudocount for every feature and category, so no single feature can rule out a category.
_SMOOTHING = 0.2


def infer_merchant_category(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Predict the category of transactions that lack a valid one or were received on or after ``cutoff``.

    The model is trained on the remaining transactions, using only product names and price buckets as features.
    """
    has_names = joined_product_names().isNotNull().alias("has_names")
    is_training_row = col("merchant_category").isin(*MERCHANT_CATEGORIES) & (
        col("received_at").cast("date") < cutoff
    )
    documents = materialize(
        latest_documents(
            read_table(spark, data_dir, "transaction_docs"),
            "merchant_category",
            _extract_item_features(),
            has_names,
        )
        .filter("has_names")
        .select(
            "transaction_id",
            "merchant_category",
            "clues",
            is_training_row.alias("is_example"),
        )
    )
    features = documents.withColumn("clue", explode("clues")).drop("clues")
    log_priors, log_likelihoods = _train_naive_bayes(features.filter("is_example"))
    scores = [
        struct(
            (coalesce(F.sum(category), lit(0.0)) + log_priors[category]).alias("score"),
            lit(category).alias("name"),
        )
        for category in MERCHANT_CATEGORIES
    ]
    return (
        null_safe_join(
            features.filter("is_example IS NOT TRUE"), log_likelihoods, ["clue"], "left"
        )
        .groupBy("transaction_id", "merchant_category")
        .agg(greatest(*scores)["name"].alias("predicted_category"))
    )


def _extract_item_features() -> Column:
    """Return an array of feature tokens: each item's name and its price bucket, floor(log2(price))."""
    name_tokens = transform(NAMES, lambda name: concat(lit("name "), name))
    positive_prices = F.filter(PRICES, is_positive)
    price_tokens = transform(
        positive_prices, lambda price: concat(lit("price "), floor(log2(price)))
    )
    return array_compact(concat(name_tokens, price_tokens)).alias("clues")


def _train_naive_bayes(train_df: DataFrame) -> tuple[dict[str, Column], DataFrame]:
    """Return each category's log prior and a table of feature log likelihoods with one column per category."""
    count_exprs = {
        category: count_if(col("merchant_category") == category) + _SMOOTHING
        for category in MERCHANT_CATEGORIES
    }
    counts = materialize(train_df.groupBy("clue").agg(*alias_columns(count_exprs)))
    totals = counts.agg(
        *[
            coalesce(F.sum(category), lit(1.0)).alias(category)
            for category in MERCHANT_CATEGORIES
        ]
    ).first()
    log_priors = {
        category: log(lit(totals[category] / sum(totals)))
        for category in MERCHANT_CATEGORIES
    }
    log_likelihoods = [
        log(col(category) / totals[category]).alias(category)
        for category in MERCHANT_CATEGORIES
    ]
    return log_priors, counts.select("clue", *log_likelihoods)
