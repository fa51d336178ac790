"""Product rankings and market basket analysis. Transactions are deduplicated, keeping the latest document."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count_if,
    desc,
    lit,
    sort_array,
    try_divide,
)

from tallyflow.functions.columns import alias_columns
from tallyflow.functions.items import (
    NAMES,
    PRICES,
    QUANTITIES,
    line_cents,
    product_names,
)
from tallyflow.functions.money import is_finite, from_cents_rounded
from tallyflow.operators.dedup import latest_documents
from tallyflow.operators.itemsets import (
    distinct_baskets,
    frequent_pairs,
    frequent_itemsets,
)
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.sources.tables import read_table


def top_products_by_category(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products by revenue in each merchant category and currency."""
    group_cols = ["merchant_category", "currency"]
    fields = alias_columns(
        {
            "product_name": col(NAMES),
            "quantity": col(QUANTITIES),
            "unit_price": col(PRICES),
        }
    )
    line_items = sort_array(F.filter(arrays_zip(*fields), _is_sold)).alias("lines")
    # Count only a product's first line item in each document to get transaction counts without a distinct aggregation.
    flagged_sql = "transform(lines, (line, at) -> struct(line, line.product_name <=> get(lines, at - 1).product_name))"
    products = (
        latest_documents(
            read_table(spark, data_dir, "transaction_docs"), *group_cols, line_items
        )
        .selectExpr(*group_cols, f"inline({flagged_sql}) AS (line, is_repeat)")
        .groupBy(*group_cols, "line.product_name")
        .agg(
            from_cents_rounded(
                F.sum(line_cents(col("line.quantity"), col("line.unit_price")))
            ).alias("revenue"),
            F.sum("line.quantity").alias("units_sold"),
            count_if(~col("is_repeat")).alias("transaction_count"),
        )
    )
    ranked = top_n_per_group(
        products, group_cols, [desc("revenue"), "product_name"], limit, "product_rank"
    )
    return ranked.select(
        *group_cols,
        "product_rank",
        "product_name",
        "revenue",
        "units_sold",
        "transaction_count",
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    baskets = _baskets(spark, data_dir)
    pairs = frequent_pairs(baskets, min_baskets)
    return pairs.withColumn(
        "basket_total", baskets.agg(F.sum("copies")).scalar()
    ).selectExpr(
        *pairs.columns,
        "pair_count / count_a AS confidence_a_to_b",
        "pair_count / count_b AS confidence_b_to_a",
        "pair_count / count_a * basket_total / count_b AS lift",
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 3, min_support: float = 0.001
) -> DataFrame:
    """Find frequent itemsets of any size that meet both the ``min_baskets`` count and the ``min_support`` fraction."""
    baskets = _baskets(spark, data_dir)
    total_baskets = baskets.agg(F.sum("copies")).first()[0] or 0
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    return frequent_itemsets(baskets, min_count).select(
        "products",
        array_size("products").alias("set_size"),
        "basket_count",
        try_divide("basket_count", lit(total_baskets)).alias("support"),
    )


def _is_sold(item: Column) -> Column:
    return (
        item["product_name"].isNotNull()
        & (item["quantity"] > 0)
        & is_finite(item["unit_price"])
    )


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "transaction_docs")
    return distinct_baskets(
        latest_documents(documents, product_names().alias("products"))
    )
