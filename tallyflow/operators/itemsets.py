"""Frequent itemset mining with joins and aggregations.

Itemsets are extended one product at a time, as in Zaki, "Scalable Algorithms for Association Mining" (2000).
A *branch* pairs a prefix itemset in a basket (``stem``) with its candidate extensions, the basket's later ``products``.
Only frequent extensions are explored, and counts are partially aggregated before the shuffle.

MLlib's FPGrowth is not used: it builds one in-memory tree from all baskets that share a product,
and a single basket of a few hundred frequent products is enough to crash an executor.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    sort_array,
)

from tallyflow.operators.joins import null_safe_join
from tallyflow.storage import materialize

# Processing cost is quadratic in basket size, so baskets longer than this are distributed across tasks.
_LONG_BASKET_THRESHOLD = 32


def distinct_baskets(baskets: DataFrame) -> DataFrame:
    """Prepare the mining input: one row per distinct non-empty set of ``products``, with its count in ``copies``."""
    return materialize(
        baskets.filter("array_size(products) > 0")
        .groupBy(sort_array(array_distinct("products")).alias("products"))
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "basket_no": monotonically_increasing_id(),
                "stem": array().cast("array<string>"),
            }
        )
    )


def frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return each sorted set of ``products`` found in at least ``min_support_count`` baskets, with its ``basket_count``."""
    branches, levels = baskets, []
    while True:
        levels.append(materialize(_frequent_extensions(branches, min_support_count)))
        pruned = materialize(_prune_branches(branches, levels[-1]))
        if pruned.isEmpty():
            return reduce(DataFrame.union, levels).selectExpr(
                "array_append(stem, product) AS products", "basket_count"
            )
        branches = _expand_branches(
            pruned.filter(~_is_long_basket()), pruned.filter(_is_long_basket())
        )


def frequent_pairs(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return pairs (product_a < product_b) that meet ``min_support_count``, with pair_count, count_a and count_b."""
    frequent_items = _frequent_extensions(baskets, min_support_count)
    # Pruning requires a shuffle, which for a single expansion is only worthwhile for long baskets.
    branches = _expand_branches(
        baskets.filter(~_is_long_basket()),
        _prune_branches(baskets.filter(_is_long_basket()), frequent_items),
    )
    pairs = _frequent_extensions(branches, min_support_count).selectExpr(
        "stem[0] AS product_a", "product AS product_b", "basket_count AS pair_count"
    )
    for side in "ab":
        counts = frequent_items.selectExpr(
            f"product AS product_{side}", f"basket_count AS count_{side}"
        )
        pairs = null_safe_join(pairs, counts, [f"product_{side}"])
    return pairs


def _is_long_basket() -> Column:
    return array_size("products") > _LONG_BASKET_THRESHOLD


def _explode_extensions(branches: DataFrame) -> DataFrame:
    return branches.selectExpr(
        "basket_no", "copies", "stem", "explode(products) AS product"
    )


def _frequent_extensions(branches: DataFrame, min_support_count: int) -> DataFrame:
    counts = (
        _explode_extensions(branches)
        .groupBy("stem", "product")
        .agg(F.sum("copies").alias("basket_count"))
    )
    return counts.filter(col("basket_count") >= min_support_count)


def _prune_branches(branches: DataFrame, frequent_extensions: DataFrame) -> DataFrame:
    """Keep only ``frequent_extensions``, dropping branches with fewer than the two needed to form a larger itemset."""
    return (
        null_safe_join(
            _explode_extensions(branches),
            frequent_extensions,
            ["stem", "product"],
            "left_semi",
        )
        .groupBy("basket_no", "copies", "stem")
        .agg(sort_array(collect_list("product")).alias("products"))
        .filter("array_size(products) > 1")
    )


def _expand_branches(short_branches: DataFrame, long_branches: DataFrame) -> DataFrame:
    """Create child branches by appending each candidate product to the prefix, with later products as candidates."""

    def expand(branches: DataFrame) -> DataFrame:
        exploded = branches.selectExpr(
            "*",
            "posexplode(slice(products, 1, array_size(products) - 1)) AS (at, product)",
        )
        remaining_products = "slice(products, at + 2, array_size(products)) AS products"
        return exploded.selectExpr(
            "basket_no",
            "copies",
            "array_append(stem, product) AS stem",
            remaining_products,
        )

    return expand(short_branches).union(
        expand(long_branches).repartition("basket_no", "stem")
    )
