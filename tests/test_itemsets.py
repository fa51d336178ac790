"""Frequent itemsets and pairs match a brute-force enumeration."""

import itertools
import random
from collections import Counter

import pytest

from tallyflow.operators.itemsets import (
    distinct_baskets,
    frequent_pairs,
    frequent_itemsets,
)
from tests.builders import make_df
from tests.comparing import collect_rows, collect_sorted_values


def _baskets(spark, contents):
    return distinct_baskets(
        make_df(
            spark,
            [{"products": products} for products in contents],
            "products array<string>",
        )
    )


def _collect_itemset_counts(itemsets_df) -> dict[tuple, int]:
    return {
        tuple(row["products"]): row["basket_count"] for row in collect_rows(itemsets_df)
    }


@pytest.fixture(scope="module")
def contents():
    """Baskets with duplicate, empty and look-alike product names, plus empty and null baskets."""
    rng = random.Random(0)
    names = ["", " ", "a", "A", "a,b", "b", "é", "\U0001f3e0", "～"]
    return [rng.choices(names, k=rng.randint(0, 7)) for _ in range(150)] + [None]


@pytest.fixture(scope="module")
def expected(contents):
    baskets = [sorted(set(basket)) for basket in contents if basket]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 8)
        for itemset in itertools.combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= 3}


def test_finds_frequent_itemsets_of_every_size(spark, contents, expected):
    assert max(map(len, expected)) >= 4
    assert (
        _collect_itemset_counts(frequent_itemsets(_baskets(spark, contents), 3))
        == expected
    )


def test_frequent_pairs_include_per_product_counts(spark, contents, expected):
    pairs_df = frequent_pairs(_baskets(spark, contents), 3)
    assert collect_sorted_values(pairs_df, *pairs_df.columns) == sorted(
        (*itemset, count, expected[itemset[:1]], expected[itemset[1:]])
        for itemset, count in expected.items()
        if len(itemset) == 2
    )


def test_large_basket_of_frequent_products_is_not_truncated(spark):
    products = [f"p{i:04}" for i in range(1_000)]
    triple = (products[0], products[500], products[-1])
    baskets_df = _baskets(
        spark, [products, triple, triple, *[[product] for product in products] * 2]
    )
    pairs = list(itertools.combinations(triple, 2))
    singleton_counts = {
        (product,): 5 if product in triple else 3 for product in products
    }
    assert _collect_itemset_counts(
        frequent_itemsets(baskets_df, 3)
    ) == singleton_counts | dict.fromkeys([*pairs, triple], 3)
    assert (
        collect_sorted_values(frequent_pairs(baskets_df, 3), "product_a", "product_b")
        == pairs
    )
