"""Product recommendations using cluster-based collaborative filtering.

Accounts are clustered by their purchases, and all products are ranked within each cluster. An account's
recommendations are its cluster's top-ranked products that it has not bought. Their rank cannot exceed the number
of products it has bought plus the number requested, so the work scales with purchases
rather than with accounts times products.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)

from tallyflow.functions.items import product_names
from tallyflow.operators.dedup import latest_documents
from tallyflow.operators.joins import null_safe_join
from tallyflow.operators.ordered import ordered_window, running_count
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.sources.tables import read_table
from tallyflow.storage import materialize

# For clustering only, products are hashed into this many buckets to bound the feature vector and model size.
_PRODUCT_BUCKETS = 2**14
# Smoothing for small clusters: each is ranked as if it had this many extra members with the global purchase rates.
_AVG_CLUSTER_SIZE = 10


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 12, 1),
    count: int = 10,
    tastes: int = 20,
) -> DataFrame:
    """Recommend ``count`` unpurchased products per account, based on purchases received before ``cutoff``.

    The score is the estimated share of accounts in the same cluster that bought the product.
    ``tastes`` is the number of clusters.
    """
    documents = read_table(spark, data_dir, "transaction_docs")
    purchases = materialize(
        latest_documents(documents, "account_number", product_names().alias("names"))
        .filter(
            col("account_number").isNotNull()
            & (col("received_at").cast("date") < cutoff)
        )
        .select("account_number", explode("names").alias("product_name"))
        .distinct()
    )
    accounts = materialize(_cluster_accounts(purchases, tastes))
    candidate_ranks = accounts.withColumn(
        "place", explode(sequence(lit(1), col("bought") + count))
    )
    candidates = null_safe_join(
        candidate_ranks,
        _rank_products_by_cluster(purchases, accounts),
        ["taste", "place"],
    )
    unpurchased = candidates.join(purchases, purchases.columns, "left_anti")
    recommendations = top_n_per_group(
        unpurchased, ["account_number"], ["place"], count, "product_rank"
    )
    return recommendations.select(
        "account_number", "product_rank", "product_name", "score"
    )


def _cluster_accounts(purchases: DataFrame, num_clusters: int) -> DataFrame:
    """Return each account's purchased product count (``bought``) and k-means cluster id (``taste``)."""
    buckets = collect_set(pmod(xxhash64("product_name"), _PRODUCT_BUCKETS))
    accounts = purchases.groupBy("account_number").agg(
        F.count("*").alias("bought"), buckets.alias("buckets")
    )
    if purchases.isEmpty():
        return accounts.select("account_number", "bought", lit(0).alias("taste"))
    hashing_tf = HashingTF(
        inputCol="buckets", outputCol="features", numFeatures=_PRODUCT_BUCKETS
    )
    vectors = hashing_tf.transform(materialize(accounts))
    k_means = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        tol=1e-2,
        solver="row",
        seed=0,
        predictionCol="taste",
    )
    return (
        k_means.fit(vectors)
        .transform(vectors)
        .select("account_number", "bought", "taste")
    )


def _rank_products_by_cluster(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank all products within each cluster by descending ``score``, storing the rank in ``place``."""
    cluster_sizes = dict(accounts.groupBy("taste").count().collect()) or {0: 1}
    buyers_by_cluster = map_from_entries(collect_list(struct("taste", "count")))
    products = materialize(
        purchases.join(accounts, "account_number")
        .groupBy("product_name", "taste")
        .count()
        .groupBy("product_name")
        .agg(
            buyers_by_cluster.alias("buyers"),
            (F.sum("count") / sum(cluster_sizes.values())).alias("overall_share"),
        )
    )
    cluster_size_map = expr(
        f"map({', '.join(f'{cluster_id}, {size}' for cluster_id, size in cluster_sizes.items())})"
    )
    smoothed_buyers = coalesce(
        try_element_at("buyers", "taste"), lit(0)
    ) + _AVG_CLUSTER_SIZE * col("overall_share")
    scored = (
        products.select("*", explode(cluster_size_map).alias("taste", "members"))
        .select(
            "product_name",
            "taste",
            (smoothed_buyers / (col("members") + _AVG_CLUSTER_SIZE)).alias("score"),
        )
        .withColumn("shortfall", -col("score"))
    )
    return ordered_window(
        scored, ["taste"], ["shortfall", "product_name"], place=running_count()
    )
