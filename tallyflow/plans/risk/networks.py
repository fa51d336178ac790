"""Graph analysis of accounts and merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallyflow.functions.text import normalize
from tallyflow.operators.graphs import bipartite_page_rank, connected_components
from tallyflow.operators.joins import null_safe_join
from tallyflow.sources.tables import read_table
from tallyflow.storage import materialize


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components, linked directly or transitively by shared shipping addresses.

    Addresses are normalized for case and whitespace. The group id is the group's minimum account number.
    """
    transactions = read_table(spark, data_dir, "stored_transactions").filter(
        "account_number IS NOT NULL"
    )
    raw_addresses = transactions.select("account_number", "shipping_address").distinct()
    addresses = materialize(
        raw_addresses.select(
            "account_number", normalize("shipping_address").alias("address")
        )
    )
    # Linking an address's accounts to its minimum account gives the same components as linking all pairs.
    shared = (
        addresses.filter("address <> ''")
        .groupBy("address")
        .agg(
            F.min("account_number").alias("least"),
            F.max("account_number").alias("greatest"),
        )
        .filter("least < greatest")
    )
    components = connected_components(
        null_safe_join(addresses, shared, ["address"]).select("account_number", "least")
    )
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    account_groups = (
        addresses.select("account_number")
        .distinct()
        .join(
            components.withColumnRenamed("node", "account_number"),
            "account_number",
            "left",
        )
        .select("account_number", coalesce("root", "account_number").alias("group_id"))
    )
    return null_safe_join(account_groups, group_sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )


def merchant_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each merchant's PageRank in the bipartite account-merchant graph, weighted by transaction count."""
    edges = (
        read_table(spark, data_dir, "stored_transactions")
        .filter("account_number IS NOT NULL AND merchant_name IS NOT NULL")
        .groupBy("account_number", "merchant_name")
        .agg(count("*").alias("weight"))
    )
    scores = bipartite_page_rank(
        materialize(edges), "merchant_name", "account_number", iterations, damping
    )
    return scores.withColumnRenamed("degree", "account_count")
