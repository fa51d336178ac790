"""Account segmentation by transaction behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, ln

from tallyflow.functions.money import is_positive, money_mean
from tallyflow.sources.tables import read_table
from tallyflow.storage import materialize


def account_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, attempts: int = 2
) -> DataFrame:
    """Cluster accounts into ``segments`` by transaction count, average amount, deposit share and discount share.

    Count and amount are log-transformed, then all four features are standardised. k-means can converge to a poor
    local optimum, so it is fitted with ``attempts`` different seeds and the lowest-cost model is used.
    """
    profiles = materialize(
        read_table(spark, data_dir, "stored_transactions")
        .filter(col("account_number").isNotNull() & is_positive("amount"))
        .groupBy("account_number")
        .agg(
            count("*").alias("transaction_count"),
            money_mean("amount").alias("avg_amount"),
            (count_if(col("transaction_type") == "deposit") / count("*")).alias(
                "deposit_share"
            ),
            (count_if("discount_applied") / count("*")).alias("discount_share"),
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))

    features = array(
        ln("transaction_count"), ln("avg_amount"), "deposit_share", "discount_share"
    )
    unscaled = profiles.withColumn("measures", array_to_vector(features))
    scaled = (
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)
        .fit(unscaled)
        .transform(unscaled)
    )
    # The default solver for dense vectors fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=segments, tol=1e-2, solver="row", predictionCol="segment")
    models = [k_means.setSeed(seed).fit(scaled) for seed in range(attempts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*profiles.columns, "segment")
