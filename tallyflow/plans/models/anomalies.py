"""Anomaly scoring of the topic's transactions against each account's stored history."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.anomalies import SCORED_FIELDS, fit_baselines, score_anomalies
from tallyflow.operators.dedup import deduplicate_transactions
from tallyflow.operators.documents import decode_transactions
from tallyflow.schemas import DEDUP_KEY, MESSAGE_ORDER
from tallyflow.sources.tables import read_messages, read_table


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct transaction on the topic for fraud review. Higher scores are more anomalous.

    The score sums how unusual the amount, town, merchant and currency are for the account.
    """
    incoming = decode_transactions(
        read_messages(spark, data_dir), [*DEDUP_KEY, *SCORED_FIELDS]
    )
    baselines = fit_baselines(read_table(spark, data_dir, "stored_transactions"))
    deduplicated = deduplicate_transactions(incoming, MESSAGE_ORDER, *SCORED_FIELDS)
    return score_anomalies(deduplicated, baselines)
