"""Type 2 slowly changing dimension (SCD) histories, with one row per validity period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, when

from tallyflow import schemas
from tallyflow.functions.columns import matching_condition_names
from tallyflow.functions.text import normalize
from tallyflow.operators.ordered import collapse_runs
from tallyflow.sinks.tables import publish
from tallyflow.sources.tables import read_table
from tallyflow.storage import materialize, new_folder


def transaction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction version in the change log, with its epoch range and changed columns.

    A no-op upsert does not create a new version; reverting to earlier values does.
    """
    tracked_cols = sorted(set(schemas.TARGET.names) - {"transaction_id"})
    upserts = (
        read_table(spark, data_dir, "summary_changes")
        .drop("written_at")
        .dropDuplicates(schemas.CHANGE_ORDER)
    )
    changed_cols = matching_condition_names(
        {name: expr(f"{name} IS DISTINCT FROM before.{name}") for name in tracked_cols}
    )
    return collapse_runs(
        materialize(upserts), ["transaction_id"], ["epoch_id"], tracked_cols
    ).select(
        "transaction_id",
        col("run_no").cast("int").alias("version_no"),
        col("epoch_id").alias("from_epoch"),
        col("after.epoch_id").alias("to_epoch"),
        when(col("run_no") > 1, array_join(changed_cols, ",")).alias("changed_columns"),
        "amount",
        "total_price_spent",
    )


def account_details_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each account's holder name and shipping address.

    Differences in case or whitespace are ignored. Each period is valid until the start date of the next.
    """
    tracked_cols = ["account_holder", "shipping_address"]
    account_details = (
        read_table(spark, data_dir, "stored_transactions")
        .select("account_number", *schemas.LEDGER_ORDER, *tracked_cols)
        .dropna()
        .withColumns({name: normalize(name) for name in tracked_cols})
    )
    periods = collapse_runs(
        account_details, ["account_number"], schemas.LEDGER_ORDER, tracked_cols
    ).select(
        "account_number",
        col("run_no").alias("version_no"),
        *tracked_cols,
        col("transaction_date").alias("valid_from"),
        col("after.transaction_date").alias("valid_to"),
        col("run_length").alias("transaction_count"),
    )
    return publish(periods, output_dir or new_folder(spark, "account_details"))
