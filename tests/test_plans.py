"""Check physical plans for patterns that would make a job slow or fragile on a large cluster."""

import contextlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tallyflow import schemas
from tallyflow.operators import conform
from tallyflow.operators.decode import parse
from tallyflow.operators.documents import decode_transactions
from tallyflow.operators.joins import null_safe_join
from tallyflow.operators.summaries import message_baskets
from tallyflow.plans.catalog import REPORTS
from tallyflow.plans.store.merges import merge_rows
from tallyflow.sources.tables import read_messages, read_table
from tallyflow.storage import materialize
from tests.comparing import collect_rows

# The excluded reports fit a model before there is a plan to inspect, and run inference in the JVM.
NON_ML_REPORTS = [
    name
    for name in REPORTS
    if not name.startswith(("predict_", "recommend_", "account_segments"))
]


@pytest.fixture(scope="module")
def no_broadcasts(spark):
    """A session with automatic broadcast joins disabled, so it plans as if every table were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def _explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.mark.parametrize("name", NON_ML_REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_joins(
    no_broadcasts, odd_dir, ahead, name
):
    plan = _explain_plan(ahead(lambda name: REPORTS[name](no_broadcasts, odd_dir)))
    assert not re.search("Python|InPandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("message_summary", 0),
        ("flatten_line_items", 0),
        ("amount_basket_gaps", 0),
        ("target_type_violations", 0),
        ("dedup_transactions", 1),
        ("first_delivery_summary", 1),
        ("transaction_summary", 1),
        ("category_rollup", 2),
        ("daily_ingest_totals", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_single_scan(
    no_broadcasts, odd_dir, name, shuffles
):
    plan = _explain_plan(REPORTS[name](no_broadcasts, odd_dir))
    assert (plan.count("Exchange "), plan.count("FileScan ")) == (shuffles, 1)


@pytest.mark.parametrize(
    "name", ["transaction_summary", "category_rollup", "reconcile_topic_with_store"]
)
def test_filters_do_not_duplicate_json_parsing(no_broadcasts, odd_dir, name):
    plan = _explain_plan(REPORTS[name](no_broadcasts, odd_dir))
    unfiltered_plan = _explain_plan(parse(read_messages(no_broadcasts, odd_dir)))
    [parse_node] = [node for node in plan.splitlines() if "from_json" in node]
    assert parse_node.count("from_json") == unfiltered_plan.count("from_json")


def test_scan_uses_predicate_pushdown_and_column_pruning(no_broadcasts, odd_dir):
    plan = _explain_plan(REPORTS["approx_active_accounts"](no_broadcasts, odd_dir))
    assert (
        "PushedFilters: [IsNotNull(account_number), IsNotNull(transaction_date)]"
        in plan
    )
    assert (
        "ReadSchema: struct<account_number:string,transaction_date:date,merchant_category:string>"
        in plan
    )


def test_skew_join_splits_hot_key_when_aggregate_is_joined_back(no_broadcasts):
    session = no_broadcasts.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(90_000, numPartitions=10).withColumn(
        "key", expr("if(id % 3 = 0, NULL, id)")
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"]).select(
        "id", "count", spark_partition_id()
    )
    partition_sizes = Counter(
        row["SPARK_PARTITION_ID()"] for row in collect_rows(joined_df)
    )
    assert partition_sizes.total() == 90_000 and max(partition_sizes.values()) < 10_000


@pytest.mark.parametrize(
    "name", ["merchant_rollup", "account_summary", "top_products_by_category"]
)
def test_unused_item_fields_are_pruned(no_broadcasts, odd_dir, name):
    assert "item_id" not in _explain_plan(REPORTS[name](no_broadcasts, odd_dir))


def test_build_table_rows_shuffles_once_and_backfill_does_not_aggregate_stored_rows(
    no_broadcasts, odd_dir
):
    transactions_df = decode_transactions(read_messages(no_broadcasts, odd_dir))
    incoming_df = conform.build_table_rows(
        message_baskets(transactions_df, *schemas.MESSAGE_ORDER)
    )
    assert _explain_plan(incoming_df).count("Exchange ") == 1

    plan = _explain_plan(
        merge_rows(
            read_table(no_broadcasts, odd_dir, "stored_transactions"),
            materialize(incoming_df),
        )
    )
    assert "Aggregate" not in plan
    assert (
        plan.count("FileScan "),
        plan.count("ReadSchema: struct<transaction_id:string>"),
    ) == (4, 2)
