"""Sliced window functions match Spark's native window functions regardless of slice boundaries."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tallyflow.operators import ordered
from tests.builders import NAN, make_df
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values

SCHEMA = "key string, place int, value double"


@pytest.fixture(scope="module")
def many_slices(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    return session


@pytest.fixture(scope="module")
def entries():
    """Skewed rows with a hot key, a frequent null key and many rare keys. The hot key has a long run of null values."""
    rng = random.Random(0)
    keys = [
        rng.choice(["hot", "hot", None, f"rare {rng.randrange(40)}"])
        for _ in range(400)
    ]
    return [
        {
            "key": key,
            "place": position,
            "value": (
                None if 100 < position < 300 else rng.choice([1.0, 1.0, -2.0, None])
            ),
        }
        for position, key in enumerate(keys)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_window_matches_native_window_functions(many_slices, entries, keys):
    df = make_df(many_slices, entries, SCHEMA)
    sliced_df = ordered.ordered_window(
        df,
        keys,
        ["place"],
        total=ordered.running_sum("value"),
        number=ordered.running_count(),
        highest=ordered.running_max("value"),
        size=ordered.group_count(),
        before=ordered.previous_row("place", "value"),
        after=ordered.next_row("value"),
    )
    window = Window.partitionBy(*keys).orderBy("place")
    native_columns = {
        "total": F.sum("value").over(window),
        "number": row_number().over(window),
        "highest": F.max("value").over(window),
        "size": count("*").over(Window.partitionBy(*keys)),
        "before": lag(struct("place", "value")).over(window),
        "after": lead(struct("value")).over(window),
    }
    assert_same_rows(
        collect_rows(sliced_df), collect_rows(df.withColumns(native_columns))
    )


def test_hot_key_is_split_across_partitions(many_slices):
    df = many_slices.range(5_000).withColumn("key", lit("hot"))
    numbered_df = ordered.ordered_window(
        df, ["key"], ["id"], number=ordered.running_count()
    )
    rows = collect_rows(numbered_df.withColumn("task", spark_partition_id()))
    assert all(row["number"] == row["id"] + 1 for row in rows)
    partition_ids = [row["task"] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_collapse_runs_matches_sequential_reference(many_slices, entries):
    expected = []
    for key in {entry["key"] for entry in entries}:
        key_entries = [entry for entry in entries if entry["key"] == key]
        runs = [
            list(run)
            for _, run in itertools.groupby(key_entries, lambda entry: entry["value"])
        ]
        for run_no, run in enumerate(runs, start=1):
            before = {"value": runs[run_no - 2][0]["value"]} if run_no > 1 else None
            after = {"place": runs[run_no][0]["place"]} if run_no < len(runs) else None
            expected.append(
                run[0]
                | {
                    "run_no": run_no,
                    "run_length": len(run),
                    "before": before,
                    "after": after,
                }
            )
    collapsed_df = ordered.collapse_runs(
        make_df(many_slices, entries, SCHEMA), ["key"], ["place"], ["value"]
    )
    assert_same_rows(collect_rows(collapsed_df), expected)


def test_collapse_runs_treats_nan_as_equal_to_nan_but_not_null(spark):
    values = [NAN, NAN, None, None, NAN]
    df = make_df(
        spark,
        [{"place": position, "value": value} for position, value in enumerate(values)],
        SCHEMA,
    )
    runs_df = ordered.collapse_runs(df, ["key"], ["place"], ["value"])
    assert collect_sorted_values(runs_df, "place", "run_length") == [
        (0, 2),
        (2, 2),
        (4, 1),
    ]


def test_small_groups_need_no_intermediate_table(spark):
    df = spark.range(100).withColumn("key", expr("id div 10"))
    numbered_df = ordered.ordered_window(
        df, ["key"], ["id"], number=ordered.running_count()
    )
    assert not numbered_df.inputFiles()
    assert collect_sorted_values(numbered_df, "id", "number") == [
        (i, i % 10 + 1) for i in range(100)
    ]


def test_results_are_correct_beyond_max_sliced_groups(many_slices, monkeypatch):
    monkeypatch.setattr(ordered, "_MAX_SLICED_GROUPS", 2)
    df = many_slices.range(500).withColumn("key", expr("id div 100"))
    numbered_df = ordered.ordered_window(
        df, ["key"], ["id"], number=ordered.running_count()
    )
    assert collect_sorted_values(numbered_df, "id", "number") == [
        (i, i % 100 + 1) for i in range(500)
    ]
