import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import unix_seconds

from tallyflow.functions import money, text, times
from tests.builders import INFINITY, NAN, make_df, make_uuid
from tests.comparing import assert_same_rows, collect_rows


def _assert_function_outputs(
    spark, function, input_type: str, cases: list[tuple]
) -> None:
    input_df = make_df(
        spark,
        [{"no": i, "x": value} for i, (value, _) in enumerate(cases)],
        f"no int, x {input_type}",
    )
    expected = [{"no": i, "y": result} for i, (_, result) in enumerate(cases)]
    assert_same_rows(
        collect_rows(input_df.select("no", function("x").alias("y"))), expected
    )


def test_money_sum_is_exact_under_any_partitioning(spark):
    rng = random.Random(0)
    amounts = [Decimal(rng.randrange(-(10**9), 10**9)) / 100 for _ in range(5_000)]
    df = make_df(
        spark, [{"amount": float(amount)} for amount in amounts], "amount double"
    )
    totals = {
        df.repartition(num_partitions).agg(money.money_sum("amount")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {float(sum(amounts))}


def test_to_cents_preserves_fractions_and_special_values(spark):
    cases = [
        (19.99, 1999.0),
        (0.005, 0.5),
        (1e300, 1e302),
        (NAN, NAN),
        (-INFINITY, -INFINITY),
        (None, None),
    ]
    _assert_function_outputs(spark, money.to_cents, "double", cases)


def test_to_whole_cents_rounds_half_away_from_zero(spark):
    cases = [
        (1.005, 101.0),
        (-1.005, -101.0),
        (0.125, 13.0),
        (2.674, 267.0),
        (19.99, 1999.0),
    ]
    _assert_function_outputs(spark, money.to_whole_cents, "double", cases)


def test_or_zero_replaces_null_and_nan_but_not_infinity(spark):
    _assert_function_outputs(
        spark,
        money.or_zero,
        "double",
        [(None, 0.0), (NAN, 0.0), (INFINITY, INFINITY), (-2.5, -2.5)],
    )


def test_is_positive_requires_finite_value_above_zero(spark):
    cases = [
        (0.01, True),
        (0.0, False),
        (-1.0, False),
        (NAN, False),
        (INFINITY, False),
        (None, None),
    ]
    _assert_function_outputs(spark, money.is_positive, "double", cases)


def test_strict_date_parses_only_valid_iso_dates(spark):
    invalid_values = [
        "2024-02-30",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 10:00",
        "2024-01-05\n",
        " 2024-01-05",
        "2024",
        "",
    ]
    valid_cases = [("2024-02-29", date(2024, 2, 29)), ("1500-03-01", date(1500, 3, 1))]
    _assert_function_outputs(
        spark,
        times.strict_date,
        "string",
        valid_cases + [(value, None) for value in [*invalid_values, None]],
    )


def test_to_uuid_lowercases_and_does_not_trim(spark):
    valid_uuid = make_uuid(1)
    invalid_values = [
        f" {valid_uuid}",
        f"{valid_uuid}\n",
        valid_uuid.replace("-", ""),
        valid_uuid.replace("a", "g"),
        "",
        None,
    ]
    _assert_function_outputs(
        spark,
        text.to_uuid,
        "string",
        [(valid_uuid.upper(), valid_uuid)]
        + [(value, None) for value in invalid_values],
    )


def test_normalize_changes_only_case_and_ascii_whitespace(spark):
    unchanged = ["a\u00a0b", "e\u0301"]
    cases = [
        (" A \t\r\n B\x0b", "a b"),
        ("\u00c9", "\u00e9"),
        (" ", ""),
        (None, None),
        *zip(unchanged, unchanged),
    ]
    _assert_function_outputs(spark, text.normalize, "string", cases)


def test_timestamps_round_trip_through_instants_regardless_of_time_zone(spark):
    # In the session time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    round_trip_cases = [(ts, ts) for ts in timestamps]
    _assert_function_outputs(
        spark,
        lambda x: times.to_utc_time(times.to_instant(x)),
        "timestamp_ntz",
        round_trip_cases,
    )
    _assert_function_outputs(
        spark,
        lambda x: unix_seconds(times.to_instant(x)),
        "timestamp_ntz",
        [(datetime(1970, 1, 2), 86400)],
    )


def test_time_bucket_includes_start_and_excludes_end(spark):
    cases = [
        (datetime(1970, 1, 1, 0, 29, 59, 999_999), 0),
        (datetime(1970, 1, 1, 0, 30), 1),
    ]
    _assert_function_outputs(
        spark,
        lambda x: times.time_bucket(x, timedelta(minutes=30)),
        "timestamp_ntz",
        cases,
    )
