"""Anomaly scoring of transactions against each account's historical baseline.

Each feature is scored by its surprisal (negative log likelihood), so the scores are additive. Amount surprisal
measures how far the amount lies above the account's log-normal baseline. A town, merchant or currency contributes
only if it is new to the account, and scores higher for accounts that rarely use new values. An account without
history is scored on amount alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    create_map,
    explode_outer,
    expr,
    greatest,
    lit,
    ln,
    log1p,
    nullif,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallyflow import schemas
from tallyflow.functions.columns import alias_columns
from tallyflow.functions.money import is_positive
from tallyflow.functions.text import normalize
from tallyflow.operators.joins import null_safe_join
from tallyflow.schemas import DOUBLE, LONG, STRING
from tallyflow.storage import materialize

# Categorical features tracked per account, mapped to their source columns.
CATEGORICAL_FEATURES = {
    "town": "location",
    "merchant": "merchant_name",
    "currency": "currency",
}
# Transaction fields required for scoring, in addition to the deduplication key.
SCORED_FIELDS = ("account_number", "location", "currency")

_AMOUNT_STATS_SCHEMA = schemas.struct(mean=DOUBLE, variance=DOUBLE)
BASELINE_SCHEMAS = {
    "habits": schemas.struct(
        account_number=STRING, habit=STRING, value=STRING, uses=LONG
    ),
    "accounts": schemas.struct(
        schemas.struct(account_number=STRING, history_count=LONG, payments=LONG),
        _AMOUNT_STATS_SCHEMA,
        **{f"{feature}_novelty": DOUBLE for feature in CATEGORICAL_FEATURES},
    ),
    "everyone": _AMOUNT_STATS_SCHEMA,
}

_IDENTITY_SCHEMA = schemas.struct(
    schemas.MESSAGE_ID, transaction_id=STRING, account_number=STRING, amount=DOUBLE
)
_SURPRISAL_COLUMNS = {
    reason: f"{reason}_surprise" for reason in ("amount", *CATEGORICAL_FEATURES)
}
SCORED_SCHEMA = schemas.struct(
    _IDENTITY_SCHEMA,
    history_count=LONG,
    **dict.fromkeys(_SURPRISAL_COLUMNS.values(), DOUBLE),
    anomaly_score=DOUBLE,
    main_reason=STRING,
)

# Pseudo-count of payments used to shrink an account's amount statistics toward the global statistics.
_PRIOR_PAYMENT_COUNT = 5


@dataclass(frozen=True)
class Baselines:
    """The anomaly model: three tables, fitted by aggregation and applied by joins, so it scales to any size."""

    habits: DataFrame
    """Usage counts per account, categorical feature and value."""
    accounts: DataFrame
    """Per-account transaction count, log-amount statistics (count, mean, variance) and novelty scores."""
    everyone: DataFrame
    """A single row with the global mean and variance of log amounts."""


def fit_baselines(history: DataFrame) -> Baselines:
    """Fit per-account baselines from historical transactions."""
    history = history.filter("account_number IS NOT NULL")
    feature_map = create_map(
        *[
            col
            for feature in CATEGORICAL_FEATURES
            for col in (lit(feature), feature_value(feature))
        ]
    )
    feature_rows = history.select(
        "account_number", explode_outer(feature_map).alias("habit", "value")
    ).filter("value IS NOT NULL")
    amount_stats = alias_columns(
        {"mean": avg(_log_amount()), "variance": var_pop(_log_amount())}
    )
    counts = alias_columns(
        {"history_count": F.count("*"), "payments": F.count(_log_amount())}
    )
    feature_counts = materialize(
        feature_rows.groupBy("account_number", "habit", "value").agg(
            F.count("*").alias("uses")
        )
    )
    accounts = history.groupBy("account_number").agg(*counts, *amount_stats)
    return Baselines(
        feature_counts,
        accounts.join(_novelty_scores(feature_counts), "account_number", "left"),
        history.agg(*amount_stats),
    )


def score_anomalies(transactions: DataFrame, baselines: Baselines) -> DataFrame:
    """Score cleaned transactions: per-feature surprisals, their sum (anomaly_score) and the top feature (main_reason).

    ``baselines.habits`` is read several times, so pass it as a materialized table.
    """
    scored = transactions.select(
        *_IDENTITY_SCHEMA.names,
        *[feature_value(feature).alias(feature) for feature in CATEGORICAL_FEATURES],
    )
    for feature in CATEGORICAL_FEATURES:
        seen_values = baselines.habits.filter(F.col("habit") == feature).select(
            "account_number",
            F.col("value").alias(feature),
            F.col("uses").alias(f"{feature}_uses"),
        )
        scored = null_safe_join(
            scored, seen_values, ["account_number", feature], "left"
        )

    surprisals = {"amount": _amount_surprisal(baselines)} | {
        feature: _feature_surprisal(feature) for feature in CATEGORICAL_FEATURES
    }
    max_surprisal = greatest(
        *[
            struct(F.col(name).alias("size"), lit(reason).alias("reason"))
            for reason, name in _SURPRISAL_COLUMNS.items()
        ]
    )
    return (
        null_safe_join(scored, baselines.accounts, ["account_number"], "left")
        .fillna(0, ["history_count", "payments", *_AMOUNT_STATS_SCHEMA.names])
        .withColumns(
            {
                _SURPRISAL_COLUMNS[reason]: coalesce(surprisal, lit(0.0))
                for reason, surprisal in surprisals.items()
            }
        )
        .withColumn("anomaly_score", expr(" + ".join(_SURPRISAL_COLUMNS.values())))
        .withColumn(
            "main_reason", when(max_surprisal["size"] > 0, max_surprisal["reason"])
        )
        .select(*SCORED_SCHEMA.names)
    )


def feature_value(feature: str) -> Column:
    """Return the normalized value of one of the ``CATEGORICAL_FEATURES``, or null if it is missing or empty."""
    return nullif(normalize(CATEGORICAL_FEATURES[feature]), lit(""))


def _log_amount() -> Column:
    return when(is_positive("amount"), ln("amount"))


def _novelty_scores(feature_counts: DataFrame) -> DataFrame:
    """Compute the surprisal of an unseen value for each account and feature.

    Uses the Witten-Bell estimate: the probability of an unseen value is
    distinct values / (total observations + distinct values).
    """
    counts_by_feature = {
        feature: when(F.col("habit") == feature, F.col("uses"))
        for feature in CATEGORICAL_FEATURES
    }
    return feature_counts.groupBy("account_number").agg(
        *[
            log1p(avg(count)).alias(f"{feature}_novelty")
            for feature, count in counts_by_feature.items()
        ]
    )


def _amount_surprisal(baselines: Baselines) -> Column:
    global_mean, global_variance = baselines.everyone.first()
    account_weight = F.col("payments") / (F.col("payments") + _PRIOR_PAYMENT_COUNT)
    mean = account_weight * F.col("mean") + (1 - account_weight) * lit(global_mean)
    variance = account_weight * F.col("variance") + (1 - account_weight) * lit(
        global_variance
    )
    excess = greatest(_log_amount() - mean, lit(0.0))
    return try_divide(excess * excess, 2 * variance)


def _feature_surprisal(feature: str) -> Column:
    return when(
        F.col(feature).isNotNull() & F.col(f"{feature}_uses").isNull(),
        F.col(f"{feature}_novelty"),
    )
