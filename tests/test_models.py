"""Every model beats a simple baseline on held-out data, handles edge-case rows, and has no label leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tallyflow.plans.expected_sql import load_sql
from tallyflow.plans.models.anomalies import transaction_anomaly_scores
from tallyflow.plans.models.categories import infer_merchant_category
from tallyflow.plans.models.forecast import forecast_category_volume
from tallyflow.plans.models.predictions import (
    DEFAULT_CUTOFF,
    predict_customer_feedback,
    predict_shipping_cost,
)
from tallyflow.plans.models.recommendations import recommend_products
from tallyflow.plans.models.segments import account_segments
from tallyflow.schemas import MERCHANT_CATEGORIES
from tests.builders import (
    make_document,
    item,
    make_landed_document,
    make_messages,
    make_stored_row,
    make_uuid,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
)

DECEMBER = datetime(2024, 12, 1)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def samples(request, sample_dir):
    return sample_dir(request.param)


@pytest.fixture
def many_samples(sample_dir):
    """The larger sample dataset, for metrics that would be too noisy on the smaller one."""
    return sample_dir("sf0.1")


def _query_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def _write_with_altered_labels(odd_tables, tmp_path, **overrides) -> str:
    """Write the edge-case stored transactions, applying the overrides to rows on or after the prediction cutoff."""
    rows = [
        (
            row | overrides
            if row["transaction_date"] and row["transaction_date"] >= DEFAULT_CUTOFF
            else row
        )
        for row in odd_tables["stored_transactions"]
    ]
    return write_tables(tmp_path, stored_transactions=rows)


def _transaction_ids_since_cutoff(odd_tables) -> list[str]:
    rows = odd_tables["stored_transactions"]
    return sorted(
        row["transaction_id"]
        for row in rows
        if (row["transaction_date"] or date.min) >= DEFAULT_CUTOFF
    )


def test_feedback_model_meets_auc_and_calibration_thresholds(spark, samples):
    predictions = (
        predict_customer_feedback(spark, samples)
        .filter("customer_feedback IS NOT NULL")
        .toArrow()
    )
    labels = predictions["customer_feedback"].to_numpy()
    probabilities = predictions["probability"].to_numpy()
    auc = (np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1) / 2
    assert auc >= 0.70
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.08)


def test_feedback_model_scores_edge_case_rows_without_label_leakage(
    spark, odd_tables, odd_dir, tmp_path
):
    predictions_df = predict_customer_feedback(spark, odd_dir).drop("customer_feedback")
    assert collect_sorted_values(
        predictions_df, "transaction_id"
    ) == _transaction_ids_since_cutoff(odd_tables)
    for probability, predicted in collect_sorted_values(
        predictions_df, "probability", "predicted"
    ):
        assert 0 <= probability <= 1 and predicted == (probability >= 0.5)
    relabelled_df = predict_customer_feedback(
        spark, _write_with_altered_labels(odd_tables, tmp_path, customer_feedback=True)
    )
    assert_same_rows(
        collect_rows(relabelled_df.drop("customer_feedback")),
        collect_rows(predictions_df),
    )


def test_feedback_model_predicts_positive_when_all_training_labels_are_positive(
    spark, tmp_path
):
    rows = [
        make_stored_row(1),
        make_stored_row(2),
        make_stored_row(3, transaction_date=DEFAULT_CUTOFF),
    ]
    predictions_df = predict_customer_feedback(
        spark, write_tables(tmp_path, stored_transactions=rows)
    )
    assert collect_sorted_values(predictions_df, "predicted") == [True]


def test_shipping_model_beats_per_method_mean_baseline(spark, samples):
    [(baseline_error,)] = _query_rows(
        f"""WITH costs AS (SELECT *, transaction_date < '{DEFAULT_CUTOFF}' AS known FROM stored_transactions
                           WHERE isfinite(shipping_cost))
            SELECT avg(abs(shipping_cost - coalesce(usual, overall))) FILTER (NOT known)
            FROM (SELECT *, avg(shipping_cost) FILTER (known) OVER (PARTITION BY shipping_method) AS usual,
                         avg(shipping_cost) FILTER (known) OVER () AS overall FROM costs)""",
        samples,
    )
    costs = collect_sorted_values(
        predict_shipping_cost(spark, samples).dropna(),
        "shipping_cost",
        "predicted_cost",
    )
    assert (
        np.mean(
            [abs(cost - predicted) for cost, predicted in costs if math.isfinite(cost)]
        )
        < baseline_error
    )


def test_shipping_model_scores_edge_case_rows_without_cost_or_amount_leakage(
    spark, odd_tables, odd_dir, tmp_path
):
    predictions_df = predict_shipping_cost(spark, odd_dir).drop("shipping_cost")
    assert collect_sorted_values(
        predictions_df, "transaction_id"
    ) == _transaction_ids_since_cutoff(odd_tables)
    assert all(
        0 <= cost < math.inf
        for cost in collect_sorted_values(predictions_df, "predicted_cost")
    )
    relabelled_df = predict_shipping_cost(
        spark,
        _write_with_altered_labels(
            odd_tables, tmp_path, shipping_cost=99.0, amount=1.0
        ),
    )
    assert_same_rows(
        collect_rows(relabelled_df.drop("shipping_cost")), collect_rows(predictions_df)
    )


def test_forecast_beats_trailing_four_week_mean(spark, many_samples):
    baseline_sql = """SELECT merchant_category, count(*) / 28 FROM stored_transactions
                WHERE transaction_date BETWEEN '2024-10-04' AND '2024-10-31' GROUP BY ALL"""
    recent_mean = dict(_query_rows(baseline_sql, many_samples))
    forecast_df = forecast_category_volume(spark, many_samples)
    daily_counts = collect_sorted_values(
        forecast_df, "merchant_category", "forecast_count", "actual_count"
    )
    assert len(daily_counts) == 84
    error = sum(abs(forecast - actual) for _, forecast, actual in daily_counts)
    assert error <= 0.9 * sum(
        abs(recent_mean[category] - actual) for category, _, actual in daily_counts
    )


def test_forecast_trains_on_full_history(spark, tmp_path):
    start = date(2024, 11, 1)
    steady_rows = [
        make_stored_row(age, transaction_date=start - timedelta(days=age))
        for age in range(1, 701)
    ]
    old_rows = [
        make_stored_row(1_000 + age, transaction_date=start - timedelta(days=age))
        for age in range(561, 701)
    ]
    forecasts = [
        forecast_category_volume(
            spark,
            write_tables(tmp_path / name, stored_transactions=rows),
            start,
            days=1,
        )
        for name, rows in (("steady", steady_rows), ("falling", steady_rows + old_rows))
    ]
    [steady_count], [falling_count] = (
        collect_sorted_values(df.filter("merchant_category = 'Food'"), "forecast_count")
        for df in forecasts
    )
    assert steady_count == pytest.approx(1.0) and falling_count < 0.9


def test_forecast_reports_actuals_without_training_on_them(
    spark, odd_tables, odd_dir, tmp_path
):
    spike_rows = [
        make_stored_row(1_000 + i, transaction_date=date(2024, 11, 1))
        for i in range(50)
    ]
    spike_dir = write_tables(
        tmp_path, stored_transactions=odd_tables["stored_transactions"] + spike_rows
    )
    baseline_df, spike_df = (
        forecast_category_volume(spark, data_dir) for data_dir in (odd_dir, spike_dir)
    )
    assert_same_rows(
        collect_rows(spike_df.drop("actual_count")),
        collect_rows(baseline_df.drop("actual_count")),
    )
    assert all(
        0 <= count < math.inf
        for count in collect_sorted_values(spike_df, "forecast_count")
    )
    actuals = collect_sorted_values(
        spike_df.filter("actual_count > 0"),
        "merchant_category",
        "forecast_date",
        "actual_count",
    )
    assert actuals == [("Food", date(2024, 11, 1), 50)]


def test_category_model_accuracy_is_at_least_80_percent(spark, samples):
    pairs = collect_sorted_values(
        infer_merchant_category(spark, samples),
        "merchant_category",
        "predicted_category",
    )
    assert (
        np.mean(
            [
                label == predicted
                for label, predicted in pairs
                if label in MERCHANT_CATEGORIES
            ]
        )
        >= 0.8
    )


def test_category_model_trains_only_on_labelled_documents_before_cutoff(
    spark, tmp_path
):
    def make_sale(doc_id, received_at, category, *items):
        return make_landed_document(
            doc_id,
            received_at,
            merchant_category=category,
            transaction_items=list(items),
        )

    november = datetime(2024, 11, 30, 23, 59)
    documents = [
        make_sale(1, november, "Food", item("jam")),
        make_sale(2, november, "Retail", item("nails"), item("nails")),
        make_sale(3, november, "food", item("jam", None, math.nan), None),
        *[
            make_sale(doc_id, DECEMBER, "Entertainment", item("jam"))
            for doc_id in (4, 5, 6)
        ],
        make_sale(7, DECEMBER, None, item("never seen", 2**31 - 1, math.inf)),
        make_sale(8, DECEMBER, None, item(None)),
    ]
    predictions_df = infer_merchant_category(
        spark, write_tables(tmp_path, transaction_docs=documents)
    )
    expected = [(make_uuid(doc_id), "Food") for doc_id in (3, 4, 5, 6)] + [
        (make_uuid(7), "Retail")
    ]
    assert (
        collect_sorted_values(predictions_df, "transaction_id", "predicted_category")
        == expected
    )


def _split_purchases_by_cutoff(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Split each account's purchased products into train (before December) and test (December onward) sets."""
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    latest_sql = load_sql("latest_documents")
    sql = f"SELECT account_number, unnest(transaction_items).product_name, received_at FROM ({latest_sql})"
    for account, product, received_at in _query_rows(sql, data_dir):
        if account is not None and product is not None:
            (train_purchases if received_at < DECEMBER else test_purchases)[
                account
            ].add(product)
    return train_purchases, test_purchases


def _get_validated_recommendations(
    spark, data_dir: str, train_purchases: dict[str, set]
) -> dict[str, list]:
    """Return each account's ranked products, asserting they are new to it, distinct and fill the top 10 where possible."""
    known_products = set().union(*train_purchases.values())
    recommendations = defaultdict(list)
    columns = ["account_number", "product_rank", "score", "product_name"]
    for account, *rec in collect_sorted_values(
        recommend_products(spark, data_dir), *columns
    ):
        recommendations[account].append(rec)
    assert recommendations.keys() <= train_purchases.keys()
    for account, purchased in train_purchases.items():
        ranks, scores, products = (
            [rec[index] for rec in recommendations[account]] for index in range(3)
        )
        assert ranks == list(range(1, min(10, len(known_products - purchased)) + 1))
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        assert (
            len(set(products)) == len(products)
            and set(products) <= known_products - purchased
        )
    return {
        account: [product for _, _, product in recs]
        for account, recs in recommendations.items()
    }


def test_recommendation_hits_beat_popularity_baseline_by_50_percent(
    spark, many_samples
):
    train_purchases, test_purchases = _split_purchases_by_cutoff(many_samples)
    recommendations = _get_validated_recommendations(
        spark, many_samples, train_purchases
    )
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        account: [
            name for name in best_sellers if name not in train_purchases[account]
        ][:10]
        for account in train_purchases
    }
    hits = [
        sum(
            len(test_purchases[account] & set(recs[account]))
            for account in train_purchases
        )
        for recs in (recommendations, baseline)
    ]
    assert hits[0] >= 1.5 * hits[1]


def test_recommendations_handle_accounts_that_bought_nearly_every_product(
    spark, odd_dir
):
    assert any(
        _get_validated_recommendations(
            spark, odd_dir, _split_purchases_by_cutoff(odd_dir)[0]
        ).values()
    )


def test_segments_are_compact_and_non_empty(spark, samples):
    accounts = account_segments(spark, samples).toArrow()
    log_features = [
        np.log(accounts["transaction_count"]),
        np.log(accounts["avg_amount"]),
    ]
    points = np.column_stack(
        [*log_features, accounts["deposit_share"], accounts["discount_share"]]
    )
    points, segments = (points - points.mean(axis=0)) / points.std(axis=0), accounts[
        "segment"
    ].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9
    assert distances[np.arange(len(points)), segments].sum() <= 0.55 * (points**2).sum()


def test_segment_features_match_sql_for_edge_case_accounts(spark, odd_dir):
    features_sql = """
        SELECT account_number, count(*) AS transaction_count, avg(amount) AS avg_amount,
               avg(((transaction_type = 'deposit') IS TRUE)::INT) AS deposit_share,
               avg((discount_applied IS TRUE)::INT) AS discount_share
        FROM stored_transactions WHERE account_number IS NOT NULL AND isfinite(amount) AND amount > 0 GROUP BY ALL"""
    assert_same_rows(
        collect_rows(account_segments(spark, odd_dir).drop("segment")),
        run_sql(features_sql, odd_dir).to_pylist(),
    )


@pytest.mark.parametrize("count", [1, 3])
def test_identical_accounts_share_a_segment(spark, tmp_path, count):
    rows = [make_stored_row(i, account_number=str(i)) for i in range(count)]
    segments = collect_sorted_values(
        account_segments(spark, write_tables(tmp_path, stored_transactions=rows)),
        "segment",
    )
    assert len(segments) == count and len(set(segments)) == 1


def test_injected_anomalies_score_above_normal_payments_and_report_reason(
    spark, tmp_path
):
    # A synthetic account with a stable history, and payments that each deviate in one feature.
    history = [make_stored_row(100 + i, amount=9.0 + i % 3) for i in range(30)]
    outliers = {
        "amount": 900.0,
        "location": "Faraway",
        "merchant_name": "Night Casino",
        "currency": "GBP",
    }
    anomalous_docs = [
        make_document(i, **{name: value})
        for i, (name, value) in enumerate(outliers.items(), start=1)
    ]
    normal_docs = [
        make_document(5),
        make_document(6, location=" ALDER", amount=None),
        make_document(7, account_number="new"),
    ]
    data_dir = write_tables(
        tmp_path,
        stored_transactions=history,
        topic_messages=make_messages(*anomalous_docs, *normal_docs),
    )
    actual = collect_sorted_values(
        transaction_anomaly_scores(spark, data_dir),
        "transaction_id",
        "anomaly_score",
        "main_reason",
    )
    assert [reason for _, _, reason in actual[:4]] == [
        "amount",
        "town",
        "merchant",
        "currency",
    ]
    assert min(score for _, score, _ in actual[:4]) > 10 * max(
        score for _, score, _ in actual[4:]
    )


def test_every_distinct_edge_case_transaction_gets_a_finite_anomaly_score(
    spark, odd_dir
):
    scored_rows = collect_sorted_values(
        transaction_anomaly_scores(spark, odd_dir),
        "partition_id",
        "log_offset",
        "anomaly_score",
    )
    expected_keys = _query_rows(
        f"SELECT partition_id, log_offset FROM ({load_sql('distinct_topic_transactions')})",
        odd_dir,
    )
    assert [row[:2] for row in scored_rows] == sorted(expected_keys)
    assert all(0 <= score < math.inf for _, _, score in scored_rows)
