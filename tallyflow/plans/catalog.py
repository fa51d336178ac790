"""Registry of all jobs by name, grouped by output type."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyflow.plans.accounts import habits, statements
from tallyflow.plans.ingest import feed, landing
from tallyflow.plans.models import (
    anomalies,
    categories,
    forecast,
    predictions,
    recommendations,
    segments,
)
from tallyflow.plans.quality import arrivals, fields, offsets, values
from tallyflow.plans.risk import ledger_checks, networks, outliers
from tallyflow.plans.sales import estimates, products, spending, terms
from tallyflow.plans.store import audits, history, merges
from tallyflow.plans.streams import replays
from tallyflow.plans.summaries import baskets, totals

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


# Batch jobs that only return their result.
REPORTS = _index_by_name(
    landing.flatten_line_items,
    landing.dedup_transactions,
    landing.recover_quarantined_messages,
    baskets.transaction_summary,
    baskets.message_summary,
    baskets.first_delivery_summary,
    baskets.account_summary,
    baskets.account_summary_pages,
    totals.merchant_rollup,
    totals.category_rollup,
    totals.account_running_total,
    totals.account_running_total_by_entry,
    audits.reconcile_topic_with_store,
    audits.conflicting_transaction_ids,
    audits.redelivery_overcount,
    history.transaction_version_history,
    arrivals.daily_ingest_totals,
    arrivals.late_arrival_audit,
    arrivals.allowed_delay_tradeoff,
    arrivals.repeat_memory_tradeoff,
    fields.field_quality_profile,
    fields.unknown_field_report,
    offsets.offset_gaps,
    offsets.consumer_lag,
    values.target_type_violations,
    values.value_range_violations,
    habits.account_cohort_retention,
    habits.recurring_payments,
    statements.account_monthly_statement,
    statements.account_rolling_totals,
    statements.average_daily_balance,
    estimates.approx_active_accounts,
    estimates.approx_amount_quantiles,
    estimates.approx_frequent_products,
    products.top_products_by_category,
    products.products_bought_together,
    products.frequent_product_sets,
    spending.spending_cube,
    spending.category_totals_in_usd,
    spending.merchant_monthly_growth,
    terms.shipping_method_report,
    terms.discount_feedback_report,
    ledger_checks.suspected_double_charges,
    ledger_checks.balance_breaks,
    ledger_checks.amount_basket_gaps,
    networks.linked_account_groups,
    networks.merchant_influence_rank,
    outliers.unusual_amounts,
    anomalies.transaction_anomaly_scores,
    categories.infer_merchant_category,
    forecast.forecast_category_volume,
    predictions.predict_customer_feedback,
    predictions.predict_shipping_cost,
    recommendations.recommend_products,
    segments.account_segments,
)

# Jobs that write their own tables or files under an ``output_dir``.
LOADS = _index_by_name(
    feed.publish_transaction_feed,
    feed.feed_to_table_end_to_end,
    landing.decode_messages,
    landing.quarantine_bad_messages,
    landing.clean_priced_items,
    totals.restate_account_daily_windows,
    history.account_details_history,
    merges.backfill_merge_into_store,
    merges.compact_change_log,
)

# Streaming jobs that replay an archive. They write their output and checkpoints under an ``output_dir``.
REPLAYS = _index_by_name(
    replays.stream_upsert_transactions,
    replays.stream_upsert_bounded_state,
    replays.stream_upsert_last_message,
    replays.stream_summaries_to_json,
    replays.stream_summaries_to_csv,
    replays.stream_all_outputs,
    replays.resume_from_saved_offsets,
    replays.stream_decoded_messages,
    replays.stream_priced_items,
    replays.stream_category_rollup,
    replays.stream_merchant_rollup,
    replays.stream_account_daily_windows,
    replays.stream_untimely_transactions,
    replays.stream_minute_windows,
    replays.stream_daily_top_merchants,
    replays.stream_rollup_from_changes,
    replays.stream_account_summary,
    replays.stream_running_total,
    replays.stream_topic_running_total,
    replays.stream_latest_balance,
    replays.stream_account_sessions,
    replays.stream_dormant_accounts,
    replays.stream_dedup_by_id,
    replays.stream_velocity_alerts,
    replays.stream_deposit_outflow_pairs,
    replays.stream_new_location_alerts,
    replays.stream_anomaly_scores,
    replays.stream_merchant_fraud_rates,
    replays.stream_archive_topic,
)

JOBS = REPORTS | LOADS | REPLAYS
