"""Each query with expected-result SQL returns the same rows as the SQL, at sf0.01
and on the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from oracle import assert_same_rows
from txnlake.plans import gold_queries as g
from txnlake.plans import gold_sql as GS
from txnlake.plans import silver_queries as s
from txnlake.plans import silver_sql as SS
from txnlake.plans import source_sql as XS
from txnlake.plans import stream_queries as t

CASES = [
    ("payload_flatten", s.payload_flatten_query, SS.PAYLOAD_FLATTEN_SQL),
    ("typed_casts", s.typed_casts_query, SS.TYPED_CASTS_SQL),
    ("drop_invalid", s.drop_invalid_query, SS.DROP_INVALID_SQL),
    ("dedup_by_event_id", s.dedup_by_event_id_query, SS.DEDUP_BY_EVENT_ID_SQL),
    ("timestamp_parse", s.timestamp_parse_query, SS.TIMESTAMP_PARSE_SQL),
    ("calendar_features", s.calendar_features_query, SS.CALENDAR_FEATURES_SQL),
    ("cyclic_hour", s.cyclic_hour_query, SS.CYCLIC_HOUR_SQL),
    ("amount_bin", s.amount_bin_query, SS.AMOUNT_BIN_SQL),
    ("rolling_avg_amount", s.rolling_avg_amount_query, SS.ROLLING_AVG_AMOUNT_SQL),
    ("amount_stats", s.amount_stats_query, SS.AMOUNT_STATS_SQL),
    ("amount_zscore", s.amount_zscore_query, SS.AMOUNT_ZSCORE_SQL),
    ("high_amount_flag", s.high_amount_flag_query, SS.HIGH_AMOUNT_FLAG_SQL),
    ("high_amount_transactions", s.high_amount_transactions, SS.HIGH_AMOUNT_TRANSACTIONS_SQL),
    ("silver", s.silver, SS.SILVER_JOB_SQL),
    ("incremental_silver", s.incremental_silver_query, SS.SILVER_JOB_SQL),
    ("latest_scores", g.latest_scores_query, GS.LATEST_SCORES_SQL),
    ("gold_fraud_scores", g.gold_fraud_scores_query, GS.GOLD_FRAUD_SCORES_SQL),
    ("surrogate_keys", g.surrogate_keys_query, GS.SURROGATE_KEYS_SQL),
    ("gold_by_customer", g.gold_by_customer_query, GS.GOLD_BY_CUSTOMER_SQL),
    ("gold_by_merchant", g.gold_by_merchant_query, GS.GOLD_BY_MERCHANT_SQL),
    ("gold_by_hour", g.gold_by_hour_query, GS.GOLD_BY_HOUR_SQL),
    ("transaction_feed", g.transaction_feed_query, GS.TRANSACTION_FEED_SQL),
    ("fraud_distribution", g.fraud_distribution_query, GS.FRAUD_DISTRIBUTION_SQL),
    ("fraud_alerts", g.fraud_alerts_query, GS.FRAUD_ALERTS_SQL),
    ("confusion_metrics", g.confusion_metrics_query, GS.CONFUSION_METRICS_SQL),
    ("roc_auc", g.roc_auc_query, GS.ROC_AUC_SQL),
    ("bronze_layer_checks", g.bronze_layer_checks_query, GS.BRONZE_LAYER_CHECKS_SQL),
    ("silver_layer_checks", g.silver_layer_checks_query, GS.SILVER_LAYER_CHECKS_SQL),
    ("gold_layer_checks", g.gold_layer_checks_query, GS.GOLD_LAYER_CHECKS_SQL),
    ("dropped_row_counts", g.dropped_row_counts_query, GS.DROPPED_ROW_COUNTS_SQL),
    ("redelivered_events", g.redelivered_events_query, GS.REDELIVERED_EVENTS_SQL),
    ("select_best_model", g.select_best_model_query, GS.SELECT_BEST_MODEL_SQL),
    ("model_metrics_panel", g.model_metrics_panel_query, GS.MODEL_METRICS_PANEL_SQL),
    ("event_stream_source", t.event_stream_source_query, XS.EVENT_STREAM_SOURCE_SQL),
    ("late_arrivals", g.late_arrivals_query, GS.LATE_ARRIVALS_SQL),
    ("ingest_batches", g.ingest_batches_query, GS.INGEST_BATCHES_SQL),
    ("model_version_comparison", g.model_version_comparison_query, GS.MODEL_VERSION_COMPARISON_SQL),
    ("score_drift", g.score_drift_query, GS.SCORE_DRIFT_SQL),
    ("customer_velocity_features", g.customer_velocity_features_query, GS.CUSTOMER_VELOCITY_FEATURES_SQL),
    ("customer_velocity", g.customer_velocity_query, GS.CUSTOMER_VELOCITY_SQL),
]

CLOCK = ("_ingested_at",)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, folder, name, query, sql):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(query(spark, tables), tables, sql, skip=CLOCK)
