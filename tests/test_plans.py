"""Plan shape: one JSON parse, no Python UDF, no event-row window in one task,
and statistics without a join."""

import os

from txnlake.plans import silver_queries as s
from txnlake.plans import gold_queries as g


def _plan(df, mode="formatted"):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_payload_is_parsed_once(spark, data_dir):
    df = s.drop_invalid_query(spark, os.path.join(data_dir, "sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1


def test_no_python_udfs_in_silver(spark, data_dir):
    text = _plan(s.silver(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rolling_window_is_partitioned(spark, data_dir):
    plan = s.rolling_avg_amount_query(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Window [avg" in plan
    # The event-row window is partitioned by block, never over one partition.
    window_lines = [line for line in plan.splitlines() if "Window [avg" in line]
    assert all("_block" in line for line in window_lines)


def test_dedup_has_partial_limit_before_shuffle(spark, data_dir):
    plan = s.dedup_by_event_id_query(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_amount_statistics_are_a_scalar_subquery(spark, data_dir):
    plan = s.amount_zscore_query(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Subquery" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = g.bronze_layer_checks_query(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string,topic:string,_kafka_partition:int,_kafka_offset:bigint,kafka_timestamp:timestamp>" in plan or "_ingested_at" not in plan.split("ReadSchema")[-1]


def test_bronze_diagnostics_parse_once(spark, data_dir):
    df = g.dropped_row_counts_query(spark, os.path.join(data_dir, "sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1 and "json_object_keys" not in optimized


def test_two_passes_over_silver_rows_clean_bronze_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for query in (s.amount_zscore_query, s.high_amount_transactions, g.transaction_feed_query, g.gold_layer_checks_query):
        assert "from_json" not in _plan(query(spark, folder))  # the rows it reads are cleaned and written
