"""Each batch job equals its reference SQL, run by DuckDB over the same stored tables."""

from __future__ import annotations

import os

import pytest

import oracle
from connwatch.plans import (delivery, delivery_sql, detection, detection_sql, ingest, ingest_sql, logs, logs_sql,
                             records, records_sql, repair, repair_sql, status, status_sql)

CASES = [
    (detection, detection_sql, ["current_device_status", "detection_confusion_matrix",
                                "detection_quality_by_attack_type", "device_attack_share", "top_attacking_devices",
                                "feature_drift", "tune_attack_threshold"]),
    (logs, logs_sql, ["parse_log_events", "flatten_log_events", "select_model_features", "quarantine_log_messages",
                      "hourly_device_traffic", "devices_last_seen", "delivery_delay_profile", "late_log_events",
                      "dedupe_log_messages", "approx_top_services", "unseen_category_values",
                      "rejects_by_reason_per_hour"]),
    (status, status_sql, ["latest_device_status", "device_status_view", "latest_status_by_event_time",
                          "status_flips", "attack_episodes", "device_state_history", "status_confusion_counts",
                          "read_status_events"]),
    (records, records_sql, ["split_by_class", "class_counts", "category_domains", "category_frequencies",
                            "label_value_audit", "feature_profile", "running_class_counts", "standardize_features",
                            "predict_attack", "fixed_model_metrics", "fit_scaler", "dedupe_labelled_records"]),
    (repair, repair_sql, ["repair_rejected_messages"]),
    (delivery, delivery_sql, ["recover_lost_verdicts", "stream_latency_by_minute", "status_at_arrival"]),
    (ingest, ingest_sql, ["read_connections_csv", "csv_parse_errors", "load_connection_csv"]),
]

PARAMS = [(m, s, n) for m, s, names in CASES for n in names]


@pytest.mark.parametrize("module,sql_module,name", PARAMS, ids=[p[2] for p in PARAMS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, tables_root, module, sql_module, name, scale):
    folder = os.path.join(tables_root, scale)
    job = getattr(module, f"{name}_table")
    sql = getattr(sql_module, f"{name.upper()}_SQL")
    oracle.compare(job(spark, folder), sql, folder)


STREAM_CASES = [
    ("streaming_detection", "connwatch.streaming.detection", "streaming_detection_table"),
    ("read_log_stream", "connwatch.streaming.logs", "read_log_stream_table"),
    ("streaming_class_counts", "connwatch.streaming.logs", "streaming_class_counts_table"),
    ("archive_status_events", "connwatch.streaming.status", "archive_status_events_table"),
    ("attack_counts_per_minute", "connwatch.streaming.status", "attack_counts_per_minute_table"),
    ("device_status_board", "connwatch.streaming.status", "device_status_board_table"),
    ("upsert_device_status", "connwatch.plans.device_state", "upsert_device_status_table"),
    ("backfill_detection", "connwatch.plans.backfill", "backfill_detection_table"),
    ("to_status_events", "connwatch.plans.detection", "to_status_events_table"),
]


@pytest.mark.parametrize("name,module,func", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_final_result_matches_reference_sql(spark, small, name, module, func):
    import importlib

    from connwatch.plans import detection_sql
    from connwatch.streaming import streaming_sql
    job = getattr(importlib.import_module(module), func)
    sql = getattr(streaming_sql, f"{name.upper()}_SQL", None) or getattr(detection_sql, f"{name.upper()}_SQL")
    oracle.compare(job(spark, small), sql, small)
