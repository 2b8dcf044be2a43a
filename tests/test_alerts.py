"""Alerts on silent devices and unanswered messages, from streams that stop and go on.  All messages are made up."""

from __future__ import annotations

import os
from datetime import timedelta

import oracle
import pytest
from helpers import BASE, topic_rows
from connwatch.streaming import alerts, alerts_sql


def add(spark, folder, rows):
    """Append (hours after the start, value) to a stored topic."""
    for hours, value in rows:
        topic_rows(spark, [value], start=BASE + timedelta(hours=hours)).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("name", ["silent_devices", "unanswered_log_events"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alerts_match_reference_sql(spark, tables_root, name, scale):
    folder = os.path.join(tables_root, scale)
    assert oracle.compare(getattr(alerts, f"{name}_table")(spark, folder),
                          getattr(alerts_sql, f"{name.upper()}_SQL"), folder) > 5
