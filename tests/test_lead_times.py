"""Pull-request lead times and delivery gaps."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from compare import assert_same
from eventlens.operators.lead_times import PULL_REQUEST_LEAD_TIMES_SQL
from eventlens.plans import jobs
from eventlens.sources.lines import delivery_gap_report


@pytest.mark.parametrize("folder, tables", [("data_dir", "duck"), ("odd_dir", "duck_odd")])
def test_lead_times_match_sql(spark, request, folder, tables):
    found = jobs.pull_request_lead_times(spark, request.getfixturevalue(folder))
    assert_same(found, request.getfixturevalue(tables), PULL_REQUEST_LEAD_TIMES_SQL)


def test_gap_report_lists_hours_and_days_without_files(spark):
    # Deliveries made up for the test: two good files in one hour, one hour of
    # unusable lines only, a day without files, and a file two days later.
    good = json.dumps({"id": "1", "type": "PushEvent", "created_at": "2026-03-14T05:06:07Z"})
    rows = [("2026-03-14-5-a.json.gz", 1, good), ("2026-03-14-5-a.json.gz", 2, "{broken"),
            ("2026-03-14-5-b.json.gz", 1, good), ("2026-03-14-10-a.json.gz", 1, "{broken"),
            ("2026-03-16-0.json.gz", 1, good)]
    report = delivery_gap_report(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    found = {row.date_hour: tuple(row)[1:] for row in report.collect()}
    start = dt.datetime(2026, 3, 14)
    assert sorted(found) == [start + dt.timedelta(hours=h) for h in range(72)]
    filled = {5: (2, 3, 2, False), 10: (1, 1, 0, True), 48: (1, 1, 1, False)}
    for hour in range(72):
        assert found[start + dt.timedelta(hours=hour)] == filled.get(hour, (0, 0, 0, True))


def test_gap_report_of_no_lines_is_empty(spark):
    assert delivery_gap_report(spark.createDataFrame([], "file_name string, line_no bigint, line string")).isEmpty()
