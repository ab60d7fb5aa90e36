"""Backlog of pull requests, returning contributors and past repository names."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import assert_same
from eventlens.operators.backlog import PULL_REQUEST_BACKLOG_SQL, pull_request_backlog
from eventlens.operators.catalog_history import REPO_CATALOG_HISTORY_SQL
from eventlens.operators.retention import CONTRIBUTOR_RETENTION_SQL
from eventlens.plans import jobs
from eventlens.schema import EVENT_SCHEMA

FOLDERS = pytest.mark.parametrize("folder, tables", [("data_dir", "duck"), ("odd_dir", "duck_odd")])


@FOLDERS
@pytest.mark.parametrize("job, sql", [(jobs.pull_request_backlog, PULL_REQUEST_BACKLOG_SQL),
                                      (jobs.contributor_retention, CONTRIBUTOR_RETENTION_SQL),
                                      (jobs.repo_catalog_history, REPO_CATALOG_HISTORY_SQL)])
def test_histories_match_sql(spark, request, folder, tables, job, sql):
    assert_same(job(spark, request.getfixturevalue(folder)), request.getfixturevalue(tables), sql)


def request_event(number: int, kind: str, action: str | None, at: str) -> dict:
    return {"id": f"{number}{at}{action}", "type": kind, "created_at": at, "repo": {"id": 1},
            "payload": {"action": action, "pull_request": {"id": number}}}


def test_backlog_follows_reopened_requests(spark):
    # Events made up for the test: request 1 waits for years, 2 is closed and
    # opened at one instant, then opened again.
    log = [request_event(1, "PullRequestEvent", "opened", "2020-02-29T10:00:00Z"),
           request_event(2, "PullRequestEvent", "opened", "2019-12-31T23:59:59Z"),
           request_event(2, "PullRequestEvent", "closed", "2023-05-01T08:00:00Z"),
           request_event(2, "PullRequestEvent", "reopened", "2023-05-01T08:00:00Z"),
           request_event(2, "PullRequestReviewEvent", None, "2023-05-02T00:00:00Z"),
           request_event(2, "PullRequestEvent", "reopened", "2023-05-02T09:00:00Z"),
           request_event(1, "PullRequestEvent", "closed", "2024-01-01T00:00:00Z")]
    frames = [spark.createDataFrame(part, EVENT_SCHEMA) for part in (log[::2], log[1::2] + log[:3])]
    found = sorted(tuple(row)[1:] for row in pull_request_backlog(*frames).collect())
    first, second, again = dt.datetime(2019, 12, 31, 23, 59, 59), dt.datetime(2020, 2, 29, 10), dt.datetime(2023, 5, 2, 9)
    assert found == [(dt.date(2019, 12, 31), 1, 1, first), (dt.date(2020, 2, 29), 2, 2, first),
                     (dt.date(2023, 5, 1), 1, 1, second), (dt.date(2023, 5, 2), 2, 1, second),
                     (dt.date(2024, 1, 1), 1, 0, again)]
