"""Derived tables, activity profiles, quality checks and repository
operators agree with their reference SQL on clean and odd tables."""

from __future__ import annotations

import pytest


def test_push_gap_is_exact_to_the_microsecond(spark):
    from eventlens.operators.sessions import repo_push_sessions

    times = ["2026-03-14T00:00:00.6Z", "2026-03-14T00:30:00.1Z", "2026-03-14T01:00:00.1Z"]  # gaps of 1799.5 and 1800 s
    rows = spark.createDataFrame([(t,) for t in times], "created_at string").selectExpr(
        "'PushEvent' type", "named_struct('name', 'o/r') repo", "named_struct('size', 1L) payload", "created_at")
    assert sorted(r.pushes for r in repo_push_sessions(rows).collect()) == [1, 2]
