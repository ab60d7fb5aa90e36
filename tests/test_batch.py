"""Stored-table jobs: write once, resume after a stop, incremental ingest,
hourly table update, partitioned store, catalog upsert, named queries."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from eventlens.operators import rankings
from eventlens.plans import catalog, jobs


def _files(folder):
    out = []
    for root, _dirs, names in os.walk(folder):
        for n in names:
            p = os.path.join(root, n)
            out.append((p, os.path.getmtime(p)))
    return sorted(out)


def _event(i, created="2026-03-14T05:06:07Z", type_="PushEvent", size=2, repo="o/r"):
    # made-up event line for the test
    return ('{"id": "%s", "type": "%s", "created_at": "%s", "repo": {"id": 1, "name": "%s"}, '
            '"payload": {"size": %d, "commits": [{"message": "fix bug"}]}}' % (i, type_, created, repo, size))


def _write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, texts in files.items():
        with gzip.open(os.path.join(folder, name), "wb") as fh:
            fh.write(("\n".join(texts) + "\n").encode())


def _lines(spark, files):
    rows = [(name, i + 1, t) for name, texts in files.items() for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_named_queries(spark, data_dir):
    events = jobs.events(spark, data_dir)
    preview = catalog.run_named_query(events)
    assert spark_rows(preview) == spark_rows(rankings.languages_by_prs(events))[:10]
    for title in catalog.titles():
        assert catalog.run_named_query(events, title, 3).count() <= 3
    with pytest.raises(KeyError):
        catalog.run_named_query(events, "No such ranking")
    out = catalog.sql_over_events(spark, events, "SELECT count(*) AS n FROM events")
    assert out.first().n == events.count()


def _failing(spark):
    error = F.raise_error(F.lit("made up for the test")).cast("bigint")
    return spark.range(9).select(F.when(F.col("id") >= 0, error).otherwise(F.col("id")).alias("id"))
