"""Streaming jobs: results equal the batch answer, whatever the batching,
and a stopped job restarts from its checkpoint with nothing lost or doubled."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from compare import spark_rows
from eventlens.operators import derive, rankings, repos
from eventlens.schema import flatten_events
from eventlens.sources import lines as LN
from eventlens.streaming import jobs as S


def _event(i, created, type_="PushEvent", size=2, repo="o/r", base=None):
    # made-up event line for the test
    pr = ""
    if base is not None:
        pr = (', "pull_request": {"base": {"repo": {"id": %d, "name": "%s", "language": "Go", '
              '"forks_count": %d}}}' % (base[0], base[1], base[2]))
    return ('{"id": "%s", "type": "%s", "created_at": "%s", "repo": {"id": 1, "name": "%s"}, '
            '"payload": {"size": %d%s}}' % (i, type_, created, repo, size, pr))


FILES = [
    ("2026-03-14-5-s000.json.gz", [_event("a", "2026-03-14T05:06:07Z"), "oops",
                                   _event("b", "2026-03-14T05:10:00Z", repo="x/y"),
                                   _event("a", "2026-03-14T05:06:07.000Z")]),
    ("2026-03-14-6-s000.json.gz", [_event("c", "2026-03-14T06:01:00Z", "PullRequestEvent", base=(9, "o/r", 5)),
                                   _event("b", "2026-03-14T05:10:00Z", repo="x/y")]),
    ("2026-03-14-7-s000.json.gz", [_event("d", "2026-03-14T07:30:00Z", size=0),
                                   _event("e", "2026-03-14T02:00:00Z", size=7),
                                   _event("f", "2026-03-14T07:40:00Z", "PullRequestEvent", base=(9, "o/r2", 6))]),
    ("2026-03-14-8-s000.json.gz", [_event("g", "2026-03-14T08:05:00Z", "WatchEvent"), "",
                                   _event("h", "2026-03-14T08:06:00Z")]),
]


def _deliver(folder, files, start=1_700_000_000):
    os.makedirs(folder, exist_ok=True)
    for i, (name, texts) in enumerate(files):
        path = os.path.join(folder, name)
        with gzip.open(path, "wb") as fh:
            fh.write(("\n".join(texts) + "\n").encode())
        os.utime(path, (start + 10 * i, start + 10 * i))


def _all_lines(spark, files):
    rows = [(n, i + 1, t) for n, texts in files for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _settings(scratch, name, per_trigger=1):
    return S.StreamSettings(checkpoint=os.path.join(scratch, name), max_files_per_trigger=per_trigger)


def test_ingest_restarts_without_loss_or_doubles(spark, scratch):
    src = os.path.join(scratch, "src")
    events_at, quarantine_at = os.path.join(scratch, "events"), os.path.join(scratch, "quarantine")
    settings = _settings(scratch, "ckpt")
    _deliver(src, FILES[:2])
    S.stream_event_ingest(spark, src, events_at, quarantine_at, settings)
    _deliver(src, FILES[2:], start=1_700_001_000)
    S.stream_event_ingest(spark, src, events_at, quarantine_at, settings)   # restart
    S.stream_event_ingest(spark, src, events_at, quarantine_at, settings)   # nothing new
    got = sorted(spark_rows(S.stored_stream_events(spark, events_at)))
    want = sorted(spark_rows(flatten_events(LN.valid_events(_all_lines(spark, FILES)))))
    assert got == want
    bad = spark.read.parquet(quarantine_at).collect()
    assert sorted((r.file_name, r.line_no, r.reason) for r in bad) == [
        ("2026-03-14-5-s000.json.gz", 2, "not_json"), ("2026-03-14-8-s000.json.gz", 2, "blank")]


def test_dedupe_keeps_first_delivery(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "firsts")
    _deliver(src, FILES)
    S.stream_dedupe_events(spark, src, out, _settings(scratch, "ckpt", per_trigger=2))
    rows = S.stored_stream_events(spark, out).collect()
    assert sorted(r.id for r in rows) == list("abcdefgh")
    assert [r.created_at for r in rows if r.id == "a"] == ["2026-03-14T05:06:07Z"]


def test_running_counts_match_batch(spark, scratch):
    src = os.path.join(scratch, "src")
    _deliver(src, FILES)
    events = LN.valid_events(_all_lines(spark, FILES))
    counts_at, totals_at = os.path.join(scratch, "types"), os.path.join(scratch, "repos")
    S.stream_event_type_counts(spark, src, counts_at, _settings(scratch, "c1"))
    S.stream_repo_event_counts(spark, src, totals_at, _settings(scratch, "c2", per_trigger=3))
    assert sorted(spark_rows(spark.read.parquet(counts_at))) == sorted(
        spark_rows(rankings.event_type_counts(events, k=None)))
    assert sorted(spark_rows(spark.read.parquet(totals_at))) == sorted(
        spark_rows(rankings.repos_by_events(events, k=None)))


def test_hourly_counts_within_bounds(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "hourly")
    _deliver(src, FILES)
    settings = _settings(scratch, "ckpt")
    S.stream_hourly_commit_counts(spark, src, out, settings)
    got = {(r.name, r.date_hour): r.commit_count for r in S.hourly_commit_totals(spark, out, settings.checkpoint).collect()}
    full = {(r.name, r.date_hour): r.commit_count for r in derive.hourly_commit_counts(
        LN.valid_events(_all_lines(spark, FILES))).collect()}
    # every on-time hour is present with its full sum; the 02:00 push came
    # five hours late and may be dropped
    late = [k for k in full if k[1].hour == 2]
    for k, v in full.items():
        if k in late:
            assert got.get(k, v) == v
        else:
            assert got[k] == v
    assert set(got) <= set(full)
    written = S.read_batches(spark, out).collect()
    assert written and all(r.date_hour.hour < 8 for r in written)   # closed hours only


def test_catalog_upsert_matches_batch_merge(spark, scratch, data_dir):
    src, cat = os.path.join(scratch, "src"), os.path.join(scratch, "catalog")
    _deliver(src, FILES)
    start = spark.createDataFrame(
        [(9, "o/old", "o", "d", "C", 1, 1, 1, False, dt.datetime(2026, 3, 1))],
        "repo_id bigint, full_name string, owner_login string, description string, language string, "
        "forks_count bigint, open_issues_count bigint, stargazers_count bigint, is_fork boolean, "
        "updated_at timestamp")
    start.write.parquet(cat)
    S.stream_repo_catalog_upsert(spark, src, cat, _settings(scratch, "ckpt"))
    got = spark_rows(spark.read.parquet(cat))
    want = spark_rows(repos.merge_repo_catalog(start, repos.repo_latest_snapshot(
        LN.valid_events(_all_lines(spark, FILES)))))
    assert sorted(got) == sorted(want)
    assert [r[1] for r in got] == ["o/r2"]


def test_dedupe_restart_ignores_late_copies(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "firsts")
    settings = _settings(scratch, "ckpt")
    _deliver(src, FILES[:1])
    S.stream_dedupe_events(spark, src, out, settings)
    # a later run sees copies of ids stored in the first run, and new ids
    late = [("2026-03-14-9-s000.json.gz", [_event("a", "2026-03-14T05:06:07.000Z"), _event("z", "2026-03-14T09:00:00Z")])]
    _deliver(src, FILES[1:] + late, start=1_700_002_000)
    S.stream_dedupe_events(spark, src, out, settings)
    rows = S.stored_stream_events(spark, out).collect()
    assert sorted(r.id for r in rows) == list("abcdefgh") + ["z"]
    assert [r.created_at for r in rows if r.id == "a"] == ["2026-03-14T05:06:07Z"]
