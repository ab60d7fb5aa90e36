"""Hand-written edge cases for word counts, hour buckets, malformed lines
and report labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import mean_words_per_commit, word_count
from eventlens.operators import derive, rankings, reports
from eventlens.schema import EVENT_SCHEMA
from eventlens.sources import lines as LN

WORD_CASES = [
    ("", 1), ("   ", 1), ("fix bug", 2), (" a b ", 2), ("a  b", 3), ("a\nb", 1),
    ("a\tb c", 2), ("a\n\nb c", 2), ("a b \n", 2), ("\u00a0 a b", 2),
]


@pytest.mark.parametrize("message,words", WORD_CASES)
def test_word_count_cases(spark, message, words):
    df = spark.createDataFrame([(message,)], "m string")
    assert df.select(word_count(F.col("m"))).first()[0] == words


@pytest.mark.parametrize("messages,mean", [
    ([], 0.0),
    (["one", "two words"], 1.5),
    ([" ".join(["w"] * 20), "two words"], 11.0),
    ([" ".join(["w"] * 15)], 15.0),
    (None, None),
    (["fine", None], None),
])
def test_push_means(spark, messages, mean):
    df = spark.createDataFrame([(messages,)], "ms array<string>")
    assert df.select(mean_words_per_commit(F.col("ms"))).first()[0] == mean


def _events(spark, rows):
    # made-up nested events for the test: (id, type, created_at, repo name, size)
    data = [{"id": i, "type": t, "created_at": c, "repo": {"id": 1, "name": n},
             "payload": {"size": s, "commits": [{"message": "x y"}] * (s or 0)}} for i, t, c, n, s in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_commit_wordcount_cut_is_strict(spark):
    df = spark.createDataFrame(
        [({"commits": [{"message": " ".join(["w"] * 15)}]},), ({"commits": []},)],
        "payload struct<commits: array<struct<message: string>>>")
    df = df.select(F.lit("PushEvent").alias("type"), F.lit("1").alias("id"),
                   F.struct(F.lit("r").alias("name")).alias("repo"), "payload")
    assert [r.avg_commit_wordcount for r in derive.commit_wordcount(df).collect()] == [0.0]


def test_hour_boundaries_and_bad_times(spark):
    ev = _events(spark, [("1", "PushEvent", "2026-03-14T00:59:59Z", "o/r", 1),
                         ("2", "PushEvent", "2026-03-14T01:00:00Z", "o/r", 2),
                         ("3", "PushEvent", "not-a-date", "o/r", 3),
                         ("4", "PushEvent", "2026-02-30T01:00:00Z", "o/r", 4),
                         ("5", "PushEvent", "2026-03-14T01:30:00.000Z", "o/r", 5)])
    rows = {(r.date_hour.hour if r.date_hour else None): r.commit_count
            for r in derive.hourly_commit_counts(ev).collect()}
    assert rows == {0: 1, 1: 7, None: 7}


def test_no_pull_requests_gives_empty_language_ranking(spark):
    ev = _events(spark, [("1", "PushEvent", "2026-03-14T00:00:00Z", "o/r", 1)])
    assert rankings.languages_by_prs(ev).count() == 0


def test_malformed_line_counts_under_null_type(spark):
    lines = spark.createDataFrame(
        [("f", 1, '{"id": "1", "type": "PushEvent", "created_at": "2026-03-14T00:00:00Z"}'),
         ("f", 2, "{truncated")],  # made-up delivery lines for the test
        "file_name string, line_no bigint, line string")
    counts = {r.event_type: r.number_of_events
              for r in rankings.event_type_counts(LN.parsed_events(lines)).collect()}
    assert counts == {"PushEvent": 1, None: 1}


def test_hourly_report_labels_real_hours(spark):
    ev = _events(spark, [(str(i), "PushEvent", f"2026-03-14T{h:02d}:{i % 60:02d}:00Z", f"o/r{i}", 1 + i % 3)
                         for h in (5, 9, 14, 20) for i in range(h * 10, h * 10 + 6)])
    report = reports.hourly_tolerance_report(derive.hourly_commit_counts(ev), max_groups=3).collect()
    assert [r.hour for r in report] == [5, 9, 14]
