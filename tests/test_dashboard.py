"""The stored dashboard against the rankings run day by day."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventlens.operators.positions import with_positions
from eventlens.operators.rankings import RANKINGS
from eventlens.plans import dashboard, jobs
from eventlens.sources.lines import delivery_day, parsed_events

LINE = "file_name string, line_no bigint, line string"


def day_by_day(lines) -> dict:
    """(day, title, position) to label and value, from one query per day and ranking."""
    found = {}
    for (day,) in lines.select(delivery_day(F.col("file_name"))).distinct().collect():
        events = parsed_events(lines.where(delivery_day(F.col("file_name")) == F.lit(day))).cache()
        for title, ranking in RANKINGS.items():
            found |= {(day, title, at): tuple(row)[:2] for at, row in enumerate(ranking(events).collect(), 1)}
        events.unpersist()
    return found


def stored(spark, location) -> tuple[dict, dict]:
    rows = dashboard.dashboard(spark, location).collect()
    entries = {(r.day, r.title, r.position): (r.label, r.value) for r in rows}
    assert len(entries) == len(rows)
    return entries, {(r.day, r.title, r.position): r.previous_position for r in rows}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_equals_the_rankings_of_each_day(spark, request, scratch, folder):
    lines = jobs.lines(spark, request.getfixturevalue(folder))
    dashboard.build_days(lines, f"{scratch}/dashboard")
    entries, previous = stored(spark, f"{scratch}/dashboard")
    assert entries == day_by_day(lines)
    places = {(day, title, label): at for (day, title, at), (label, _) in entries.items()}
    assert previous == {(day, title, at): places.get((day - dt.timedelta(1), title, entries[day, title, at][0]))
                        for day, title, at in entries}


def delivered(spark, **days):
    rows = [(f"2026-03-{day[1:]}-5-s001.json.gz", at, json.dumps({"id": str(at), "type": kind}) if kind else "")
            for day, kinds in days.items() for at, kind in enumerate(kinds, 1)]
    return spark.createDataFrame(rows, LINE)


def test_a_day_built_again_replaces_only_itself(spark, scratch):
    location, types = f"{scratch}/dashboard", "Event type counts"
    assert dashboard.dashboard(spark, location).count() == 0
    dashboard.build_days(delivered(spark, d14=["A", "B", "B"], d15=["A"], d17=["A"]), location)
    day = dt.date(2026, 3, 14).replace
    assert stored(spark, location)[1][day(day=15), types, 1] == 2
    dashboard.build_days(delivered(spark, d14=["A", "A", "C"], d15=["Z"]), location, [day(day=14)])
    entries, previous = stored(spark, location)
    assert {key: entry for key, entry in entries.items() if key[1] == types} == {
        (day(day=14), types, 1): ("A", 2), (day(day=14), types, 2): ("C", 1),
        (day(day=15), types, 1): ("A", 1), (day(day=17), types, 1): ("A", 1)}
    assert previous[day(day=15), types, 1] == 1 and previous[day(day=17), types, 1] is None
    dashboard.build_days(delivered(spark, d14=[None]), location)
    assert {key[0].day for key in stored(spark, location)[0]} == {15, 17}


def test_positions_across_parts(spark):
    rows = [(None if i % 3 == 0 else i % 3, i * 7 % 500) for i in range(500)]
    frame = spark.createDataFrame(rows, "g int, v int").repartition(5)
    got = {(r.g, r.v): r.position for r in with_positions(frame, ["g"], F.desc("v")).collect()}
    want = {}
    for group in (None, 1, 2):
        want |= {(group, v): at for at, v in enumerate(sorted((v for g, v in rows if g == group), reverse=True), 1)}
    assert got == want
