"""Raw line validation, file reading and JSON event parsing."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import re

import pytest
from pyspark.errors import AnalysisException

from compare import duck_rows
from eventlens.schema import FLAT_EVENT_COLUMNS
from eventlens.sources import lines as LN

TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?Z$")

STRING, LONG, BOOL = "s", "l", "b"
# The event schema as nested Python dicts: leaf kinds, structs and one array.
MODEL_SCHEMA = {
    "id": STRING, "type": STRING, "public": BOOL, "created_at": STRING,
    "actor": {"id": LONG, "login": STRING}, "repo": {"id": LONG, "name": STRING},
    "org": {"id": LONG, "login": STRING},
    "payload": {
        "action": STRING, "push_id": LONG, "size": LONG, "distinct_size": LONG,
        "ref": STRING, "ref_type": STRING, "head": STRING, "number": LONG,
        "commits": [{"sha": STRING, "author": {"name": STRING, "email": STRING},
                     "message": STRING, "distinct": BOOL}],
        "pull_request": {"id": LONG, "number": LONG, "state": STRING, "merged": BOOL, "title": STRING,
                         "base": {"ref": STRING, "repo": {"id": LONG, "name": STRING, "language": STRING,
                                                          "forks_count": LONG, "open_issues_count": LONG,
                                                          "stargazers_count": LONG}}},
        "review": {"state": STRING}, "comment": {"body": STRING},
        "issue": {"number": LONG, "title": STRING, "state": STRING},
        "forkee": {"id": LONG, "full_name": STRING}, "release": {"tag_name": STRING},
    },
}


def _kind_ok(v, spec) -> bool:
    if v is None:
        return True
    if spec == STRING:
        return type(v) is str
    if spec == BOOL:
        return type(v) is bool
    if spec == LONG:
        return type(v) is int and -(2 ** 63) <= v < 2 ** 63
    if isinstance(spec, list):
        return type(v) is list and all(_kind_ok(x, spec[0]) for x in v)
    return type(v) is dict and all(_kind_ok(v[k], s) for k, s in spec.items() if k in v)


def _valid_time(t) -> bool:
    if not isinstance(t, str):
        return False
    m = TIME.match(t)
    if not m:
        return False
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    try:
        dt.datetime(y, mo, d, h, mi, s)
        return True
    except ValueError:
        return False


def model_reason(line: str):
    """Plain-Python statement of the line checks."""
    text = line[1:] if line.startswith("\ufeff") else line
    text = text.strip(" \t\r\n")
    if text == "":
        return "blank"

    def bad_constant(_):
        raise ValueError

    try:
        obj = json.loads(text, parse_constant=bad_constant)
    except ValueError:
        return "not_json"
    if type(obj) is not dict:
        return "not_object"
    if not _kind_ok(obj, MODEL_SCHEMA):
        return "bad_field"
    if obj.get("id") in (None, ""):
        return "no_id"
    if not _valid_time(obj.get("created_at")):
        return "bad_time"
    return None


# Made-up lines for the test, covering every reason and odd spellings.
GOOD = '{"id": "1", "type": "PushEvent", "created_at": "2026-03-14T05:06:07Z", "payload": {"size": 2}}'
ODD_LINES = [
    GOOD,
    "\ufeff" + GOOD,
    GOOD + "\r",
    "   ",
    "",
    "\ufeff",
    "[1,2,3]",
    "null",
    "{}",
    '{"id": "2", "created_at": "2026-03-14T05:06:07Z"',
    "<html><body>502 Bad Gateway</body></html>",
    "\x00\x00\x00",
    '{"id": "3", "created_at": "2026-03-14T05:06:07Z", "payload": {"size": "2"}}',
    '{"id": "4", "created_at": "2026-03-14T05:06:07Z", "payload": {"size": 2.0}}',
    '{"id": "5", "created_at": "2026-03-14T05:06:07Z", "payload": {"size": 9223372036854775808}}',
    '{"id": "6", "created_at": "2026-03-14T05:06:07Z", "type": 7}',
    '{"id": "7", "created_at": "2026-03-14T05:06:07Z", "payload": {"commits": [{"message": 5}]}}',
    '{"id": "8", "created_at": "2026-03-14T05:06:07Z", "public": "true"}',
    '{"id": "9", "created_at": "2026-03-14T05:06:07Z", "repo": "x/y"}',
    '{"id": "10", "created_at": "2026-03-14T05:06:07Z", "x_trace": {"a": [1]}, "payload": null}',
    '{"id": "", "created_at": "2026-03-14T05:06:07Z"}',
    '{"created_at": "2026-03-14T05:06:07Z"}',
    '{"id": null, "created_at": "2026-03-14T05:06:07Z"}',
    '{"id": "11", "created_at": "2026-02-30T05:06:07Z"}',
    '{"id": "12", "created_at": "14/03/2026 05:06"}',
    '{"id": "13", "created_at": "2026-03-14T05:06:07.1234567Z"}',
    '{"id": "14", "created_at": "2026-03-14T05:06:07.123456Z"}',
    '{"id": "15", "created_at": "2026-03-14T05:06:07.5Z"}',
    '{"id": "16", "created_at": "2026-03-14 05:06:07Z"}',
    '{"id": "17", "created_at": null}',
    '{"id": "18"}',
    '{"id": "19", "created_at": "2026-03-14T24:00:00Z"}',
    '{"id": "20", "created_at": "2026-03-14T05:06:07Z", "payload": {"size": NaN}}',
    '{"id": "21", "created_at": "2026-03-14T05:06:07Z"} trailing',
    '{"id": "22", "created_at": "2026-03-14T05:06:07Z", "payload": {"commits": [null, {"sha": "a"}]}}',
    '{"id": "23", "created_at": "2026-03-14T05:06:07Z", "repo": {"name": "caf\\u00e9/\\ud83d\\ude00"}}',
    ' \t{"id": "24", "created_at": "2026-03-14T05:06:07Z"}\t ',
]


def _lines_df(spark, texts, file_name="2026-03-14-5-s000.json.gz"):
    rows = [(file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_reasons_on_odd_lines(spark):
    got = {r.line_no: r.reason for r in LN.check_lines(_lines_df(spark, ODD_LINES)).collect()}
    want = {i + 1: model_reason(t) for i, t in enumerate(ODD_LINES)}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_reasons_match_model_on_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "event_lines.parquet")
    lines = spark.read.parquet(path)
    got = {(r.file_name, r.line_no): r.reason for r in LN.check_lines(lines).select(
        "file_name", "line_no", "reason").collect()}
    want = {(r.file_name, r.line_no): model_reason(r.line) for r in lines.collect()}
    assert got == want
    q = LN.quarantine_event_lines(lines).collect()
    assert {(r.file_name, r.line_no) for r in q} == {k for k, v in want.items() if v}
    assert all(r.line == lines.where(f"file_name = '{r.file_name}' AND line_no = {r.line_no}").first().line
               for r in q[:20])


def _write(folder, name, texts, gz=True):
    data = ("\n".join(texts) + "\n").encode("utf-8")
    path = os.path.join(folder, name)
    if gz:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)
    return path


def test_read_lines_keeps_text_and_numbers(spark, scratch):
    _write(scratch, "2026-03-14-5-s000.json.gz", ODD_LINES)
    _write(scratch, "2026-03-14-6-s000.json", ["a", "", "b\r"], gz=False)
    got = sorted(tuple(r) for r in LN.read_lines(spark, scratch).collect())
    want = sorted([("2026-03-14-5-s000.json.gz", i + 1, t) for i, t in enumerate(ODD_LINES)]
                  + [("2026-03-14-6-s000.json", 1, "a"), ("2026-03-14-6-s000.json", 2, ""),
                     ("2026-03-14-6-s000.json", 3, "b\r")])
    assert got == want


def test_scan_json_events(spark, scratch):
    _write(scratch, "2026-03-14-5-s000.json.gz", ODD_LINES)
    df = LN.scan_json_events(spark, scratch)
    assert df.columns == FLAT_EVENT_COLUMNS
    rows = df.collect()
    blank = sum(1 for t in ODD_LINES if model_reason(t) == "blank")
    assert len(rows) == len(ODD_LINES) - blank
    by_id = {r.id: r for r in rows if r.id is not None}
    assert by_id["1"].payload_size == 2 and by_id["1"].type == "PushEvent"
    assert by_id["3"].payload_size is None            # quoted number is the wrong kind
    assert by_id["3"].created_at == "2026-03-14T05:06:07Z"   # the rest of the line is kept
    assert by_id["6"].type is None
    assert by_id["7"].payload_commits_message == [None]
    assert by_id["22"].payload_commits_sha == [None, "a"]
    assert by_id["23"].repo_name == "café/\U0001F600"
    nulls = [r for r in rows if all(v is None for v in r)]
    # lines that hold no object, plus '{}' whose fields are all absent
    assert len(nulls) == sum(1 for t in ODD_LINES if model_reason(t) in ("not_json", "not_object")) + 1
    with pytest.raises(AnalysisException):
        LN.scan_json_events(spark, os.path.join(scratch, "missing"))


def test_late_event_profile_matches_model(spark, data_dir, duck):
    got = {r.lateness_hours: r.events for r in LN.late_event_profile(
        spark.read.parquet(os.path.join(data_dir, "event_lines.parquet"))).collect()}
    want = {}
    for name, line in duck_rows(duck, "SELECT file_name, line FROM event_lines"):
        if model_reason(line) is not None:
            continue
        obj = json.loads(line.lstrip("\ufeff"))
        m = re.match(r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})-", name)
        delivered = dt.datetime.fromisoformat(m.group(1)) + dt.timedelta(hours=int(m.group(2)))
        t = dt.datetime.fromisoformat(obj["created_at"].replace("Z", "")[:19]).replace(minute=0, second=0)
        late = int((delivered - t).total_seconds() // 3600)
        want[late] = want.get(late, 0) + 1
    assert got == want
