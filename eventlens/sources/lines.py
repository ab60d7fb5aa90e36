"""Raw delivery lines: read JSON-lines files, validate lines, parse events.

A *lines* frame has one row per line of a delivery file:
``file_name string, line_no bigint, line string``.  Jobs that only want the
events take :func:`stream_lines`, which holds one line at a time whatever the
size of a file.  Only where a line must be found again by its number does
:func:`read_lines` read each (hourly, sharded) file whole and split it.

Validation gives every line the first reason it cannot become a clean
event, or null for a valid line:

- ``blank``: nothing is left after removing one leading U+FEFF and
  surrounding JSON white space (space, tab, CR, LF);
- ``not_json``: not exactly one valid JSON value;
- ``not_object``: valid JSON but not an object;
- ``bad_field``: a field of the event schema, at any depth, holds a value of
  the wrong JSON kind (strings for strings, whole numbers within 64 bits for
  bigints, true/false for booleans, objects for structs, arrays for arrays;
  null fits any field; unknown fields are ignored);
- ``no_id``: ``id`` is absent, null or empty;
- ``bad_time``: ``created_at`` is not a valid event time.

The JSON checks need an exact parser, so they run in a vectorised
(Arrow-batched) pandas UDF; the UDF also rewrites lines whose fields have the
wrong kind so that Spark's own ``from_json`` then parses every line under
the declared schema with those fields null.  The id and time checks, and
everything after, are native expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import event_time
from eventlens.schema import EVENT_SCHEMA
from eventlens.session import spread
from eventlens.sources.validate import classify_line

# Reasons a line fails, in the order they are checked.
REASONS = ("blank", "not_json", "not_object", "bad_field", "no_id", "bad_time")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line (``line``) of every file under ``path``, without numbers.

    Lines end at LF only, so a trailing CR stays.  A missing path is an error.
    """
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``, numbered from 1 per file.

    Text is kept exactly (a leading BOM or trailing CR stays).  A missing
    path is an error.
    """
    files = (spark.read.format("text").option("wholetext", "true").load(path)
             .select(F.col("_metadata.file_name").alias("file_name"), F.col("value")))
    return split_lines(files)


def split_lines(files: DataFrame) -> DataFrame:
    """Whole files (``file_name, value``) to numbered lines."""
    pieces = F.split(F.col("value"), "\n", -1)
    # the text after the final newline is not a line when it is empty
    trimmed = F.when(F.element_at(pieces, -1) == "",
                     F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))).otherwise(pieces)
    return (files.select("file_name", F.posexplode(trimmed).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


CHECK_TYPE = T.StructType([T.StructField("reason", T.StringType()),
                           T.StructField("text", T.StringType())])


def _json_checks_udf():
    check = classify_line

    def json_checks(lines: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([check(v) for v in lines], columns=["reason", "text"])

    return F.pandas_udf(json_checks, CHECK_TYPE)


def check_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing check, null when valid), the parsed
    ``event`` struct (null when the line holds no object) and ``_text``,
    the JSON text the event was parsed from."""
    checked = spread(lines).withColumn("_c", _json_checks_udf()(F.col("line")))
    event = F.from_json(F.col("_c.text"), EVENT_SCHEMA)
    checked = checked.withColumn("event", event)
    ident = F.col("event.id")
    reason = (F.when(F.col("_c.reason").isNotNull(), F.col("_c.reason"))
              .when(ident.isNull() | (ident == ""), F.lit("no_id"))
              .when(event_time(F.col("event.created_at")).isNull(), F.lit("bad_time")))
    return checked.withColumn("reason", reason).withColumn("_text", F.col("_c.text")).drop("_c")


def quarantine_event_lines(lines: DataFrame) -> DataFrame:
    """Every line that fails a check, with its first failing reason."""
    return (check_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


def nested(event: Column) -> list[Column]:
    """The top-level event columns of a parsed ``event`` struct."""
    return [event[f.name].alias(f.name) for f in EVENT_SCHEMA.fields]


def valid_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nested events of the valid lines (repeated deliveries kept)."""
    checked = check_lines(lines).where(F.col("reason").isNull())
    return checked.select(*keep, *nested(F.col("event")))


def parsed_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nested events of every non-blank line, as a JSON reader would give
    them: malformed lines as all-null rows, wrong-kind fields null."""
    checked = check_lines(lines).where(F.col("reason").isNull() | (F.col("reason") != "blank"))
    return checked.select(*keep, *nested(F.col("event")))


def delivery_day(file_name: Column) -> Column:
    """UTC date at the start of a delivery file's name; null without one."""
    day = F.regexp_extract(file_name, "^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return F.to_date(F.try_to_timestamp(day, F.lit("yyyy-MM-dd")))


def delivery_hour(file_name: Column) -> Column:
    """UTC hour a delivery file names: ``YYYY-MM-DD-H`` at its start."""
    pattern = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})(?![0-9])"
    day, hour = F.regexp_extract(file_name, pattern, 1), F.regexp_extract(file_name, pattern, 2)
    text = F.concat(day, F.lit(" "), F.lpad(hour, 2, "0"))
    return F.when(day != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH")))


def late_event_profile(lines: DataFrame) -> DataFrame:
    """Whole hours between each valid event's hour and its delivery hour."""
    events = valid_events(lines, keep=("file_name",))
    hours = events.select(
        delivery_hour(F.col("file_name")).alias("_d"),
        F.date_trunc("hour", event_time(F.col("created_at"))).alias("_e"))
    late = ((F.unix_seconds("_d") - F.unix_seconds("_e")) / 3600).cast("int")
    return hours.groupBy(late.alias("lateness_hours")).agg(F.count(F.lit(1)).alias("events"))


def delivery_gap_report(lines: DataFrame) -> DataFrame:
    """Files, lines and valid lines of every delivery hour, from the first to
    the last day that has a file.

    Hours without files are listed too.  ``missing`` marks hours without a
    valid line, whose silence says nothing about activity.
    """
    files = (check_lines(lines).groupBy(delivery_hour(F.col("file_name")).alias("date_hour"), "file_name")
             .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("valid_lines")))
    hours = files.groupBy("date_hour").agg(F.count("file_name").alias("files"), F.sum("lines").alias("lines"),
                                           F.sum("valid_lines").alias("valid_lines"))
    named = lines.select(delivery_hour(F.col("file_name")).alias("h"))
    days = named.agg(F.date_trunc("day", F.min("h")).alias("first"), F.date_trunc("day", F.max("h")).alias("last"))
    every = days.select(F.explode(F.sequence("first", F.col("last") + F.expr("INTERVAL 23 HOURS"),
                                             F.expr("INTERVAL 1 HOUR"))).alias("date_hour"))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("files", "lines", "valid_lines")]
    return (every.join(hours, "date_hour", "left").select("date_hour", *counts)
            .withColumn("missing", F.col("valid_lines") == 0))


def scan_json_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON-lines event files under the declared schema.

    One row per non-blank line, flattened; a leading BOM and a trailing CR
    are ignored; absent fields are null, unknown fields dropped, fields of
    the wrong JSON kind null; a line that is not a JSON object gives an
    all-null row.  A missing folder is an error.
    """
    from eventlens.schema import flatten_events

    return flatten_events(parsed_events(stream_lines(spark, path)))
