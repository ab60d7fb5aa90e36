"""Structured Streaming jobs over a folder of arriving delivery files.

Each job reads the folder as a file stream (new files are picked up in
modification-time order, each file whole so every line keeps its number),
validates and parses lines exactly as the batch jobs do, and writes through
``foreachBatch`` sinks that are idempotent per micro-batch id: a batch that
is replayed after a failure rewrites the same output instead of adding to
it.  Progress lives in the checkpoint folder, so a stopped job restarts
where it left off with no file lost or counted twice.

By default a job processes every file present and stops (the
``availableNow`` trigger), which is how a scheduled incremental job runs;
set ``StreamSettings.processing_time`` to keep the query running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.functions.time import event_time
from eventlens.operators.repos import merge_repo_catalog, repo_latest_snapshot
from eventlens.schema import EVENT_SCHEMA, flatten_events
from eventlens.sources.lines import check_lines, delivery_hour, nested, split_lines
from eventlens.sources.tables import open_table, put_table, table_exists

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class StreamSettings:
    """Where a streaming job keeps its progress, and how it triggers.

    ``state_partitions`` sets the number of partitions of the stream's
    shuffles and state, which is fixed when the checkpoint is first
    started; None keeps the session's ``spark.sql.shuffle.partitions``.
    """

    checkpoint: str
    max_files_per_trigger: int | None = None
    processing_time: str | None = None
    state_partitions: int | None = None


def stream_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``file_name, line_no, line`` rows from arriving files."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(source).select(F.col("_metadata.file_name").alias("file_name"), F.col("value"))
    return split_lines(files)


def _start(df: DataFrame, settings: StreamSettings, handler, mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", settings.checkpoint)
              .foreachBatch(handler))
    if settings.processing_time:
        writer = writer.trigger(processingTime=settings.processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    if settings.state_partitions is None:
        return writer.start()
    # the stream copies the session settings when it starts
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(settings.state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_ID}={batch_id}"


def _event_cols():
    return [F.col(f.name) for f in EVENT_SCHEMA.fields]


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every batch folder written under ``root``, without the batch column."""
    return spark.read.parquet(root).drop(BATCH_ID)


# --- ingest ---------------------------------------------------------------------

def stream_event_ingest(spark: SparkSession, source: str, events_at: str, quarantine_at: str,
                        settings: StreamSettings, wait: bool = True) -> StreamingQuery:
    """Append each batch's valid lines, as nested events, to the stored
    events table, and its invalid lines, with their reason, to the
    quarantine table.  Repeated deliveries are kept."""
    checked = check_lines(stream_lines(spark, source, settings.max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.where(F.col("reason").isNull()).select(*nested(F.col("event")))
             .write.mode("overwrite").parquet(_batch_dir(events_at, batch_id)))
            (batch.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
             .write.mode("overwrite").parquet(_batch_dir(quarantine_at, batch_id)))
        finally:
            batch.unpersist()

    return _run(_start(checked, settings, handle), wait)


FIRST_DELIVERY_SCHEMA = "id string, text string"
SEEN_SCHEMA = "seen boolean"


def _first_unseen_fn():
    """The per-id state function, built in a closure so it is shipped to
    the Python workers by value."""

    def first_unseen(key, batches, state):
        # emit the earliest delivery in this batch unless an earlier batch
        # already emitted the id, and remember that the id was seen
        import pandas as pd

        if state.exists:
            return
        frames = list(batches)
        rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        if len(rows) > 1:
            rows = rows.sort_values(["_delivered", "file_name", "line_no"], na_position="last",
                                    kind="stable")
        state.update((True,))
        yield rows.iloc[:1][["id", "text"]]

    return first_unseen


def stream_dedupe_events(spark: SparkSession, source: str, events_at: str,
                         settings: StreamSettings, wait: bool = True) -> StreamingQuery:
    """Store the first delivery of each event id; later deliveries, however
    late, add nothing.

    Which ids were already stored is keyed state of the stream (one flag per
    id, kept in the state store and checkpointed), so each batch costs work
    in proportion to its own size, never to the history.  Within a batch the
    copies of an id are ordered by delivery hour, file name and line number,
    and the first is kept.  Lines are parsed after the choice, so the state
    step only moves the id, the order key and the line text.
    """
    checked = check_lines(stream_lines(spark, source, settings.max_files_per_trigger))
    keyed = checked.where(F.col("reason").isNull()).select(
        F.col("event.id").alias("id"),
        delivery_hour(F.col("file_name")).cast("long").alias("_delivered"),
        "file_name", "line_no", F.col("_text").alias("text"))
    firsts = (keyed.groupBy("id")
              .applyInPandasWithState(_first_unseen_fn(), FIRST_DELIVERY_SCHEMA, SEEN_SCHEMA,
                                      "append", GroupStateTimeout.NoTimeout))
    parsed = firsts.select(*nested(F.from_json(F.col("text"), EVENT_SCHEMA)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(events_at, batch_id))

    return _run(_start(parsed, settings, handle), wait)


# --- running aggregates -------------------------------------------------------------

def stream_event_type_counts(spark: SparkSession, source: str, counts_at: str,
                             settings: StreamSettings, wait: bool = True) -> StreamingQuery:
    """Running count of valid delivered events per type (null is a group).

    The counts live in the stream's state store; after each batch the whole
    (small) counts table is rewritten from the complete aggregate.
    """
    checked = check_lines(stream_lines(spark, source, settings.max_files_per_trigger))
    counts = (checked.where(F.col("reason").isNull())
              .groupBy(F.col("event.type").alias("event_type"))
              .agg(F.count(F.lit(1)).alias("number_of_events")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        put_table(spark, batch, counts_at)

    return _run(_start(counts, settings, handle, mode="complete"), wait)


def stream_repo_event_counts(spark: SparkSession, source: str, results_at: str,
                             settings: StreamSettings, wait: bool = True) -> StreamingQuery:
    """Running total of valid delivered events per repository name.

    The stream emits only the totals a batch changed (update mode); they
    replace the stored rows of those repositories.  Totals are absolute,
    so replaying a batch writes the same values again.
    """
    checked = check_lines(stream_lines(spark, source, settings.max_files_per_trigger))
    totals = (checked.where(F.col("reason").isNull())
              .groupBy(F.col("event.repo.name").alias("repository"))
              .agg(F.count(F.lit(1)).alias("events")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("repository", "events")
        if table_exists(spark, results_at):
            stored = open_table(spark, results_at)
            keys = changed.select(F.col("repository").alias("_r"))
            kept = stored.join(keys, stored["repository"].eqNullSafe(keys["_r"]), "left_anti")
            put_table(spark, kept.unionByName(changed), results_at)
        else:
            put_table(spark, changed, results_at)

    return _run(_start(totals, settings, handle, mode="update"), wait)


LATENESS = "2 hours"


def stream_hourly_commit_counts(spark: SparkSession, source: str, results_at: str,
                                settings: StreamSettings, lateness: str = LATENESS,
                                wait: bool = True) -> StreamingQuery:
    """Commits per repository and UTC hour over the delivery stream.

    A watermark trails the greatest event time seen by ``lateness``; each
    hour is written once the watermark passes its end (append mode), and
    pushes older than the watermark may be dropped.  Null sizes count 0.
    Hours still open when the stream stops stay in the state store;
    :func:`hourly_commit_totals` adds them to the written hours.
    """
    checked = check_lines(stream_lines(spark, source, settings.max_files_per_trigger))
    pushes = (checked.where(F.col("reason").isNull() & (F.col("event.type") == "PushEvent"))
              .select(F.col("event.repo.name").alias("name"),
                      event_time(F.col("event.created_at")).alias("_t"),
                      F.coalesce(F.col("event.payload.size"), F.lit(0)).alias("size"))
              .where(F.col("_t").isNotNull()))
    hourly = (pushes.withWatermark("_t", lateness)
              .groupBy("name", F.window("_t", "1 hour").alias("w"))
              .agg(F.sum("size").cast("bigint").alias("commit_count"))
              .select("name", F.col("w.start").alias("date_hour"), "commit_count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(results_at, batch_id))

    return _run(_start(hourly, settings, handle), wait)


def hourly_commit_totals(spark: SparkSession, results_at: str, checkpoint: str) -> DataFrame:
    """Closed hours written by :func:`stream_hourly_commit_counts`, plus the
    hours still open in its state store (read with the state data source)."""
    closed = (read_batches(spark, results_at) if table_exists(spark, results_at)
              else spark.createDataFrame([], "name string, date_hour timestamp, commit_count bigint"))
    state = spark.read.format("statestore").load(checkpoint)
    open_hours = state.select(F.col("key.name").alias("name"), F.col("key.window.start").alias("date_hour"),
                              F.col("value.sum").cast("bigint").alias("commit_count"))
    return closed.unionByName(open_hours)


# --- catalog --------------------------------------------------------------------------

def stream_repo_catalog_upsert(spark: SparkSession, source: str, catalog_at: str,
                               settings: StreamSettings, wait: bool = True) -> StreamingQuery:
    """Upsert each batch's latest pull-request snapshots into the stored
    catalog.  The merge keeps the newer of catalog row and snapshot, so it
    is order-independent and replaying a batch changes nothing."""
    checked = check_lines(stream_lines(spark, source, settings.max_files_per_trigger))
    valid = checked.where(F.col("reason").isNull()).select(*nested(F.col("event")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        catalog = open_table(spark, catalog_at)
        merged = merge_repo_catalog(catalog, repo_latest_snapshot(batch))
        put_table(spark, merged, catalog_at)

    return _run(_start(valid, settings, handle), wait)


def stored_stream_events(spark: SparkSession, events_at: str) -> DataFrame:
    """The events a streaming job stored, flattened."""
    return flatten_events(read_batches(spark, events_at))
