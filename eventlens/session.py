"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on.  Event times are UTC, so hour and day
# buckets need a UTC session; adaptive execution re-plans joins and shuffle
# partition counts at runtime and splits skewed shuffle partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # remove reliable-checkpoint files once nothing references them, so the
    # shared folder does not fill up with the estimators' checkpoints
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # keyed stream state (one entry per event id for de-duplication) can
    # outgrow executor memory; RocksDB keeps it on local disk
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "eventlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; hour and day buckets depend on it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_batches(spark: SparkSession) -> None:
    """Cap the bytes that a task hands to Python at once.

    Ten thousand long texts make batches of tens of megabytes, which the
    executor and every Python worker hold several times over.  A limit that the
    session sets itself stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if name not in spark.conf.getAll:
        spark.conf.set(name, BATCH_BYTES)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh folder of its own; a cluster must name a shared one,
    since a machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="eventlens-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing location under the shared folder."""
    base = shared_dir(spark)
    sep = "" if base.endswith("/") else "/"
    return f"{base}{sep}{label}-{uuid.uuid4().hex[:12]}"



def freeze(df):
    """Eagerly checkpoint ``df`` into the shared checkpoint folder.

    Later passes over the result read the checkpoint files instead of
    recomputing the lineage, and a lost executor costs a re-read, not a
    recomputation from the source tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df):
    """Give CPU-heavy per-row work at least one partition per core.

    A frame read from a few large files (or one row group) can arrive in
    fewer partitions than the cluster has cores; per-row work on it would
    then run on a few tasks.  Such a frame is redistributed round-robin.
    A frame with enough partitions is returned unchanged, and so is one that
    needs a shuffle itself: counting its partitions would run it.
    """
    if df.isStreaming or "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
