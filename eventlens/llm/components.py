"""Connected components of a table of links, as rounds of small joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import fresh_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the shared folder and read again, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def with_rows(frame: DataFrame, label: str) -> DataFrame:
    """``frame``, stored, with a number of its own for every row in ``__row``.

    Decisions about single rows are joined back by it, so that rows with equal
    or null ids are told apart.
    """
    return stored(frame.withColumn("__row", F.monotonically_increasing_id()), label)


def tangled(edges: DataFrame) -> bool:
    """Whether some node hangs below several others, or below one that hangs itself."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below"))
            .unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below"))))
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return nodes.where("above > 1 or above = 1 and below = 1").count() > 0


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a``, ``b``, both non-null).

    The component is the smallest node reachable.  Rounds of large-star and
    small-star steps hang every node below ever smaller neighbours until each
    hangs directly below the smallest.  Groups are aggregated before they are joined back, so a
    node with very many links is never gathered in one task.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    while tangled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        below = edges.join(lowest, "a")
        edges = (below.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        edges = stored(edges, "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
