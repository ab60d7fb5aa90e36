"""Packs documents into training sequences of fixed length.

Best fit, longest first: open sequences are kept in order of the room left in
them, and a document goes to the first one, from the tightest on, that it is
compatible with.  Each sequence carries a bitmap of the sources and duplicate
clusters in it; no two of its documents may share either.  A document longer
than a sequence fills some alone, and only its rest is packed.

Documents are dealt evenly over shards by a hash, whatever their source or
cluster, and each shard is packed by itself.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQUENCE_LENGTH = 8192
SHARD_DOCUMENTS = 10_000

PLACED = "doc_id bigint, piece int, first bigint, size bigint, sequence_id bigint, position bigint"


def conflict_bits(*columns: list) -> list[int]:
    """A bitmap per row, with a bit for every value that another row has too."""
    maps, bits = [0] * len(columns[0]), 0
    for column in columns:
        places: dict = {}
        for row, value in enumerate(column):
            if value is not None:
                places.setdefault(value, []).append(row)
        for rows in places.values():
            if len(rows) > 1:
                for row in rows:
                    maps[row] |= 1 << bits
                bits += 1
    return maps


def best_fit(sizes: list[int], bitmaps: list[int], length: int) -> tuple[list[int], list[int]]:
    """Sequence and position in it for each item; items come longest first."""
    open_: list[tuple[int, int]] = []  # room left and number of each sequence, tightest first
    held: list[int] = []
    sequences, positions = [], []
    for size, bitmap in zip(sizes, bitmaps):
        at = bisect_left(open_, (size, -1))
        while at < len(open_) and held[open_[at][1]] & bitmap:
            at += 1  # successor search
        if at < len(open_):
            room, number = open_.pop(at)
        else:
            room, number = length, len(held)
            held.append(0)
        held[number] |= bitmap
        sequences.append(number)
        positions.append(length - room)
        if room > size:
            insort(open_, (room - size, number))
    return sequences, positions


def text_cluster(text: Column) -> Column:
    """Equal for texts that differ only in case and white space; null for empty ones."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def pack(docs: DataFrame, length: int = SEQUENCE_LENGTH, size: Column | None = None,
         cluster: Column | None = None) -> DataFrame:
    """Where each piece of each document goes.

    Columns: doc_id, piece (from 0), first and size (the part of the document,
    in units of ``size``), sequence_id, position (in the sequence).  ``size``
    is the documents' length in UTF-8 bytes unless given, for example as a
    token count; ``cluster`` is ``text_cluster`` unless given.  Null sources
    and clusters conflict with nothing.  Null and empty texts are pieces of
    size 0; repeated rows are packed each, in different sequences.
    """
    size = F.octet_length("text") if size is None else size
    items = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
                        "source", (text_cluster(F.col("text")) if cluster is None else cluster).alias("cluster"))
    shards = docs.count() // SHARD_DOCUMENTS + 1
    shard = F.pmod(F.xxhash64("doc_id", "size", "cluster"), F.lit(shards)).alias("shard")

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("size", "ascending"), ("source", "ascending")])
        sizes = table["size"].to_numpy()
        whole, rest = sizes // length, sizes % length
        order = np.flatnonzero((rest > 0) | (whole == 0))
        order = order[np.argsort(-rest[order], kind="stable")]
        bitmaps = conflict_bits(table["source"].to_pylist(), table["cluster"].to_pylist())
        sequences, positions = best_fit(rest[order].tolist(), [bitmaps[row] for row in order], length)
        full = np.repeat(np.arange(len(sizes)), whole)
        piece = np.arange(len(full)) - np.repeat(np.cumsum(whole) - whole, whole)
        numbers = np.append(sequences, max(sequences, default=-1) + 1 + np.arange(len(full))).astype(np.int64)
        rows, piece = np.append(order, full), np.append(whole[order], piece)
        taken = np.append(rest[order], np.full(len(full), length))
        columns = {"doc_id": table["doc_id"].take(pa.array(rows)), "piece": pa.array(piece, pa.int32()),
                   "first": pa.array(piece * length, pa.int64()), "size": pa.array(taken, pa.int64()),
                   "sequence_id": pa.array((table["shard"][0].as_py() << 32) + numbers),
                   "position": pa.array(np.append(positions, np.zeros(len(full))).astype(np.int64))}
        return pa.table(columns)

    return items.withColumn("shard", shard).groupBy("shard").applyInArrow(pack_shard, PLACED)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
