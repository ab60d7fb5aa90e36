"""Finds passages in which the same words come round again and again.

A run is a stretch of words that repeats with a period, at least four times
over, and cannot be extended.  Short periods need only a close look, long ones
a wide one.  So each text is cut into overlapping tiles once per scale, every
scale serving periods twice as long with tiles twice as wide.  A tile is solved
on its own: blocks as long as half the period are compared with all blocks one
period on, and where one matches, Z values at its boundaries (how far the text
agrees with itself one period on) give the full extent.  Runs that reach a
tile's edge continue in the next tile; such fragments are grouped by document
and period and stitched where they overlap.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.bytewords import SPACED_WORDS, WordHasher, column_bytes, mix, pieces
from eventlens.llm.components import stored

TILE = 8192          # words of a tile at the first scale
TIMES = 4            # repetitions that make a run
SHORTEST = 6         # words of the shortest run
TOGETHER = 1 << 19   # words of tiles solved together

RUN = ("start", "length", "period")
NUMBERS = ("n_runs", *RUN, "exponent_milli")
HASHES = ("runs_sha256", "collapsed_sha256")

PARTS = pa.list_(pa.struct([(name, pa.int64()) for name in RUN]))
SUMMARY = pa.struct([(name, pa.int64()) for name in NUMBERS] + [(name, pa.string()) for name in HASHES])
PARTS_SQL = f"array<struct<{', '.join(f'{name}: bigint' for name in RUN)}>>"
SUMMARY_SQL = [f"{name}: bigint" for name in NUMBERS] + [f"{name}: string" for name in HASHES]


def cut(sizes: np.ndarray, tile: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Tiles of texts of so many words, scale by scale.

    Yields text, first and last word (exclusive) of each tile, and the shortest
    and longest period to look for in it.  Neighbours overlap by four times the
    scale's period, so what one tile can't see of a run, the next one can.
    """
    shortest, period = 1, tile // 16
    texts = np.flatnonzero(sizes >= SHORTEST)
    while len(texts):
        whole = sizes[texts] <= tile
        counts = np.where(whole, 1, -(-(sizes[texts] - 4 * period) // (tile - 4 * period)))
        owner = np.repeat(texts, counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = place * (tile - 4 * period)
        longest = np.where(np.repeat(whole, counts), sizes[owner] // TIMES, 2 * period - 1)
        yield owner, first, np.minimum(first + tile, sizes[owner]), np.full(len(owner), shortest), longest
        texts = texts[~whole]
        shortest, period, tile = 2 * period, 2 * period, 2 * tile


def repetitions(words: np.ndarray, sizes: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """Stretches of ``words`` (hashes) that agree with the words one period on.

    ``words`` holds tiles of ``sizes`` words, each followed by a word of its
    own, which no stretch can pass.  Returns start, end and period of the
    repeating words, smallest periods only.
    """
    level, levels, size, found = words, [], 1, []
    while size <= longest and len(level) > size:
        levels.append(level)
        rows = -(-(len(level) - size) // size)
        later = np.zeros(rows * size, np.uint64)
        later[:len(level) - size] = level[size:]
        block, shift = np.nonzero(later.reshape(rows, size) == level[::size][:rows, None])
        if len(block):
            order = np.argsort(shift * (rows + 1) + block, kind="stable")
            block, period = block[order], size + shift[order]
            breaks = np.flatnonzero((np.diff(block) != 1) | (np.diff(period) != 0))
            start = block[np.append(0, breaks + 1)] * size
            end = (block[np.append(breaks, len(block) - 1)] + 1) * size
            period = period[np.append(0, breaks + 1)]
            for power in range(len(levels) - 2, -1, -1):
                step, known = 1 << power, levels[power]
                back = start - step
                start = np.where((back >= 0) & (known[np.maximum(back, 0)] == known[np.maximum(back, 0) + period]), back, start)
                on = np.minimum(end + period, len(known) - 1)
                end = np.where((end + period < len(known)) & (known[on - period] == known[on]), end + step, end)
            found.append((start, end + period, period))
        level = mix(level[:-size] * np.uint64(0x9E3779B97F4A7C15) + level[size:])
        size *= 2
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none
    start, end, period = (np.concatenate(side) for side in zip(*found))
    inside = np.searchsorted(np.cumsum(sizes + 1), [start, end - 1], side="right")
    keep = inside[0] == inside[1]
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # a stretch that repeats with two periods repeats with a smaller one that divides both
    group = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(start)]
    smallest = period[np.maximum.accumulate(np.where(group, np.arange(len(start)), 0))]
    keep = (smallest == period) | (end - start < smallest + period)
    return start[keep], end[keep], period[keep]


def fragments(words: np.ndarray, bounds: np.ndarray, tile: int = TILE) -> tuple[np.ndarray, ...]:
    """Text, start, end and period of the texts' runs and of parts of runs at tile edges.

    Text ``i`` has the words (hashes) ``bounds[i]:bounds[i + 1]``.
    """
    sizes, found = np.diff(bounds), []
    for owner, first, last, shortest, longest in cut(sizes, tile):
        for low, high in pieces(np.append(0, np.cumsum(last - first)), TOGETHER):
            own, begin, width = owner[low:high], first[low:high], (last - first)[low:high]
            edge = np.append(0, np.cumsum(width + 1))
            seam = mix(np.arange(len(own), dtype=np.uint64) + np.uint64(1 << 40))
            joined = np.empty(edge[-1], np.uint64)
            joined[edge[1:] - 1] = seam
            inside = np.ones(len(joined), bool)
            inside[edge[1:] - 1] = False
            shift = np.repeat(bounds[own] + begin - (edge[:-1] - np.arange(len(own))), width)
            joined[inside] = words[np.arange(len(shift)) + shift]
            start, end, period = repetitions(joined, width, int(longest[low:high].max()))
            at = np.searchsorted(edge, start, side="right") - 1
            start, end = start - edge[at] + begin[at], end - edge[at] + begin[at]
            text = own[at]
            cut_off = ((start == begin[at]) & (start > 0)) | ((end == last[low:high][at]) & (end < sizes[text]))
            keep = (period >= shortest[low:high][at]) & (period <= longest[low:high][at])
            keep &= cut_off | (end - start >= np.maximum(SHORTEST, TIMES * period))
            found.append((text[keep], start[keep], end[keep], period[keep]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(side) for side in zip(*found))


def summary(text: bytes, runs: list[dict]) -> dict:
    """What a text's runs, sorted by start and period, amount to, and a hash of the text without its repetitions."""
    words = text.split()
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
    kept = words if keep.all() else [words[at] for at in np.flatnonzero(keep).tolist()]
    best = min(runs, key=lambda run: (-run["length"], run["start"], run["period"]), default=None)
    listed = "".join(f"{run['start']},{run['length']},{run['period']}\n" for run in runs)
    return {"n_runs": len(runs)} | (best or dict.fromkeys(RUN)) | {
        "exponent_milli": best and 1000 * best["length"] // best["period"],
        "runs_sha256": hashlib.sha256(listed.encode()).hexdigest(),
        "collapsed_sha256": hashlib.sha256(b" ".join(kept)).hexdigest()}


def stitched(parts: DataFrame) -> DataFrame:
    """``row_id, runs`` from overlapping fragments ``row_id, start, length, period``.

    Fragments of one document and period belong together where they overlap by
    a period at least: there the repetition goes on from one into the other.
    """
    same = Window.partitionBy("row_id", "period").orderBy("start", "length")
    reached = F.max(F.col("start") + F.col("length")).over(same.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    joined = (parts.withColumn("apart", apart).withColumn("run", F.sum("apart").over(same))
              .groupBy("row_id", "period", "run")
              .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end")))
    joined = joined.withColumn("length", F.col("end") - F.col("start"))
    joined = joined.where((F.col("length") >= SHORTEST) & (F.col("length") >= TIMES * F.col("period")))
    runs = joined.groupBy("row_id").agg(F.collect_list(F.struct("start", "length", "period")).alias("runs"))
    return runs.select("row_id", F.expr("array_sort(runs, (a, b) -> CASE WHEN a.start <> b.start "
                                        "THEN CAST(sign(a.start - b.start) AS INT) "
                                        "ELSE CAST(sign(a.period - b.period) AS INT) END)").alias("runs"))


def runs_report(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """Runs of words in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_runs``, the longest run (``start``, ``length``,
    ``period``, ``exponent_milli``: a thousand times length by period; null
    without a run), and hashes of all runs and of the text that keeps each
    run's first period only.  Words are separated by ASCII white space.  A null
    or empty text has no words; repeated rows and rows with equal or null
    doc_ids are looked at one by one; other columns are ignored.

    Most texts have no repetition and are done when they have been read.  The
    others are stored with their fragments, so only they are shuffled.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED_WORDS, fold_case=False)
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for first, last in pieces(offsets):
                part = data[offsets[first]:offsets[last]]
                edges = offsets[first:last + 1] - offsets[first]
                starts, _, bounds = hasher.spans(part, edges)
                text, start, end, period = fragments(hasher.hashes(part, starts), bounds, tile)
                open_texts = set(text.tolist())
                found = [[] for _ in range(last - first)]
                for at, run in zip(text.tolist(), zip(start.tolist(), (end - start).tolist(), period.tolist())):
                    found[at].append(dict(zip(RUN, run)))
                texts = [bytes(part[edges[i]:edges[i + 1]]) for i in range(last - first)]
                done = [None if i in open_texts else summary(text, []) for i, text in enumerate(texts)]
                kept = [text if i in open_texts else None for i, text in enumerate(texts)]
                yield pa.record_batch([batch.column("doc_id").slice(first, last - first), pa.array(kept, pa.binary()),
                                       pa.array(found, PARTS), pa.array(done, SUMMARY)], ["doc_id", "words", "parts", "done"])

    read = docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, words binary, parts {PARTS_SQL}, done struct<{', '.join(SUMMARY_SQL)}>")
    read = stored(read.withColumn("row_id", F.monotonically_increasing_id()), "repetitions")
    runs = stitched(read.where("words is not null").select("row_id", F.inline("parts")))

    def conclude(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("words").to_pylist(), batch.column("runs").to_pylist())
            found = pa.array([summary(words, runs or []) for words, runs in rows], SUMMARY)
            yield pa.record_batch([batch.column("doc_id"), *found.flatten()], ["doc_id", *NUMBERS, *HASHES])

    open_rows = read.where("words is not null").select("row_id", "doc_id", "words").join(runs, "row_id", "left")
    return (read.where("words is null").select("doc_id", "done.*")
            .unionByName(open_rows.mapInArrow(conclude, ", ".join([f"doc_id: {kind}", *SUMMARY_SQL]))))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
