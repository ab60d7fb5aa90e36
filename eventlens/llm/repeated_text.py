"""Removes text that already stands earlier in the corpus, to the byte.

A byte goes when a string of 100 bytes around it also starts earlier: in a
document with a smaller doc_id, or before it in the same one.

Of each 100 bytes one place is the anchor, chosen by content alone, so equal
strings have equal anchors, and only suffixes at anchors (about one in 40) need
comparing.  Most are settled by two hashes: one of the bytes that choose the
anchor, and one of all bytes that its strings cover.  If the second is known,
every string there is a copy; if nobody else has the first, none is.  Only for
the others, mostly where copied passages begin and end, are the bytes fetched
from the texts.  These suffixes are sorted, a group of anchors at a time;
neighbours then show which strings are equal, and the earliest stays.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bytewords import WordHasher, column_bytes, mix
from eventlens.llm.components import stored

WINDOW = 100
CORE = 16                  # bytes that choose an anchor
REACH = WINDOW - CORE      # farthest an anchor lies behind the start of its string
CHUNK = 1 << 16            # bytes searched for anchors together
RUN_LENGTH = 500_000       # anchors looked through for copies before they are sent
PART_BYTES = 8 << 20       # text per receiving group
COMMON = 100_000           # open anchors with one core that a group sorts together
SLICE = 1 << 14            # suffixes whose bytes are laid out as wider numbers together
LAST_ID = (1 << 63) - 1

MARKS = "part int, core array<int>, whole array<bigint>, doc array<bigint>, place array<int>, near array<tinyint>, far array<tinyint>"
SUFFIXES = "part int, bytes binary, doc bigint, place bigint, near bigint, far bigint"
SPANS = "doc_id bigint, first bigint, end bigint"


def anchors(data: np.ndarray, ends: np.ndarray, begin: int, stop: int) -> tuple[np.ndarray, ...]:
    """Anchors of the strings that start in ``begin:stop``.

    ``ends`` holds the end of the text around each of those bytes.  Returns
    anchor places, their distances to the nearest and farthest string start,
    and hashes of their cores.
    """
    part = data[begin:min(stop + WINDOW - 1, len(data))]
    count = len(part) - WINDOW + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    # the eight bytes from each place on, as one number
    words = np.ndarray(len(part) - 7, "<u8", np.ascontiguousarray(part), strides=(1,)).astype(np.uint64)
    cores = words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:]
    cores = (cores ^ (cores >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    cores ^= cores >> np.uint64(32)
    # the lowest hash wins, the first place among equals
    low = (cores & ~np.uint64((1 << 21) - 1)) | np.arange(len(cores), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:count], low[REACH + 1 - width:][:count])
    chosen = (low & np.uint64((1 << 21) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.arange(begin, begin + count) + WINDOW <= ends[:count])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    chosen = chosen[starts]
    fresh = np.append(True, (np.diff(chosen) != 0) | (np.diff(starts) != 1))
    first, last = starts[fresh], starts[np.append(fresh[1:], True)]
    chosen = chosen[fresh]
    return chosen + begin, chosen - last, chosen - first, cores[chosen]


def text_anchors(column: pa.Array) -> Iterator[tuple]:
    """Bytes, text number, anchors and cores, a chunk of a column at a time."""
    data, offsets = column_bytes(column)
    for begin in range(0, len(data), CHUNK):
        stop = min(begin + CHUNK, len(data))
        near = offsets[np.searchsorted(offsets, begin, side="right") - 1:np.searchsorted(offsets, stop) + 1]
        ends = np.repeat(near[1:], np.clip(near[1:], begin, stop) - np.clip(near[:-1], begin, stop))
        places, nearest, farthest, cores = anchors(data, ends, begin, stop)
        if len(places):
            yield data, np.searchsorted(offsets, places - farthest, side="right") - 1, offsets, places, nearest, farthest, cores


def contexts(data: np.ndarray, places: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes from each anchor on, and those before it backwards; zero where not needed."""
    right, left = np.empty((len(places), WINDOW), np.uint8), np.empty((len(places), REACH), np.uint8)
    ahead, back = np.arange(WINDOW), np.arange(REACH)
    for first in range(0, len(places), SLICE):
        some = slice(first, first + SLICE)
        at = places[some, None]
        right[some] = np.where(ahead < WINDOW - near[some, None], data[np.minimum(at + ahead, len(data) - 1)], 0)
        left[some] = np.where(back < far[some, None], data[np.maximum(at - 1 - back, 0)], 0)
    return right, left


def row_hashes(*columns: np.ndarray) -> np.ndarray:
    """A hash of each row of byte columns put side by side."""
    hashes = np.empty(len(columns[0]), np.uint64)
    for first in range(0, len(hashes), SLICE):
        rows = np.column_stack([column[first:first + SLICE].astype(np.uint8) for column in columns])
        factors = np.random.default_rng(3).integers(1, 1 << 63, rows.shape[1], dtype=np.uint64) | np.uint64(1)
        hashes[first:first + SLICE] = mix(np.einsum("ij,j->i", rows.astype(np.uint64), factors))
    return hashes


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the one before."""
    differ = rows[1:] != rows[:-1]
    return np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])).astype(np.uint8)


def without_copies(keys: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows with equal keys the earliest, and those that are later copies of it.

    Rows at one place of one document are the same occurrence, not copies.
    """
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    rows = order[tied]
    order[tied] = rows[np.lexsort((place[rows], doc[rows], keys[rows]))]
    repeat = np.append(False, same)[:len(order)]
    own = order[np.maximum.accumulate(np.where(repeat, 0, np.arange(len(order))))]
    return order[~repeat], order[repeat & ((doc[order] != doc[own]) | (place[order] != place[own]))]


def repeated_spans(right: np.ndarray, left: np.ndarray, doc: np.ndarray, place: np.ndarray, near: np.ndarray,
                   far: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of later copies among some suffixes: doc, first and end byte."""
    order = np.argsort(np.ascontiguousarray(right).view(f"S{WINDOW}").ravel(), kind="stable")
    left, doc, place, near, far = (column[order] for column in (left, doc, place, near, far))
    prefixes = common_prefixes(right[order]).astype(np.int64)
    beside = np.maximum(prefixes, np.append(prefixes[1:], 0))
    twin = np.flatnonzero(beside >= WINDOW - far)
    if not len(twin):
        return (np.zeros(0, np.int64),) * 3
    twin = twin[np.lexsort((place[twin], doc[twin]))]
    left, doc, place, near, far, beside = (
        column[twin] for column in (left, doc, place, near, far, beside))
    gone = np.zeros((len(twin), REACH + 3), bool)
    before = np.zeros(len(twin), np.uint64)
    for back in range(REACH + 1):  # strings that start so many bytes before their anchor
        if back:
            before = mix(before + left[:, back - 1] + np.uint64(1))
        here = np.flatnonzero((near <= back) & (far >= back) & (beside >= WINDOW - back))
        if len(here) < 2:
            continue
        alike = np.cumsum(prefixes < WINDOW - back)[twin[here]]
        keys = mix(alike.astype(np.uint64)) ^ before[here]
        rank = np.argsort(keys, kind="stable")  # the oldest comes first among equals
        later = np.append(False, keys[rank][1:] == keys[rank][:-1])
        # strings at one place of one document are the same occurrence
        first = np.maximum.accumulate(np.where(later, 0, np.arange(len(rank))))
        owner = here[rank]
        later &= (doc[owner] != doc[owner[first]]) | (place[owner] != place[owner[first]])
        gone[owner[later], back + 1] = True
    return spans_of(gone, doc, place)


def spans_of(gone: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring strings of an anchor; column back + 1 stands for ``back``."""
    change = np.diff(gone.astype(np.int8), axis=1)
    row, lowest = np.nonzero(change == 1)
    _, behind = np.nonzero(change == -1)
    return doc[row], place[row] - (behind - 1), place[row] - lowest + WINDOW


def spread_over(parts: int, doc: np.ndarray) -> np.ndarray:
    """Groups of their own, below zero, for what is already known to go."""
    return -1 - (mix(doc.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def marked(texts: DataFrame, parts: int) -> DataFrame:
    """Hashes of all anchors, as arrays for each group of cores.

    Copies within one run of anchors are found at once, so that no passage,
    however common, fills a group.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, count = WordHasher(np.ones(256, bool), fold_case=False), [], 0

        def send() -> pa.RecordBatch:
            core, *columns = (np.concatenate(x) for x in zip(*held))
            whole, doc, place, *_ = columns
            kept, copies = without_copies(whole, doc, place)
            part = (core % np.uint64(parts)).astype(np.int64)
            part[copies] = spread_over(parts, doc[copies[:1]])
            rows = np.sort(np.concatenate([kept, copies]))
            rows = rows[np.argsort(part[rows], kind="stable")]
            bounds = np.flatnonzero(np.append(True, np.diff(part[rows]) != 0))
            offsets = pa.array(np.append(bounds, len(rows)), pa.int32())
            core = (core >> np.uint64(32)).astype(np.uint32).view(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(column[rows])) for column in (core, *columns)]
            return pa.RecordBatch.from_arrays([pa.array(part[rows[bounds]], pa.int32()), *lists],
                                              ["part", "core", "whole", "doc", "place", "near", "far"])

        for batch in batches:
            ids = batch.column("order").to_numpy()
            for data, text, offsets, place, near, far, cores in text_anchors(batch.column("text")):
                whole = hasher.stretches(data, place - far, place - near + WINDOW) ^ mix(far.astype(np.uint64))
                held.append((mix(cores), whole.view(np.int64), ids[text], (place - offsets[text]).astype(np.int32),
                             near.astype(np.int8), far.astype(np.int8)))
                count += len(place)
                if count >= RUN_LENGTH:
                    yield send()
                    held, count = [], 0
        if count:
            yield send()

    return texts.mapInArrow(mark, MARKS)


def settled(marks: DataFrame) -> DataFrame:
    """Spans of anchors that are copies as a whole, and in ``anchor`` those left open.

    ``anchor`` holds place, distances and whether the core is common, in one number.
    """
    def settle(table: pa.Table) -> pa.Table:
        core, whole, doc, place, near, far = (
            table[name].combine_chunks().flatten().to_numpy() for name in ("core", "whole", "doc", "place", "near", "far"))
        place, near, far = (column.astype(np.int64) for column in (place, near, far))
        kept, copies = without_copies(whole, doc, place)
        if table["part"][0].as_py() < 0:
            kept, copies = kept[:0], np.arange(len(doc))
        _, same, sizes = np.unique(core[kept], return_inverse=True, return_counts=True)
        sizes = sizes[same]
        kept, sizes = kept[sizes > 1], sizes[sizes > 1]
        anchor = place[kept] << 15 | far[kept] << 8 | near[kept] << 1 | (sizes > COMMON)
        none = lambda rows, kind=pa.int64(): pa.nulls(len(rows), kind)
        return pa.table([pa.chunked_array([doc[copies], doc[kept]]),
                         pa.chunked_array([pa.array(place[copies] - far[copies]), none(kept)]),
                         pa.chunked_array([pa.array(place[copies] - near[copies] + WINDOW), none(kept)]),
                         pa.chunked_array([none(copies), pa.array(anchor)])], names=["doc_id", "first", "end", "anchor"])

    return marks.groupBy("part").applyInArrow(settle, f"{SPANS}, anchor bigint")


def open_suffixes(texts: DataFrame, parts: int) -> DataFrame:
    """The bytes around each text's ``anchors``, dealt by core."""
    def rows_of(part: np.ndarray, right: np.ndarray, left: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        size = WINDOW + REACH
        data = pa.py_buffer(np.concatenate([right, left], axis=1))
        offsets = pa.py_buffer(np.arange(len(part) + 1, dtype=np.int32) * np.int32(size))
        return pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.Array.from_buffers(pa.binary(), len(part), [None, offsets, data]),
             *(pa.array(column, pa.int64()) for column in columns)], ["part", "bytes", "doc", "place", "near", "far"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            lists = batch.column("anchors")
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            anchor = lists.flatten().to_numpy()
            place, far, near = anchor >> 15, anchor >> 8 & 127, anchor >> 1 & 127
            inside = place - near + WINDOW <= np.diff(offsets)[text]  # else it is of another text with this id
            common, ids = (anchor & 1).astype(bool), batch.column("order").to_numpy()
            some = np.flatnonzero(inside & ~common)
            for rows in np.split(some, range(SLICE, len(some), SLICE)):
                right, left = contexts(data, offsets[text[rows]] + place[rows], near[rows], far[rows])
                part = row_hashes(right[:, :CORE]) % np.uint64(parts)
                yield rows_of(part, right, left, ids[text[rows]], place[rows], near[rows], far[rows])
            # strings around common cores part ways: each is dealt by all of its bytes
            some = np.flatnonzero(inside & common)
            for rows in np.split(some, range(SLICE, len(some), SLICE)) if len(some) else []:
                sizes = far[rows] - near[rows] + 1
                back = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - near[rows], sizes)
                rows = np.repeat(rows, sizes)
                right, left = contexts(data, offsets[text[rows]] + place[rows], back, back)
                key, doc = row_hashes(right, left, back[:, None]), ids[text[rows]]
                kept, copies = without_copies(key, doc, place[rows])
                part = (key % np.uint64(parts)).astype(np.int64)
                part[copies] = spread_over(parts, doc[copies])
                sent = np.concatenate([kept, copies])
                right[copies], left[copies] = 0, 0
                yield rows_of(part[sent], right[sent], left[sent], doc[sent], place[rows[sent]], back[sent], back[sent])

    return texts.mapInArrow(fetch, SUFFIXES)


def later_copies(texts: DataFrame) -> DataFrame:
    """``doc_id, first, end``: byte spans covered by strings that start earlier too.

    Spans may overlap.  Texts are told apart and put in order by ``order``,
    which must not be null.
    """
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = int(size // PART_BYTES) + 1
    found = stored(settled(marked(texts.select("order", "text"), parts)), "repeats")

    def compare(table: pa.Table) -> pa.Table:
        doc, place, near, far = (table[name].to_numpy() for name in ("doc", "place", "near", "far"))
        if table["part"][0].as_py() < 0:
            spans = doc, place - far, place - near + WINDOW
        else:
            data, _ = column_bytes(table["bytes"].combine_chunks())
            around = data.reshape(len(doc), WINDOW + REACH)
            spans = repeated_spans(around[:, :WINDOW], around[:, WINDOW:], doc, place, near, far)
        return pa.table([pa.array(np.asarray(x, np.int64)) for x in spans], names=["doc_id", "first", "end"])

    anchors_of = found.where("anchor is not null").groupBy(F.col("doc_id").alias("order")).agg(F.collect_list("anchor").alias("anchors"))
    rest = open_suffixes(texts.join(anchors_of, "order"), parts).groupBy("part").applyInArrow(compare, SPANS)
    return found.where("anchor is null").select("doc_id", "first", "end").unionByName(rest)


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``kept`` holds the remaining bytes.  Texts are compared as UTF-8; a null
    text is empty, and texts under 100 bytes stay whole.  A null doc_id counts
    as larger than any.  Rows that share a doc_id, or have none and the same
    text, count as one document: they should share a text, and are no copies
    of each other.
    """
    without_id = F.lit(LAST_ID) - F.pmod(F.xxhash64("text"), F.lit(1 << 61))
    order = F.coalesce(F.col("doc_id").cast("bigint"), without_id, F.lit(LAST_ID))
    texts = docs.select("doc_id", order.alias("order"), F.coalesce("text", F.lit("")).alias("text"))
    spans = later_copies(texts)
    cuts = spans.groupBy(F.col("doc_id").alias("order")).agg(F.collect_list("first").alias("first"), F.collect_list("end").alias("end"))

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, firsts, ends in columns:
            removed, count, kept = [], [], []
            for text, first, end in zip(texts, firsts, ends):
                data = text.as_buffer().to_pybytes()
                parts, reached, joined, gone = [], 0, -1, 0
                for a, b in sorted(zip(first.as_py() or (), end.as_py() or ())):
                    count_new = a > joined
                    gone += count_new
                    if a > reached:
                        parts.append(data[reached:a])
                    reached, joined = max(reached, b), max(joined, b)
                parts.append(data[reached:])
                kept.append(b"".join(parts))
                removed.append(len(data) - len(kept[-1]))
                count.append(gone)
            yield pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
                                              pa.array(kept, pa.binary())], ["n_removed", "n_spans", "kept"])

    return (texts.join(cuts, "order", "left").withColumn("cut", cut.asNondeterministic()("text", "first", "end"))
            .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "cut.*"))


def repeats_report(docs: DataFrame) -> DataFrame:
    """``without_repeats`` with a SHA-256 in place of the remaining bytes."""
    return (without_repeats(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
