"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of word shingles.  Instead of a fresh group of
minhashes for each of the many hash tables, two small collections are
computed, and the key of table (i, j) pairs member i of the one with member j
of the other: 36 minhashes serve 81 tables.

Documents with equal sets are one class from the start.  Classes that share a
table key are candidates; their full sets are compared.  First each class is
compared with the most central of its neighbours, which joins most groups of
copies.  Then only classes that share a key but not yet a component are
compared, less those that what is known of both rules out.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bytewords import SPACED_WORDS, WordHasher, column_bytes, mix, pieces
from eventlens.llm.components import components, stored, with_rows
from eventlens.session import bound_batches

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

MEMBERS = 9        # minhash groups in each collection; MEMBERS ** 2 tables
GROUP = 2          # minhashes in each group
# A pair as similar as asked agrees in fewer than 3 tables once in 5,000 times.
LEAST_TABLES = 3
OFTEN = 4          # tables that unlike pairs hardly share

FILTER_BITS = 1 << 26

_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 1 << 63, 2 * MEMBERS * GROUP, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words is one shingle, a text without words an empty set.
    """
    data, offsets = column_bytes(column)
    for first, last in pieces(offsets):
        near = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        starts, _, bounds = hasher.spans(part, near)
        hashes = hasher.hashes(part, starts)
        joined = np.zeros(len(hashes), np.uint64)
        for place in range(words):
            joined[:len(hashes) - place] += hashes[place:] * np.uint64(2 * place + 3)
        joined = mix(joined)
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if 0 < end - begin < words:
                places = np.arange(3, 2 * (end - begin) + 3, 2, dtype=np.uint64)
                yield mix((hashes[begin:end] * places).sum(keepdims=True) + np.uint64(end - begin))
            else:
                yield np.unique(joined[begin:max(begin, end - words + 1)])


def minhashes(shingles: np.ndarray) -> np.ndarray:
    if len(shingles) < 4096:
        return (shingles[None, :] * FACTORS[:, None]).min(axis=1)
    return np.array([(shingles * factor).min() for factor in FACTORS], np.uint64)


def sketched(text: Column, words: int) -> Column:
    """Size, digest and the two minhash collections of each text's shingle set."""
    @F.arrow_udf("struct<n_shingles:bigint,digest:binary,left:array<bigint>,right:array<bigint>>")
    def sketch(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(SPACED_WORDS)
        for column in columns:
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(column, words, hasher):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(minhashes(shingles) if len(shingles) else np.zeros(len(FACTORS), np.uint64))
            lows = np.array(keys, np.uint64).reshape(len(sizes), 2, MEMBERS, GROUP)
            lows = mix(lows[..., 0] * np.uint64(3) + lows[..., 1]).astype(np.int64)
            side = lambda i: pa.ListArray.from_arrays(
                pa.array(np.arange(len(sizes) + 1) * MEMBERS, pa.int32()), pa.array(lows[:, i].ravel()))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), side(0), side(1)],
                                             ["n_shingles", "digest", "left", "right"])

    return sketch.asNondeterministic()(text)


def shared_keys(classes: DataFrame) -> DataFrame:
    """``key, id, n_shingles, i, j``: table keys that two or more classes have."""
    tables = F.flatten(F.transform("left", lambda x, i: F.transform("right", lambda y, j: F.struct(
        F.xxhash64(x, y, i * MEMBERS + j).alias("key"), (i * MEMBERS + j).cast("short").alias("table")))))
    rows = classes.select(F.explode(tables).alias("t"), "id").select("t.key", "id", "t.table")

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, False  # the last row so far, and whether its key has come before
        for batch in batches:
            if not batch.num_rows:
                continue
            rest = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            keys = rest.column("key").to_numpy()
            same = keys[1:] == keys[:-1]
            keep = np.append(known, same)
            keep[:-1] |= same
            known, held = bool(keep[-1]), rest.slice(rest.num_rows - 1)
            yield rest.slice(0, rest.num_rows - 1).filter(pa.array(keep[:-1]))
        if held is not None and known:
            yield held

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(repeated, rows.schema)


def id_filter(ids: DataFrame):
    """A bitmap of hashed ids, whose size is fixed, as a function on columns.

    It lets most documents without candidates skip the comparison; the joins
    that follow are exact.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1  # bitmap functions count from 1
    parts = (ids.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, some in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        bits[(part - 1) * 4096:part * 4096] = np.frombuffer(some, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def maybe(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            at = column.to_numpy(zero_copy_only=False)
            yield pa.array(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return lambda column: maybe(F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)))


def compared(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """``a, b, common, total, lost, beyond`` from each pair's full sets.

    ``common`` and ``total`` are the sizes of intersection and union.  ``lost``
    has a bit for each 64th of the hash range where ``a`` has a shingle that
    ``b`` has not; ``beyond`` lists what ``b`` has and ``a`` has not, unless
    little is common.
    """
    @F.arrow_udf("binary")
    def full_set(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(SPACED_WORDS)
        for column in columns:
            yield pa.array((s.tobytes() for s in shingle_sets(column, words, hasher)), pa.binary(), size=len(column))

    @F.arrow_udf("struct<common:bigint,total:bigint,lost:bigint,beyond:array<bigint>>")
    def overlap(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in columns:
            found, beyond = [], []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                lost = np.setdiff1d(x, y, assume_unique=True) >> np.uint64(58)
                found.append((common, len(both) - common, np.bitwise_or.reduce(np.uint64(1) << lost).view(np.int64)))
                beyond.append(np.setdiff1d(y, x, assume_unique=True).view(np.int64) if 2 * common >= len(y) else None)
            numbers = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([*map(pa.array, numbers), pa.array(beyond, pa.list_(pa.int64()))],
                                             ["common", "total", "lost", "beyond"])

    pairs = stored(pairs, "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sets = (docs.where(F.col("doc_id").isNotNull()).where(id_filter(ids)(F.col("doc_id")))
            .select(F.col("doc_id").alias("id"), full_set.asNondeterministic()("text").alias("set")))
    of = lambda name: sets.select(F.col("id").alias(name), F.col("set").alias(f"set_{name}"))
    return (pairs.join(of("b"), "b").join(of("a"), "a")
            .select("a", "b", overlap.asNondeterministic()("set_a", "set_b").alias("o")).select("a", "b", "o.*"))


def alike(left: Column, right: Column) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(left, right) >= SIMILAR_PERCENT * F.greatest(left, right)


def central_pairs(keys: DataFrame, classes: DataFrame) -> DataFrame:
    """For each class that shares keys, the neighbour to compare it with first.

    Central classes sit in large buckets.  Every bucket puts its most central
    class forward; each class takes the most central one that it meets often.
    """
    sizes = keys.groupBy("key").agg(F.count("*").alias("members"))
    rank = keys.join(sizes, "key").groupBy("id").agg(F.sum("members").alias("rank"))
    ranked = keys.select("key", "id").join(rank.join(classes.select("id", "n_shingles"), "id"), "id")
    leaders = ranked.groupBy("key").agg(F.max(F.struct("rank", (-F.col("id")).alias("minus"), "n_shingles")).alias("top"))
    met = (ranked.join(leaders, "key").where(alike(F.col("n_shingles"), F.col("top.n_shingles")))
           .groupBy("id", (-F.col("top.minus")).alias("leader")).agg(F.count("*").alias("met"), F.max("top.rank").alias("rank"))
           .where("id <> leader"))
    choice = F.struct(F.col("met") >= OFTEN, "rank", "met", (-F.col("leader")).alias("minus"))
    return met.groupBy("id").agg(F.max(choice)["minus"].alias("minus")).select((-F.col("minus")).alias("a"),
                                                                              F.col("id").alias("b"))


def remaining_pairs(keys: DataFrame, classes: DataFrame, first: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs that share enough keys but no component and were not compared yet.

    Two classes that were compared with the same leader share at most what
    each shares with it, less what only the other lost of it, and those of
    their other shingles that classes of another component have too.  Where
    that can't suffice, the pair is left out: most copies with changes of
    their own needn't be compared with one another.
    """
    component = F.coalesce("component", "b").alias("component")
    other = (first.join(groups.select(F.col("node").alias("b"), "component"), "b", "left")
             .select("a", "b", component, F.explode("beyond").alias("shingle")))
    again = (other.groupBy("a", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("a", "shingle"))
    again = other.join(again, ["a", "shingle"]).groupBy("b").agg(F.count("*").alias("again"))
    known = first.join(again, "b", "left").select(
        F.col("b").alias("id"), F.col("a").alias("leader"), F.col("common").alias("inside"), "lost",
        F.when(F.col("beyond").isNotNull(), F.coalesce("again", F.lit(0))).alias("again"))
    labelled = (keys.join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    facts = classes.select("id", "n_shingles", "left", "right").join(known, "id", "left")
    rows = labelled.join(mixed.select("key"), "key").join(facts, "id")
    x, y = rows.alias("x"), rows.alias("y")
    of = lambda side, name: F.col(f"{side}.{name}")
    equal = lambda name: F.zip_with(of("x", name), of("y", name), lambda p, q: p == q)
    count = lambda name: F.size(F.filter(equal(name), lambda same: same))
    # a pair meets in every table whose two members agree; the first one counts
    home = (F.array_position(equal("left"), True) - 1) * MEMBERS + F.array_position(equal("right"), True) - 1
    inside = lambda one, two: of(one, "inside") - F.bit_count(of(two, "lost").bitwiseAND(F.bitwise_not(of(one, "lost"))))
    most = F.least(inside("x", "y"), inside("y", "x")) + F.least(of("x", "again"), of("y", "again"))
    apart = ((of("x", "leader") == of("y", "leader")) & of("x", "again").isNotNull() & of("y", "again").isNotNull()
             & (100 * most < SIMILAR_PERCENT * (of("x", "n_shingles") + of("y", "n_shingles") - most)))
    compared_before = (of("x", "leader").eqNullSafe(of("y", "id")) | of("y", "leader").eqNullSafe(of("x", "id")))
    return (x.join(y, (of("x", "key") == of("y", "key")) & (of("x", "id") < of("y", "id"))
                   & (of("x", "component") != of("y", "component")) & alike(of("x", "n_shingles"), of("y", "n_shingles"))
                   & ~F.coalesce(apart, F.lit(False)) & ~compared_before & (of("x", "table") == home)
                   & (count("left") * count("right") >= LEAST_TABLES))
            .select(of("x", "id").alias("a"), of("y", "id").alias("b")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles
    (words are runs of non-blank characters, A-Z as a-z) have at least 80 % of
    their union in common.  ``component_id`` is the smallest doc_id reachable
    over links, ``kept`` marks it.  Null and wordless texts have no shingles
    and stand alone.  Rows that share a doc_id should share a text; otherwise
    the links of either count for both.  A row with a null doc_id takes the
    component of documents with the same set, if any, and is kept otherwise.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.select("doc_id", sketched(F.col("text"), words).alias("s")).select("doc_id", "s.*"), "sketches")
    classes = (sketches.where("doc_id is not null and n_shingles > 0").groupBy("digest")
               .agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "left", "right"))))
    classes = stored(classes, "classes")
    keys = stored(shared_keys(classes), "keys")
    similar = F.col("common") * 100 >= SIMILAR_PERCENT * F.col("total")
    first = stored(compared(docs, central_pairs(keys, classes), words), "compared")
    groups = components(first.where(similar))
    rest = stored(compared(docs, remaining_pairs(keys, classes, first, groups), words).where(similar), "compared")
    if not rest.isEmpty():
        tree = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = components(tree.unionByName(rest.select("a", "b")))
    found = classes.select("digest", "id").join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
    found = found.select("digest", F.coalesce("component", "id").alias("component"))
    return (sketches.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_each(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without near-duplicates: of each group one row with its smallest doc_id stays.

    Rows are told apart by themselves, so of equal texts one stays whether or
    not they have doc_ids or share them.  Rows without words all stay.
    """
    rows = with_rows(docs, "rows")
    groups = (near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), words)
              .select(F.col("doc_id").alias("__row"), "component_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = (groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id")
             .agg(F.min(order).alias("first")).select("first.__row"))
    return rows.join(groups.join(first, "__row", "left_anti").select("__row"), "__row", "left_anti").drop("__row")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
