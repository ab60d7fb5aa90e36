"""Removes training documents that repeat benchmark items word for word.

Each worker builds suffix arrays over the words of its documents, a shard of
texts at a time, and binary-searches every benchmark suffix in them.  That
finds all places where enough words in a row agree.  Those where an agreement
begins or ends give the longest verbatim matches, with their locations in item
and document.  Suffixes that start with a word no item has can't match
any and stay out of the arrays.

The benchmark is sent to the workers in blocks of bounded size, a few at a
time: a larger benchmark takes more passes over the documents, not more memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bytewords import LETTER_WORDS, WordHasher, column_bytes, pieces
from eventlens.llm.components import stored
from eventlens.llm.shipping import ship
from eventlens.session import bound_batches

WINDOW = 10
BLOCK_BYTES = 16 << 20
BLOCKS_AT_ONCE = 4
SHARD_BYTES = 2 << 20

MATCH = "struct<item_id:string,item_word:int,doc_word:int,n_words:int>"
FOUND = f"struct<n_words:bigint,matches:array<{MATCH}>>"


class SuffixSearch:
    """One block of items, ready to be searched for in shards of documents."""

    def __init__(self, item_ids: list[str], texts: pa.Array, window: int):
        data, offsets = column_bytes(texts)
        hasher = WordHasher(LETTER_WORDS)
        starts, _, bounds = hasher.spans(data, offsets)
        hashes = hasher.hashes(data, starts)
        self.vocabulary, words = np.unique(hashes, return_inverse=True)
        self.item_ids, self.bounds, self.window = item_ids, bounds, window
        # 0 stands for the end of a text and for words that no item has
        self.words = np.append(words + 1, np.zeros(window, np.int64)).astype(np.int64)
        self.bits = max(1, int(len(self.vocabulary)).bit_length())
        self.packed = max(1, 62 // self.bits)
        sizes = np.diff(bounds)
        item = np.repeat(np.arange(len(sizes)), sizes)
        left = bounds[item + 1] - np.arange(len(item))
        # every suffix of at least a window; a shorter item is one window itself
        used = (left >= window) | (left == sizes[item])
        self.suffixes = np.flatnonzero(used)
        self.depths = np.minimum(left[used], window)
        self.items = item[used]

    def key(self, words: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
        """The next ``count`` words from each position, as one comparable number."""
        key = np.zeros(len(at), np.int64)
        for i in range(count):
            key = (key << self.bits) | words[at + i]
        return key

    def suffix_array(self, words: np.ndarray) -> np.ndarray:
        """Positions of known words in the order of their next ``window`` words."""
        array = np.flatnonzero(words[:-self.window])
        if not len(array):
            return array
        slots, groups = np.arange(len(array)), np.zeros(len(array), np.int64)
        for depth in range(0, self.window, self.packed):
            count = min(self.packed, self.window - depth)
            keys = self.key(words, array[slots] + depth, count)
            order = np.lexsort((keys, groups)) if depth else np.argsort(keys, kind="stable")
            array[slots], keys, groups = array[slots][order], keys[order], groups[order]
            same = (keys[1:] == keys[:-1]) & (groups[1:] == groups[:-1])
            groups = np.append(0, np.cumsum(~same))
            tied = np.append(same, False) | np.append(False, same)
            slots, groups = slots[tied], groups[tied]
            if not len(slots):
                break
        return array

    def bound(self, words: np.ndarray, array: np.ndarray, suffixes: np.ndarray, depth: int,
              after: bool) -> np.ndarray:
        """Where each item suffix's first ``depth`` words would go in the suffix array."""
        low, high = np.zeros(len(suffixes), np.int64), np.full(len(suffixes), len(array))
        wanted = [self.key(self.words, suffixes + i, min(self.packed, depth - i))
                  for i in range(0, depth, self.packed)]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            right, undecided = np.full(len(open_), after), np.arange(len(open_))
            for i, keys in zip(range(0, depth, self.packed), wanted):
                found = self.key(words, array[middle[undecided]] + i, min(self.packed, depth - i))
                sought = keys[open_[undecided]]
                right[undecided[found < sought]] = True
                right[undecided[found > sought]] = False
                undecided = undecided[found == sought]
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low

    def unequal(self, words: np.ndarray, places: np.ndarray, edges: np.ndarray, chosen: np.ndarray,
                group: np.ndarray, offset: int) -> np.ndarray:
        """Pairs of an item suffix and a place of its group that differ ``offset`` words on.

        Rows of the result: item, word in the items, word in the shard.  What lies
        outside the item differs from everything.
        """
        owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        beside = words[places + offset]
        order = np.lexsort((beside, owner))
        keys = (owner << self.bits) | beside[order]
        item, own = self.items[chosen], self.suffixes[chosen]
        inside = (own + offset >= self.bounds[item]) & (own + offset < self.bounds[item + 1])
        equal = (group << self.bits) | self.words[own + offset]
        low = np.searchsorted(keys, equal)
        skipped = np.where(inside, np.searchsorted(keys, equal, side="right") - low, 0)
        count = edges[group + 1] - edges[group] - skipped
        which = np.repeat(np.arange(len(chosen)), count)
        at = np.arange(len(which)) + np.repeat(edges[group] - np.cumsum(count) + count, count)
        at += np.where(at >= low[which], skipped[which], 0)
        return np.stack([item[which], own[which], places[order][at]])

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Longest verbatim match of each item from each place: item, word in the
        items, word in the shard, length.

        A match begins where the words before differ and ends where the words
        after do.  Only such pairs of places are listed, so that a text and an
        item of one repeated word don't pair every place with every other.
        """
        array = self.suffix_array(words)
        begins, ends = [np.zeros((3, 0), np.int64)], [np.zeros((3, 0), np.int64)]
        for depth in np.unique(self.depths).tolist() if len(array) else []:
            chosen = np.flatnonzero(self.depths == depth)
            low, high = (self.bound(words, array, self.suffixes[chosen], depth, after) for after in (False, True))
            chosen, low, high = chosen[high > low], low[high > low], high[high > low]
            # suffixes that start with the same words share a group of places
            lows, sample, group = np.unique(low, return_index=True, return_inverse=True)
            sizes = high[sample] - lows
            edges = np.append(0, np.cumsum(sizes))
            places = array[np.arange(edges[-1]) + np.repeat(lows - edges[:-1], sizes)]
            begins.append(self.unequal(words, places, edges, chosen, group, -1))
            ends.append(self.unequal(words, places, edges, chosen, group, depth))
        # on each diagonal the first beginning belongs to the first end, and so on
        (item, own, place), (_, _, last) = (
            pairs[:, np.lexsort((pairs[2], pairs[2] - pairs[1], pairs[0]))]
            for pairs in (np.concatenate(begins, axis=1), np.concatenate(ends, axis=1)))
        size = last - place + np.minimum(np.diff(self.bounds), self.window)[item]
        order = np.lexsort((-size, place, item))
        item, own, place, size = item[order], own[order], place[order], size[order]
        longest = np.append(True, (np.diff(item) != 0) | (np.diff(place) != 0))[:len(item)]
        return item[longest], own[longest], place[longest], size[longest]

    def search(self, column: pa.Array, hasher: WordHasher) -> pa.Array:
        """Word count and matches of each text."""
        data, offsets = column_bytes(column)
        counts, rows, found = np.zeros(len(column), np.int64), [], []
        for first, last in pieces(offsets, SHARD_BYTES):
            near = offsets[first:last + 1] - offsets[first]
            part = data[offsets[first]:offsets[last]]
            starts, _, bounds = hasher.spans(part, near)
            counts[first:last] = np.diff(bounds)
            if not len(starts) or not len(self.vocabulary):
                continue
            hashes = hasher.hashes(part, starts)
            known = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            text = np.repeat(np.arange(last - first), np.diff(bounds))
            words = np.zeros(len(starts) + last - first + 2 * self.window, np.int64)
            words[np.arange(len(starts)) + text] = np.where(self.vocabulary[known] == hashes, known + 1, 0)
            item, own, place, size = self.matches(words)
            begins = bounds[:-1] + np.arange(last - first)
            owner = np.searchsorted(begins, place, side="right") - 1
            order = np.lexsort((item, place, owner))
            rows.append(owner[order] + first)
            found.append(np.stack([item, own - self.bounds[item], place - begins[owner], size])[:, order])
        rows = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        item, own, place, size = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
        matches = pa.StructArray.from_arrays(
            [pa.array(self.item_ids, pa.string()).take(pa.array(item)), pa.array(own, pa.int32()),
             pa.array(place, pa.int32()), pa.array(size, pa.int32())], ["item_id", "item_word", "doc_word", "n_words"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(column) + 1)), pa.int32()), matches)
        return pa.StructArray.from_arrays([pa.array(counts), lists], ["n_words", "matches"])


def _search_column(text: Column, search) -> Column:
    @F.arrow_udf(FOUND)
    def find_items(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(LETTER_WORDS)
        for column in columns:
            yield search().search(column, hasher)

    return find_items.asNondeterministic()(text)  # so that it runs once per row


def with_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                 block_bytes: int = BLOCK_BYTES, name: str = "benchmark_match") -> DataFrame:
    """``docs`` with a column ``benchmark_match`` (or ``name``): ``n_words``, ``matches``, ``n_hit``.

    ``matches`` lists the longest runs of at least ``window`` equal words (a
    shorter item must occur whole), ``n_hit`` counts the document's words in
    any of them.  Words are runs of ASCII letters and digits and of non-ASCII
    characters, compared with A-Z as a-z.  A null or empty text, of a document
    or an item, has no words and matches nothing.  A null item_id counts as
    one item with an empty name; items that share an id count as one.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    held = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = held // block_bytes + 1
    out, found = docs, []
    for block in range(blocks):
        if block and block % BLOCKS_AT_ONCE == 0:
            out = stored(out, "benchmark-matches")
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        text = part["text"].combine_chunks() if part.num_rows else pa.array([], pa.string())
        search = SuffixSearch(part["item_id"].to_pylist(), text, window)
        found.append(f"__benchmark_block_{block}")
        out = out.withColumn(found[-1], _search_column(F.col("text"), ship(spark, search)))
    matches = F.flatten(F.array(*(F.col(block)["matches"] for block in found)))
    out = out.withColumn(name, F.struct(F.col(found[0])["n_words"].alias("n_words"), matches.alias("matches")))
    return out.withColumn(name, F.col(name).withField("n_hit", covered_words(F.col(f"{name}.matches")))).drop(*found)


def covered_words(matches: Column) -> Column:
    """Words in at least one of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("first"),
                                                                 (m["doc_word"] + m["n_words"]).alias("end"))))
    start = F.struct(F.lit(0).cast("bigint").alias("covered"), F.lit(0).alias("reached"))

    def add(total: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["first"], total["reached"]), F.lit(0))
        return F.struct((total["covered"] + fresh).alias("covered"),
                        F.greatest(total["reached"], span["end"]).alias("reached"))

    return F.when(F.size(matches) == 0, F.lit(0).cast("bigint")).otherwise(
        F.aggregate(spans, start, add, lambda total: total["covered"]))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that repeat no item, with their columns unchanged."""
    return (with_matches(docs, items, window, name="__match").where("__match.n_hit = 0").drop("__match"))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, how many words benchmark items cover and which items those are."""
    found = with_matches(docs.select("doc_id", "text"), items).select("doc_id", "benchmark_match.*")
    names = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return (found.withColumn("names", names)
            .select("doc_id", "n_words", "n_hit", F.size("names").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("names", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "matches"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
