"""Token counts of a byte-level pair-merging vocabulary, without token ids.

A text is cut into pieces by the vocabulary's usual rule (contractions,
letters, numbers, other signs, white space; one space leads the piece after
it).  Within a piece, neighbouring symbols merge in order of rank: a heap
yields the lowest-ranked adjacent pair, a linked list keeps the neighbours.
Each merge removes one symbol, so a piece has as many tokens as bytes less
merges.  Pieces are found and hashed as arrays; only pieces a worker has not
met before go through the heap.
"""

from __future__ import annotations

import heapq
import json
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bytewords import mix
from eventlens.llm.shipping import ship

SPACE, LETTER, NUMBER, OTHER = range(4)
SPACES = (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

PIECE_CHARS = 1 << 20
REMEMBERED = 1_000_000


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        first = unicodedata.category(chr(code))[0]
        if first in "LN":
            kinds[code] = LETTER if first == "L" else NUMBER
    kinds[list(SPACES)] = SPACE
    return kinds


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeCounter:
    """Counts tokens; remembers the pieces it has counted.

    ``merges`` lists pairs of byte strings, lowest rank first.  ``specials``
    are strings that count as one token wherever they stand.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]], specials: list[str]):
        symbols = {bytes([b]): b for b in range(256)}
        self.pairs = {}
        for rank, (left, right) in enumerate(merges):
            joined = symbols.setdefault(left + right, len(symbols))
            self.pairs.setdefault((symbols[left], symbols[right]), (rank, joined))
        self.specials = specials
        self.kinds = character_kinds()
        self.memo: dict[int, int] = {}

    @classmethod
    def from_file(cls, path: str) -> MergeCounter:
        """Read a ``tokenizers`` JSON file holding a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = byte_letters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        merges = [tuple(bytes(letters[c] for c in side) for side in pair) for pair in pairs]
        return cls(merges, [t["content"] for t in stored["added_tokens"]])

    def count_piece(self, piece: bytes) -> int:
        """Tokens of one piece."""
        pairs, symbols, size = self.pairs, list(piece), len(piece)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(*pairs[pair], at, *pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in pairs]
        heap = [(rank, at, joined, left, right) for rank, joined, at, left, right in heap]
        heapq.heapify(heap)
        tokens = size
        while heap:
            _, at, joined, left, right = heapq.heappop(heap)
            beside = after[at]
            if symbols[at] != left or beside >= size or symbols[beside] != right:
                continue  # one of the two has merged with another neighbour since
            symbols[at], symbols[beside] = joined, -1
            after[at] = following = after[beside]
            tokens -= 1
            if following < size:
                before[following] = at
                if found := pairs.get((joined, symbols[following])):
                    heapq.heappush(heap, (found[0], at, found[1], joined, symbols[following]))
            if (previous := before[at]) >= 0:
                if found := pairs.get((symbols[previous], joined)):
                    heapq.heappush(heap, (found[0], previous, found[1], symbols[previous], joined))
        return tokens

    def piece_starts(self, codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where pieces start in the texts that begin at ``edges`` of ``codes``."""
        kinds = self.kinds[codes]
        first = np.zeros(len(codes), bool)
        first[edges] = True
        last = np.append(first[1:], True)
        blank, space = kinds == SPACE, codes == 32
        starts = np.ones(len(codes), bool)
        # signs of one kind stay together, behind the space before them
        starts[1:] = np.where(blank[1:], ~blank[:-1], (kinds[1:] != kinds[:-1]) & ~space[:-1])
        # the last of several blanks before a word stands apart from the others
        starts[:-1] |= blank[:-1] & ~blank[1:] & ~last[:-1]
        starts |= first
        quotes = np.flatnonzero((codes == 39) & starts & ~last)
        for ending in ENDINGS if len(quotes) else ():
            size = len(ending)
            inside = quotes[quotes + size < len(codes)]
            for i, letter in enumerate(ending, 1):
                inside = inside[(codes[inside + i] == ord(letter)) & ~first[inside + i]]
            starts[inside + 1] = False
            behind = inside + size + 1
            starts[behind[behind < len(codes)]] = True
        return np.flatnonzero(starts)

    def count_texts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; the texts' special strings must be cut out."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        whole = "".join(texts)
        if not whole:
            return np.zeros(len(texts), np.int64)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = np.append(0, np.cumsum(sizes))
        starts = self.piece_starts(codes, offsets[:-1][sizes > 0])
        ends = np.append(starts[1:], len(codes))
        # a piece's hash: its characters scrambled with their place in it
        place = np.arange(len(codes)) - np.repeat(starts, ends - starts)
        hashes = mix(np.add.reduceat(mix((codes.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64)), starts))
        keys, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        memo, counts = self.memo, np.zeros(len(keys), np.int64)
        if len(memo) > REMEMBERED:
            memo.clear()
        for i, (key, start, end) in enumerate(zip(keys.tolist(), starts[at].tolist(), ends[at].tolist())):
            if (known := memo.get(key)) is None:
                known = memo[key] = self.count_piece(whole[start:end].encode("utf-8", "surrogatepass"))
            counts[i] = known
        summed = np.append(0, np.cumsum(counts[which]))
        return np.diff(summed[np.searchsorted(starts, offsets)])

    def count_column(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text of a column; a null text has none."""
        totals = np.zeros(len(column), np.int64)
        texts, owners, held = [], [], 0
        for row, text in enumerate(column.to_pylist()):
            parts = [text or ""]
            for special in self.specials:
                cut = [part.split(special) for part in parts]
                totals[row] += sum(map(len, cut)) - len(cut)
                parts = [part for some in cut for part in some]
            texts += parts
            owners += [row] * len(parts)
            held += sum(map(len, parts))
            if held >= PIECE_CHARS:
                np.add.at(totals, owners, self.count_texts(texts))
                texts, owners, held = [], [], 0
        if texts:
            np.add.at(totals, owners, self.count_texts(texts))
        return totals


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A column function from texts to token counts (null text: 0).

    The vocabulary, whose size its file fixes, is sent to each worker once;
    what a worker remembers of counted pieces lasts from task to task.
    """
    counter = ship(spark, MergeCounter.from_file(tokenizer_path))

    @F.arrow_udf("bigint")
    def count_tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(counter().count_column(column), pa.int64())

    return count_tokens


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null or empty text has 0 bytes and 0 tokens.  Repeated rows are counted
    each; other columns of ``docs`` are ignored.
    """
    count = token_counter(docs.sparkSession, tokenizer_path)
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
