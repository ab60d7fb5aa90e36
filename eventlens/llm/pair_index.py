"""Token ids of a pair-merging vocabulary, and their text again.

The new words of a partition are merged together.  An index maps every pair of
neighbouring symbols to all places where it stands; ranks that occur are
applied in ascending order, each to all of its places at once, and only the
lists of pairs beside a merged place change.  A frequent pair is looked up once
for the whole partition, not once for every word.

Normalising texts and cutting them into words is left to the vocabulary's own
rules, as its file states them.
"""

from __future__ import annotations

import gc
import hashlib
import heapq
import json
import sys
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bytewords import column_bytes, pieces
from eventlens.llm.shipping import ship

REMEMBERED = 6_000_000    # characters of words whose tokens a worker keeps
TOGETHER = 4 << 20        # bytes of texts whose new words are merged together
RESULTS = ("n_tokens", "ids_sha256", "decoded_sha256")


class Merges:
    """Pairs that merge, by rank: left, right and joined symbol, all above 0.

    A joined symbol must rank behind the merge that makes it, as in every
    vocabulary learned by merging.  So no rank comes up again once applied.
    """

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.left, self.right, self.joined = np.array(merges, np.int64).reshape(-1, 3).T
        made = {joined: rank for rank, joined in enumerate(self.joined.tolist())}
        if any(max(made.get(left, -1), made.get(right, -1)) >= rank for rank, (left, right, _) in enumerate(merges)):
            raise ValueError("a merge ranks before one that makes its parts")
        keys = self.left << 32 | self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where it doesn't merge."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, self.order[found], -1)


def merge_pairs(symbols: np.ndarray, merges: Merges) -> np.ndarray:
    """The symbols of many words after all merges.

    A 0 stands before, between and behind the words and never merges.
    """
    symbols = symbols.astype(np.int64)
    after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
    places: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []

    def note(at: np.ndarray) -> None:
        ranks = merges.ranks(symbols[at], symbols[after[at]])
        known = np.flatnonzero(ranks >= 0)
        if not len(known):
            return
        order = known[np.argsort(ranks[known], kind="stable")]
        at, ranks = at[order], ranks[order]
        firsts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, first, last in zip(ranks[firsts].tolist(), firsts, [*firsts[1:], len(at)]):
            if rank not in places:
                places[rank] = []
                heapq.heappush(heap, rank)
            places[rank].append(at[first:last])

    note(np.arange(len(symbols) - 1))
    while heap:
        rank = heapq.heappop(heap)
        left, right = merges.left[rank], merges.right[rank]
        at = np.concatenate(places.pop(rank))
        if left == right:
            at = np.unique(at)
        at = at[(symbols[at] == left) & (symbols[after[at]] == right)]  # others merged with another neighbour since
        if left == right:  # in a row of one symbol the places overlap: every other one merges
            linked = np.append(False, after[at[:-1]] == at[1:])[:len(at)]
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(linked, 0, order))) % 2 == 0]
        if len(at):
            beside = after[at]
            following = after[beside]
            symbols[at], symbols[beside] = merges.joined[rank], -1
            after[at], before[following] = following, at
            note(np.concatenate([before[at], at]))
    return symbols[symbols >= 0]


class PairEncoder:
    """Encodes and decodes with a ``tokenizers`` JSON file's vocabulary.

    It must be a byte-level BPE whose words never span white space and which has
    no decoder, so that decoded tokens are joined by a space.  Special strings
    inside texts are one token each.
    """

    def __init__(self, stored: str):
        described = json.loads(stored)
        model = described["model"]
        if model["type"] != "BPE" or described["decoder"] is not None:
            raise ValueError("not a BPE vocabulary whose tokens are joined by a space")
        self.stored, self.rules = stored, None
        self.specials = {token["content"]: token["id"] for token in described["added_tokens"]}
        ending = model["end_of_word_suffix"] or ""
        # symbols are ids plus 1; within words and at their end a character has different ones
        symbols = {token: number + 1 for token, number in model["vocab"].items()}
        signs = [sign for sign in symbols if len(sign) == 1]
        self.inner, self.final = np.zeros((2, 1 + max(map(ord, signs))), np.int64)
        self.inner[[*map(ord, signs)]] = [symbols[sign] for sign in signs]
        self.final[[*map(ord, signs)]] = [symbols[sign + ending] for sign in signs]
        self.tokens = {number: token for token, number in (model["vocab"] | self.specials).items()}
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        self.merges = Merges([(symbols[left], symbols[right], symbols[left + right]) for left, right in pairs])
        self.forget()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rules": None}

    def forget(self) -> None:
        """Start the memory of encoded chunks anew."""
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, str] = {}
        self.held = 0

    def parts(self, text: str) -> Iterator[tuple[str, str | None]]:
        """Plain parts of a text, each with the special string behind it."""
        while any(special in text for special in self.specials):
            at, _, special = min((text.index(special), -len(special), special) for special in self.specials if special in text)
            yield text[:at], special
            text = text[at + len(special):]
        yield text, None

    def words(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The numbers of each text's words, and the token ids of each word."""
        if self.rules is None:
            from tokenizers import Tokenizer
            self.rules = Tokenizer.from_str(self.stored)
        normalise, split = self.rules.normalizer.normalize_str, self.rules.pre_tokenizer.pre_tokenize_str
        numbers = {special: at for at, special in enumerate(self.specials)}
        everything = "\n".join(texts)
        special = any(special in everything for special in self.specials)

        # the usual case, if these rules keep plain letters together and put them in lower case
        letters = [word for word, _ in split(normalise(ascii_letters))] == [ascii_letters.lower()]

        def plan(text: str) -> list[int]:
            if letters and text.isascii() and text.isalpha():
                return [numbers.setdefault(text.lower(), len(numbers))]
            return [numbers.setdefault(word, len(numbers)) for word, _ in split(normalise(text))]

        if special:
            plans = [[number for part, marker in self.parts(text)
                      for number in (*plan(part), *([] if marker is None else [numbers[marker]]))] for text in texts]
        else:
            plans = [plan(text) for text in texts]
        spelled = "\0".join(["", *list(numbers)[len(self.specials):], ""])
        codes = np.frombuffer(spelled.encode("utf-32-le"), np.uint32)
        merged = merge_pairs(np.where(np.append(codes[1:], 0) == 0, self.final[codes], self.inner[codes]), self.merges)
        bounds = np.flatnonzero(merged == 0).tolist()
        ids = (merged - 1).tolist()
        return plans, [[number] for number in self.specials.values()] + [ids[a + 1:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        plans, words = self.words(texts)
        return [[number for word in plan for number in words[word]] for plan in plans]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids."""
        return " ".join([self.tokens[number] for number in ids])

    def digests(self, texts: list[str | None]) -> Iterator[tuple[int, str, str]]:
        """Token count and hashes of ids and decoded text, for texts that fit in memory together.

        No word spans a blank, so what stands between two is encoded once and
        then remembered.
        """
        chunked = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if self.held > REMEMBERED:
            self.forget()
        new = list({chunk for chunks in chunked for chunk in chunks if chunk not in self.ids})
        self.held += sum(map(len, new))
        plans, words = self.words(new)
        for memo, written in ((self.ids, [" ".join(map(str, ids)) for ids in words]), (self.decoded, [*map(self.decode, words)])):
            memo.update(zip(new, [written[plan[0]] if len(plan) == 1 else " ".join([written[word] for word in plan])
                                  for plan in plans]))
        for chunks in chunked:
            ids, decoded = (" ".join(filter(None, map(side.__getitem__, chunks))) for side in (self.ids, self.decoded))
            yield ids.count(" ") + bool(ids), *(hashlib.sha256(side.encode()).hexdigest() for side in (ids, decoded))


def round_trips(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs``.

    The hashes are of the decimal ids joined by a space, and of the text that
    these ids decode to.  A null or empty text has no tokens and hashes of
    empty text.  Repeated rows are encoded each; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = ship(docs.sparkSession, PairEncoder(file.read()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # millions of small strings and no cycles: looking for them costs a quarter of the time
        for batch in batches:
            _, offsets = column_bytes(batch.column("text"))
            for first, last in pieces(offsets, TOGETHER):
                part = batch.slice(first, last - first)
                found = list(encoder().digests(part.column("text").to_pylist()))
                counts, ids, decoded = zip(*found)
                yield pa.record_batch([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                                      ["doc_id", *RESULTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
