"""Runs of repeating words against a search of every place and period."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by trying all periods, smallest first."""
    found, size = {}, len(words)
    for period in range(1, size // 4 + 1):
        start = None
        for at in range(size - period + 1):
            if at < size - period and words[at] == words[at + period]:
                start = at if start is None else start
            elif start is not None:
                if at + period - start >= max(6, 4 * period):
                    found.setdefault((start, at + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def stitched(found) -> list[tuple[int, int, int]]:
    """Fragments of one text joined as the tables are."""
    runs = []
    for start, end, period in sorted(zip(*found), key=lambda f: (f[2], f[0], f[1])):
        if runs and runs[-1][2] == period and start <= runs[-1][1] - period:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end, period])
    return sorted((s, e - s, p) for s, e, p in runs if e - s >= max(6, 4 * p))


pieces = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 12)), max_size=6)


@settings(max_examples=400, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=3), st.sampled_from([16, 32, 8192]))
def test_tiles_find_what_a_full_search_finds(texts, tile):
    texts = [[word for root, times in text for word in root * times] for text in texts]
    hashes = periodic_runs.mix(np.array([word for text in texts for word in text], np.uint64) + np.uint64(9))
    bounds = np.append(0, np.cumsum([len(text) for text in texts]))
    text, *found = (side.tolist() for side in periodic_runs.fragments(hashes, bounds, tile))
    for i, words in enumerate(texts):
        own = [[value for at, value in zip(text, side) if at == i] for side in found]
        assert stitched(own) == plain_runs(words)


def expected(text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = plain_runs(words)
    dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
    best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
    listed = "".join("%d,%d,%d\n" % run for run in runs)
    kept = b" ".join(word for at, word in enumerate(words) if at not in dropped)
    return (len(runs), *best, best[1] and 1000 * best[1] // best[2],
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_report_covers_every_row(make_docs):
    rng = np.random.default_rng(3)
    plain = " ".join(map(str, rng.integers(0, 500, 400)))
    texts = {1: None, 2: "", 3: " \t\n", 4: "one", 5: "na " * 500, 6: plain, 7: plain + " so it goes" * 90 + " " + plain,
             8: "Na na " * 3, 9: "a b  a\tb a b a b\r\n", 10: " ".join([plain] * 5), 11: "é\x1cb " * 9, 12: "a\xa0a " * 4,
             13: "x x x x x y " * 7}
    docs = make_docs(texts)
    docs = docs.unionByName(docs.where("doc_id in (5, 6)").selectExpr("null doc_id", "text", "lang", "source", "n_chars", "item_id", "shard"))
    for tile in (32, periodic_runs.TILE):
        rows = [tuple(row) for row in periodic_runs.runs_report(docs, tile).collect()]
        want = [(i, *expected(text)) for i, text in texts.items()] + [(None, *expected(texts[i])) for i in (5, 6)]
        assert sorted(rows, key=repr) == sorted(want, key=repr)


def test_empty_table(make_docs):
    assert periodic_runs.runs_report(make_docs({1: "x"}).where("false")).count() == 0
