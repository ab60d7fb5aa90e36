"""Token ids and decoded text against the library that the vocabulary is made for."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlens.llm import pair_index


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder(path):
    with open(path, encoding="utf-8") as file:
        return pair_index.PairEncoder(file.read())


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(library, text: str | None) -> tuple[int, str, str]:
    ids = library.encode(text or "", add_special_tokens=False).ids
    return len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))


ODD = [None, "", " \t\r\n", "Hello, WORLD's  end", "á ́x İstanbul ΣΑΣ ﬁ Å", "<|endoftext|>", "x<|endoftext|>y <|startoftext|",
       "don't they'LL 've", "日本語のテキスト 한국어 🙂🙂‍↔️", "a\x1cb\x85c d​e", "12345 3½ ²", "z" * 3000, "ab" * 2000, "<|startoftext|>" * 3,
       "\x00\x01", "mississippi " * 50]


def test_batches_equal_the_library(encoder, library):
    assert list(encoder.digests(ODD)) == [expected(library, text) for text in ODD]
    assert encoder.encode(ODD[1:]) == [library.encode(text, add_special_tokens=False).ids for text in ODD[1:]]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text() | st.text("aeinstrh 'ſ<|endoftx>́\n", max_size=60), max_size=5))
def test_any_text_equals_the_library(encoder, library, texts):
    assert list(encoder.digests(texts)) == [expected(library, text) for text in texts]


PAIRS = [(1, 2, 4), (2, 3, 5), (1, 1, 6), (4, 3, 7), (6, 1, 8), (6, 6, 9), (5, 4, 10), (4, 4, 11), (11, 11, 12)]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=30), max_size=4))
def test_merges_one_by_one(words):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(PAIRS)}

    def slowly(word):
        word = list(word)
        while found := [(ranks[pair], at) for at, pair in enumerate(zip(word, word[1:])) if pair in ranks]:
            rank, at = min(found)
            word[at:at + 2] = [PAIRS[rank][2]]
        return word

    merged = pair_index.merge_pairs(np.array([0, *(s for word in words for s in (*word, 0))]), pair_index.Merges(PAIRS))
    assert merged.tolist() == [0, *(s for word in words for s in (*slowly(word), 0))]


def test_vocabulary_out_of_order():
    with pytest.raises(ValueError):
        pair_index.Merges([(4, 3, 5), (1, 2, 4)])


def test_report_covers_every_row(make_docs, library, path):
    docs = make_docs(dict(enumerate(ODD)))
    docs = docs.unionByName(docs.where("doc_id = 3"))
    rows = {tuple(row) for row in pair_index.round_trips(docs, path).collect()}
    assert rows == {(i, *expected(library, text)) for i, text in enumerate(ODD)}
    assert pair_index.round_trips(docs, path).count() == len(ODD) + 1
    assert pair_index.round_trips(docs.where("false"), path).count() == 0
