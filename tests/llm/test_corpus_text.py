"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import (adaptive_rules, bin_packing, language_codes, merge_counts, near_copies, pii_votes,
                           repeated_text, suffix_match)
from eventlens.llm.bytewords import LETTER_WORDS, WordHasher

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int = 1, count: int = 60) -> dict:
    """Random sentences, with copies, near copies, shared passages and odd texts."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeéñß", k=pick.randint(2, 7))) for _ in range(400)]
    passage = " ".join(pick.choices(words, k=40))
    texts = {}
    for i in range(count):
        text = pick.choices(words, k=pick.randint(5, 120))
        if i % 5 == 0:
            text[3:3] = [passage]
        if i % 7 == 3:
            text = texts[i - 1].split(" ")
            text[pick.randrange(len(text))] = "Changed"
        texts[i] = " ".join(text)
    return texts | {count: None, count + 1: "", count + 2: " \n", count + 3: "one", count + 4: texts[2], count + 5: "ab " * 200,
                    count + 6: "x" * 70_000 + " é" * 90}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


def test_benchmark_matches(spark, make_docs, texts):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = {1: " ".join(texts[5].split(" ")[2:30]), 2: "One", 3: None, 4: "", 5: "not anywhere at all", 6: texts[9]}
    windows = defaultdict(set)
    for item, text in items.items():
        own = split(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[at:at + 10])].add(str(item))
    bench = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = {r.doc_id: r for r in suffix_match.contamination_report(make_docs(texts), bench).collect()}
    for doc, text in texts.items():
        own, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if some := windows.get(tuple(own[at:at + size])):
                    names |= some
                    hit |= set(range(at, at + size))
        row = found[doc]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(own), len(hit), len(names), bool(hit))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    clean = suffix_match.decontaminate(make_docs(texts), bench)
    assert clean.columns == make_docs(texts).columns
    assert clean.count() == sum(not r.contaminated for r in found.values())


def test_decontamination_keeps_all_columns(spark, make_docs):
    docs = make_docs({1: "one two three four", 2: "clean"}).withColumn("benchmark_match", F.lit("mine"))
    items = spark.createDataFrame([("a", "two three")], "item_id string, text string")
    kept = suffix_match.decontaminate(docs, items)
    assert kept.columns == docs.columns and [(row.doc_id, row.benchmark_match) for row in kept.collect()] == [(2, "mine")]


def test_benchmark_in_blocks_gives_the_same(spark, make_docs, texts):
    bench = spark.createDataFrame([(i, texts[i]) for i in range(12)], "item_id bigint, text string")
    hits = lambda **options: {r.doc_id: r.n_hit for r in suffix_match.with_matches(make_docs(texts), bench, **options)
                              .select("doc_id", "benchmark_match.n_hit").collect()}
    assert hits(block_bytes=1500) == hits()


def test_token_counts_match_the_tokenizer(spark, make_docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = random.Random(2)
    parts = ["'s", "'re", "'", " ", "  ", "\n", "\t", "Th", "é", "23", "²", "!", "<|endoftext|>", "日本", "🙂", "\x1c", " "]
    odd = {1000 + i: "".join(pick.choices(parts, k=pick.randint(0, 25))) for i in range(400)}
    docs = texts | odd
    found = {r.doc_id: r for r in merge_counts.count_tokens(make_docs(docs), path).collect()}
    known = tokenizers.Tokenizer.from_file(path)
    for doc, text in docs.items():
        assert found[doc].n_tokens == len(known.encode(text or "", add_special_tokens=False).ids), text
        assert found[doc].n_bytes == len((text or "").encode())


def test_repeated_bytes_go(make_docs, texts):
    seen = set()
    found = {r.doc_id: r for r in repeated_text.repeats_report(make_docs(texts)).collect()}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(b for b, out in zip(data, gone) if not out)
        row = found[doc]
        assert (row.n_bytes, row.n_removed) == (len(data), sum(gone)), doc
        assert row.n_spans == len(re.findall(b"\1+", bytes(gone)))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_common_passages_are_compared_string_by_string(make_docs, texts, monkeypatch):
    whole = {tuple(row) for row in repeated_text.repeats_report(make_docs(texts)).collect()}
    monkeypatch.setattr(repeated_text, "COMMON", 1)
    monkeypatch.setattr(repeated_text, "SLICE", 50)
    assert {tuple(row) for row in repeated_text.repeats_report(make_docs(texts)).collect()} == whole


def test_texts_are_shuffled_once(spark, make_docs, texts):
    # both steps that need the texts, comparing and cutting, read the same shuffle
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = repeated_text.without_repeats(make_docs(texts))
        left.collect()
        assert "ReusedExchange" in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_ends_of_copies_need_their_bytes(make_docs):
    pick = random.Random(8)
    letters = lambda count: "".join(pick.choices("abcdefghij ", k=count))
    passage = letters(5000)
    docs = make_docs({i: letters(3000) + passage + letters(3000) for i in range(20)}).selectExpr("doc_id as `order`", "text")
    found = repeated_text.settled(repeated_text.marked(docs, 2)).selectExpr("count(first) copies", "count(anchor) open").first()
    # of about 5,000 anchors 2,200 lie in later copies of the passage
    assert found.copies > 2000 and 0 < found.open < 200


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups(make_docs, texts, size):
    sets = {}
    for doc, text in texts.items():
        own = [w.lower() for w in WORD.findall(text or "")]
        sets[doc] = {tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    group = {doc: doc for doc in texts}
    for _ in texts:  # the smallest id spreads over links
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        break
    found = {r.doc_id: r for r in near_copies.near_duplicates(make_docs(texts), size).collect()}
    assert {doc: (r.n_shingles, r.component_id, r.kept) for doc, r in found.items()} == {
        doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in texts}
    assert near_copies.keep_one_each(make_docs(texts), size).count() == sum(r.kept for r in found.values())


def test_quality_measures(make_docs, texts):
    found = {r.doc_id: r for r in adaptive_rules.judge(make_docs(texts | {900: "a # b\nline\nline\n\n|x|"})).collect()}
    assert (found[900].n_symbols, found[900].n_dup_lines, found[900].word_chars) == (3, 1, 14)
    for doc, text in texts.items():
        own = WORD.findall(text or "")
        places = defaultdict(list)
        for at in range(len(own) - 7):
            places[tuple(own[at:at + 8])].append(at)
        repeats = {i for some in places.values() if len(some) > 1 for at in some for i in range(at, at + 8)}
        row = found[doc]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(repeats))
        assert row.base_failed == (len(own) < 20 or 100 * len(repeats) > 30 * len(own))
        assert not (row.base_failed and row.kept)


def test_quality_rules_follow_the_group(make_docs):
    pick = random.Random(4)
    text = lambda mark: " ".join("".join(pick.choices("abcdefg", k=5)) + mark for _ in range(40))
    usual = {i: text("") for i in range(300)}
    marked = {1000 + i: text("#") for i in range(300)}
    docs = make_docs(usual | {500: text("#")}).union(make_docs(marked, source="code"))
    kept = {r.doc_id for r in adaptive_rules.judge(docs).where("kept").collect()}
    assert kept == {*usual, *marked}  # one source's usual text is an outlier in another


def test_quality_rules_reject_tables_and_echoes(make_docs):
    pick = random.Random(8)
    words = lambda count: ["".join(pick.choices("abcdefg", k=pick.randint(3, 7))) for _ in range(count)]
    good = {i: " ".join(words(60)) for i in range(300)}
    # made up for the test: cells of a table, and each word five times in a row
    junk = {500: " ".join(words(30)) + "\n" + " | ".join(words(20)), 501: " ".join(w for w in words(12) for _ in range(5))}
    found = {r.doc_id: r for r in adaptive_rules.judge(make_docs(good | junk)).collect()}
    assert not any(found[i].base_failed for i in junk)
    assert {i for i, row in found.items() if row.kept} == set(good)


def test_quality_rules_agree_with_labels(spark, data_dir):
    verdicts = adaptive_rules.judge(spark.read.parquet(f"{data_dir}/documents.parquet")).where("not base_failed")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality is not null")
    found = {(r.quality, r.kept) for r in verdicts.join(labels, "doc_id").select("quality", "kept").distinct().collect()}
    assert found == {(0, False), (1, True)}


def test_fixed_private_spans():
    # made-up addresses and numbers
    text = "é ann.b+c@mail.example.org, 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112 +49 (30) 1234-567"
    named = [[text[a:b] for a, b in spans] for spans in pii_votes.fixed_spans(text)]
    assert named[:2] == [["ann.b+c@mail.example.org"], ["10.0.0.255"]] and named[3] == ["+49 (30) 1234-567"]
    pick = random.Random(3)
    plain = [re.compile(p) for p in (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                                     r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")]
    for _ in range(5000):
        text = "".join(pick.choices(["@", "a", "b.c", ".", "1", "23", "255", "300", "-", " ", "é"], k=12))
        ip = [m.span() for m in plain[1].finditer(text) if max(map(int, m[0].split("."))) <= 255]
        assert pii_votes.fixed_spans(text)[:2] == [[m.span() for m in plain[0].finditer(text)], ip], text


def test_secrets_are_learned_and_redacted(make_docs):
    pick = random.Random(5)
    secret = lambda: "".join(pick.choices("0123456789abcdef", k=40))  # made up for the test
    docs = {i: f'some words token = "{secret()}" and more' for i in range(30)}
    docs |= {100 + i: f"version2024-release-number-{i} of chapter-12-section-four" for i in range(30)} | {999: None}
    found = {r.doc_id: r.spans for r in pii_votes.find_private(make_docs(docs)).collect()}
    assert all(found[i].startswith("secret:") for i in range(30)) and not any(found[i] for i in docs if i >= 100)
    clean = {r.doc_id: r for r in pii_votes.redact(make_docs(docs)).collect()}
    assert clean[3].text == 'some words token = "<secret>" and more' and clean[3].n_chars == len(clean[3].text)
    assert clean[999].text is None and clean[100].text == docs[100]


def test_language_on_held_out_documents(spark, make_docs):
    pick = random.Random(6)
    letters = {"aa": "abcdemnou", "bb": "xyzwkqrst", "cc": "éèàçabcde"}
    docs = None
    for at, (lang, signs) in enumerate(letters.items()):
        some = {1000 * at + i: " ".join("".join(pick.choices(signs, k=5)) for _ in range(30)) for i in range(60)}
        part = make_docs(some | {1000 * at + 900: "12 34", 1000 * at + 901: None}, lang=lang)
        docs = part if docs is None else docs.union(part)
    truth = {r.doc_id: r.lang for r in docs.collect()}
    for row in language_codes.held_out_predictions(docs).collect():
        assert row.lang_pred == ("und" if row.doc_id % 1000 >= 900 else truth[row.doc_id]) and 0 <= row.score <= 1
    nothing = language_codes.identify(docs, docs.where("false")).select("language.lang").distinct().collect()
    assert [r.lang for r in nothing] == ["und"]


def test_packing_keeps_everything_and_all_conflicts_apart(spark, make_docs, texts):
    docs = make_docs({i: texts[i] for i in list(texts)[:40]}).union(make_docs({i: texts[i] for i in list(texts)[40:]}, source=None))
    placed = bin_packing.pack(docs, length=500).collect()
    sources = {r.doc_id: r.source for r in docs.collect()}
    sequences, sizes = defaultdict(list), defaultdict(int)
    for row in placed:
        sequences[row.sequence_id].append(row)
        sizes[row.doc_id] += row.size
    assert sizes == {doc: len((text or "").encode()) for doc, text in texts.items()}
    for rows in sequences.values():
        reached = 0
        for row in sorted(rows, key=lambda r: (r.position, r.size)):
            assert row.position == reached
            reached += row.size
        assert reached <= 500
        known = [sources[r.doc_id] for r in rows if sources[r.doc_id]]
        assert len(known) == len(set(known))


def test_empty_tables(spark, make_docs):
    none = make_docs({1: "a"}).where("false")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert near_copies.near_duplicates(none).count() == 0
    assert repeated_text.repeats_report(none).count() == 0
    assert adaptive_rules.judge(none).count() == 0
    assert pii_votes.find_private(none).count() == 0
    assert bin_packing.pack(none).count() == 0
    assert language_codes.held_out_predictions(none).count() == 0
    assert suffix_match.contamination_report(none, bench).count() == 0
    assert suffix_match.contamination_report(make_docs({1: "a b"}), bench).first().n_hit == 0


def test_matches_of_repeated_words_are_the_longest():
    # few different words, so that items and texts repeat themselves in many ways
    pick = random.Random(5)
    for _ in range(60):
        items = ["".join(pick.choices("ab", k=pick.randint(1, 12))) for _ in range(3)]
        texts = ["".join(pick.choices("abx", weights=(6, 3, 1), k=pick.randint(0, 40))) for _ in range(4)]
        search = suffix_match.SuffixSearch(list("ABC"), pa.array([" ".join(item) for item in items]), 4)
        found = search.search(pa.array([" ".join(text) for text in texts]), WordHasher(LETTER_WORDS)).to_pylist()
        for text, row in zip(texts, found):
            longest = {}
            for name, item in zip("ABC", items):
                for own in range(len(item)):
                    for at in range(len(text)):
                        size = len(os.path.commonprefix([item[own:], text[at:]]))
                        begins = not own or not at or item[own - 1] != text[at - 1]
                        if begins and size >= min(4, len(item)):
                            longest[name, at] = max(size, longest.get((name, at), 0))
            assert {(m["item_id"], m["doc_word"]): m["n_words"] for m in row["matches"]} == longest
            for m in row["matches"]:
                item = items["ABC".index(m["item_id"])]
                assert (item[m["item_word"]:][:m["n_words"]] == text[m["doc_word"]:][:m["n_words"]])


def test_one_word_repeated_takes_little_memory():
    search = suffix_match.SuffixSearch(["a"], pa.array(["word " * 1000]), 10)
    text = pa.array(["word " * 200_000])
    tracemalloc.start()
    row = search.search(text, WordHasher(LETTER_WORDS))[0].as_py()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400 << 20
    assert row["n_words"] == 200_000 and max(m["doc_word"] + m["n_words"] for m in row["matches"]) == 200_000
    assert row["matches"][0] == {"item_id": "a", "item_word": 0, "doc_word": 0, "n_words": 1000}


def test_large_benchmark_takes_several_passes(spark, make_docs, texts, monkeypatch):
    monkeypatch.setattr(suffix_match, "BLOCKS_AT_ONCE", 2)
    bench = spark.createDataFrame([(i, texts[i]) for i in range(12)], "item_id bigint, text string")
    hits = [{r.doc_id: r.n_hit for r in suffix_match.with_matches(make_docs(texts), bench, block_bytes=size)
             .select("doc_id", "benchmark_match.n_hit").collect()} for size in (1500, 1 << 20)]
    assert hits[0] == hits[1]


def test_long_texts_travel_in_small_batches(spark, make_docs):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = make_docs({i: f"{i} " * 20_000 for i in range(400)}).coalesce(1).select("text")
    bench = spark.createDataFrame([(1, "one two")], "item_id bigint, text string")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    spark.conf.unset(limit)
    suffix_match.with_matches(make_docs({1: "a"}), bench)
    found = [row.size for row in docs.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) > 20 << 20 and max(found) < 5 << 20
    spark.conf.set(limit, "1m")
    suffix_match.with_matches(make_docs({1: "a"}), bench)
    assert spark.conf.get(limit) == "1m"
    spark.conf.unset(limit)
