"""Every row is judged by its own text, whatever its doc_id."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from eventlens.llm import adaptive_rules, near_copies, repeated_text

IDS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int = 120) -> str:
    """Made-up text without repetitions."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Unique texts, copies and rejects, with known, shared and missing ids."""
    rows = [(1, prose(1)), (2, prose(2)), (2, prose(3)), (None, prose(1)), (None, prose(4)), (None, prose(5)), (None, prose(5)),
            (2, "too short"), (None, "so is this"), (None, None), (3, "")]
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], IDS).coalesce(1)


def texts(frame) -> list:
    return sorted(row.text or "" for row in frame.select("text").collect())


def test_only_bad_rows_go(docs):
    good = adaptive_rules.keep_good(docs)
    assert texts(good) == sorted(prose(seed) for seed in (1, 1, 2, 3, 4, 5, 5)) and good.columns == docs.columns


def test_one_of_each_text_stays(docs):
    kept = near_copies.keep_one_each(docs)
    assert texts(kept) == sorted(["", "", "so is this", "too short", *(prose(seed) for seed in range(1, 6))])


def test_texts_without_ids_stay_apart(docs):
    left = repeated_text.without_repeats(docs.where("text is not null and n_chars > 100"))
    left = sorted((row.doc_id or 0, row.n_removed) for row in left.collect())
    whole = len(prose(1))
    assert left == [(0, 0), (0, 0), (0, 0), (0, whole), (1, 0), (2, 0), (2, 0)]


def test_pipeline_keeps_clean_rows(spark, docs, tmp_path):
    items = spark.createDataFrame([("a", prose(2, 30)), ("b", None)], "item_id string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(row.doc_id or 0 for row in packed.collect()) == [0, 0, 1, 2]
