"""Language identification with error-correcting output codes.

Each language has a codeword of signs.  For every place in the codewords a
binary classifier weighs the letter trigrams of a text: its weights are the
log odds of a trigram between the languages that have +1 and those that have
-1 there.  A text gets the language whose codeword loses least against the
classifiers' margins, where classifiers that tell their training languages
apart clearly weigh more.  When the second best is about as near, the answer
is flagged as ambiguous.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bytewords import LETTER_WORDS, LOWER, column_bytes, pieces
from eventlens.llm.shipping import ship

BUCKETS = 1 << 13
UNKNOWN = "und"
AMBIGUOUS = 0.6

# bytes of letters keep their value in lower case, everything else is one blank
_SIGNS = np.where(LETTER_WORDS, LOWER, 32).astype(np.uint32)
_SIGNS[48:58] = 32


def trigram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the trigram at each byte; BUCKETS where none starts.

    Runs of blanks and trigrams across the end of a text don't count.
    """
    buckets = np.full(len(data), BUCKETS, np.int64)
    if len(data) < 3:
        return buckets
    signs = _SIGNS[data]
    joined = signs[:-2] | (signs[1:-1] << 8) | (signs[2:] << 16)
    blank = ((signs[:-2] == 32) & (signs[1:-1] == 32)) | ((signs[1:-1] == 32) & (signs[2:] == 32))
    buckets[:-2] = np.where(blank, BUCKETS, (joined * np.uint32(2654435761)) >> np.uint32(19))
    for behind in (1, 2):
        ends = offsets[1:] - behind
        buckets[ends[ends >= offsets[:-1]]] = BUCKETS
    return buckets


def codewords(count: int) -> np.ndarray:
    """A row of signs per language, with every pair of rows far apart.

    Up to six languages get every split there is; more get random balanced
    splits from a fixed seed, eight for each doubling of their number.
    """
    if count <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(count - 1, 0)) if -1 in rest]
        return np.array(splits or [(1,) * count], float).T
    random = np.random.default_rng(11)
    places = 8 * int(np.ceil(np.log2(count))) + 8
    return np.stack([random.permutation(np.resize([1.0, -1.0], count)) for _ in range(places)], axis=1)


class LanguageModel:
    """Languages, their codewords, and the weights of the binary classifiers."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        usual = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        weights = [np.log(usual[code > 0].mean(axis=0)) - np.log(usual[code < 0].mean(axis=0))
                   if (code < 0).any() else np.zeros(BUCKETS) for code in self.codes.T]
        self.weights = np.append(np.array(weights), np.zeros((len(weights), 1)), axis=1)
        # how clearly a classifier puts its training languages on their sides
        margins = (usual @ self.weights[:, :-1].T) * self.codes
        self.trust = np.maximum(margins.min(axis=0), 1e-3)

    def decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest language of each row of margins, and its share of belief."""
        scaled = margins / self.trust
        losses = np.stack([np.log1p(np.exp(np.clip(-2 * scaled * code, -50, 50))) @ self.trust for code in self.codes], axis=1)
        belief = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)) / self.trust.sum())
        best = losses.argmin(axis=1)
        return best, belief[np.arange(len(best)), best] / belief.sum(axis=1)

    def predict(self, column: pa.Array) -> pa.Array:
        data, offsets = column_bytes(column)
        margins = np.zeros((len(column), len(self.weights)))
        for first, last in pieces(offsets):
            near = offsets[first:last + 1] - offsets[first]
            buckets = trigram_buckets(data[offsets[first]:offsets[last]], near)
            filled = np.flatnonzero(np.diff(near))
            if not len(filled):
                continue
            size = np.maximum(np.add.reduceat((buckets < BUCKETS).astype(np.int64), near[filled]), 1)
            for place, weights in enumerate(self.weights):
                margins[first + filled, place] = np.add.reduceat(weights[buckets], near[filled]) / size
        best, score = self.decide(margins)
        lettered = np.fromiter((any(map(str.isalpha, text or "")) for text in column.to_pylist()), bool, len(column))
        names = pa.array([self.languages[i] if known else UNKNOWN for i, known in zip(best, lettered)], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.where(lettered, score, 0.0))], ["lang", "score"])


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit the classifiers on every row of ``labelled`` with a text and a ``lang``.

    Workers sum up trigram counts per language; what reaches the driver is one
    row of counts per language, however many texts there are.  None if no row
    can be learned from.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            names = batch.column("lang").to_pylist()
            for first, last in pieces(offsets):
                near = offsets[first:last + 1] - offsets[first]
                buckets = trigram_buckets(data[offsets[first]:offsets[last]], near)
                known, which = np.unique(names[first:last], return_inverse=True)
                joined = np.bincount(np.repeat(which, np.diff(near)) * (BUCKETS + 1) + buckets,
                                     minlength=len(known) * (BUCKETS + 1)).reshape(len(known), -1)
                for name, row in zip(known.tolist(), joined):
                    totals[name] = totals.get(name, 0) + row[:-1]
        for name, row in totals.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(row[at], pa.int64())], ["lang", "bucket", "n"])

    rows = (labelled.where("text is not null and lang is not null").select("lang", "text")
            .mapInArrow(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    if not rows.num_rows:
        return None
    languages, which = np.unique(rows["lang"].to_pylist(), return_inverse=True)
    counts = np.zeros((len(languages), BUCKETS))
    counts[which, rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return LanguageModel(languages.tolist(), counts)


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with a column ``language``: ``lang``, ``score`` (0 to 1), ``ambiguous``.

    A null text, or one without a letter, is 'und' with score 0, and so is
    everything when ``labelled`` has nothing to learn from.  Only the text
    decides; equal texts get equal answers.
    """
    model = train(labelled)
    if model is None:
        found = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    else:
        shipped = ship(docs.sparkSession, model)

        @F.arrow_udf("struct<lang:string,score:double>")
        def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                yield shipped().predict(column)

        found = predict("text")
    return (docs.withColumn("language", found)
            .withColumn("language", F.col("language").withField("ambiguous", F.col("language.score") < AMBIGUOUS)))


def held_out_predictions(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, ambiguous`` of every document.

    A third of the documents, chosen by a checksum of doc_id, is held out: the
    model learns from the others' texts and languages only.  A null doc_id is
    neither held out nor learned from.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    found = identify(docs.select("doc_id", "text"), docs.where(fold != 1).select("lang", "text"))
    return found.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
