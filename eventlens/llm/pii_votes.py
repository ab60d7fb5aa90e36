"""Finds personal data and secrets in texts.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  What else could be private (opaque strings and grouped numbers) is
judged by weak supervision: labelers that look at shape, a gazetteer of
telling words, and context each vote or abstain; expectation maximisation
estimates from their agreement alone how reliable each is; and a classifier
trained on the resulting beliefs decides by features of the span.

Votes and features take few values, so the corpus is summed up in a table of
counts whose size they bound; learning needs nothing else.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import fresh_dir

KINDS = ("email", "ip", "card", "phone", "number", "secret")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# matching from the middle of a run of digits could only repeat a failure
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates: an unbroken string with digits and letters, or groups of digits.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+")
GROUPED = re.compile(r"(?<![0-9.])\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,5}){2,4}(?![0-9])")
HEX = re.compile(r"(?:[0-9a-f]{32,}|[0-9A-F]{32,})\Z")
PERSONAL_NUMBER = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\Z|[0-9]{3}-[0-9]{2}-[0-9]{4}\Z")
DATE = re.compile(r"(?:[0-9]{4}[.-][0-9]{2}[.-][0-9]{2}|[0-9]{2}[.-][0-9]{2}[.-][0-9]{4})\Z")
SWITCH = re.compile(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")
WORD_BEFORE = re.compile(r"([^\W\d]+)[\W_]*\Z")

# Words that announce private data, and words that announce harmless numbers.
PRIVATE_WORDS = frozenset(
    "token key secret password passwd pwd apikey auth bearer credential credentials pin ssn iban passport account "
    "phone tel telephone mobile call fax clave contraseña teléfono móvil cuenta passwort kennwort schlüssel telefon "
    "handy konto mot passe clé téléphone portable compte".split())
HARMLESS_WORDS = frozenset("version release isbn issn doi commit sha md5 checksum revision build page figure".split())

LABELERS = 4
ROUNDS = 50

FOUND = "struct<counts:array<bigint>,base:array<string>,others:array<struct<kind:int,first:int,end:int,votes:int,features:int>>>"


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs of letters cost nothing."""
    limit = 0
    for match in DOMAIN.finditer(text):
        first = match.start()
        while first > limit and text[first - 1] in LOCAL_PART:
            first -= 1
        if first < match.start():
            limit = match.end()
            yield first, limit


def fixed_spans(text: str) -> list[list[tuple[int, int]]]:
    """Spans of the four fixed kinds."""
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    found = [list(emails(text)) if "@" in text else []]
    if not re.search("[0-9]", text):
        return [*found, [], [], []]
    found.append([m.span() for m in ADDRESS.finditer(text) if all(map(small, m[0].split(".")))])
    found.append([m.span() for m in CARD.finditer(text)
                  if m.end() - m.start() >= 16 and 16 <= len(d := digits(m)) <= 19 and passes_luhn(d)])
    found.append([m.span() for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15] if "+" in text else [])
    return found


def votes_and_features(text: str, kind: str, first: int, end: int) -> tuple[int, int]:
    """What the labelers say of a span (0 no, 1 abstain, 2 yes, in base 3), and its features."""
    span, before = text[first:end], text[max(0, first - 40):first]
    switches = len(SWITCH.findall(span))
    if kind == "secret":
        shape = 2 if HEX.match(span) else 1 if switches > 3 else 0
        variety = 2 if switches >= 6 else 0 if switches <= 2 else 1
    else:
        shape = 2 if PERSONAL_NUMBER.match(span) else 0
        variety = 0 if DATE.match(span) or len(set(span) - set(" .-()")) <= 3 else 1
    word = WORD_BEFORE.search(before)
    word = word[1].lower() if word else ""
    gazetteer = 2 if word in PRIVATE_WORDS else 0 if word in HARMLESS_WORDS else 1
    assigned = before.rstrip(" \"'").endswith(("=", ":"))
    context = 2 if assigned else 0 if before.endswith(("/", ".", "#", "$")) else 1
    votes = ((shape * 3 + variety) * 3 + gazetteer) * 3 + context
    size, mixed = min(len(span) // 10, 3), min(switches // 3, 3)
    features = (((kind == "secret") * 4 + size) * 4 + mixed) * 9 + gazetteer * 3 + context
    return votes, features


def other_candidates(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """Spans that may be private, apart from those already taken."""
    taken, at = sorted(taken), 0
    found = [(m.start(), m.end(), kind) for kind, pattern in (("number", GROUPED), ("secret", OPAQUE))
             for m in pattern.finditer(text)]
    reached = 0
    for first, end, kind in sorted(found):
        while at < len(taken) and taken[at][1] <= first:
            at += 1
        if first >= reached and (at == len(taken) or taken[at][0] >= end):
            reached = end
            yield (KINDS.index(kind), first, end, *votes_and_features(text, kind, first, end))


def scan(text: str | None) -> dict:
    """Fixed spans and further candidates of one text."""
    found = fixed_spans(text or "")
    base = [f"{kind}:{first}:{end}" for kind, spans in zip(KINDS, found) for first, end in spans]
    others = []
    if text and re.search("[0-9]", text):
        names = ("kind", "first", "end", "votes", "features")
        others = [dict(zip(names, x)) for x in other_candidates(text, [span for spans in found for span in spans])]
    return {"counts": [len(spans) for spans in found], "base": base, "others": others}


def scanned(text: Column) -> Column:
    """A column of what ``scan`` finds in each text."""
    @F.arrow_udf(FOUND)
    def scan_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([(name, pa.int32()) for name in ("kind", "first", "end", "votes", "features")])
        kind = pa.struct([("counts", pa.list_(pa.int64())), ("base", pa.list_(pa.string())), ("others", pa.list_(span))])
        for column in columns:
            yield pa.array((scan(value.as_py()) for value in column), kind, size=len(column))

    return scan_texts.asNondeterministic()(text)  # so that it runs once per row


def believe(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Belief that spans with these votes are private, by expectation maximisation.

    ``votes`` has a row per pattern of votes.  Labelers are taken to err
    independently, and to be right more often than wrong.
    """
    right, share = np.full((2, LABELERS), 0.8), 0.5
    for _ in range(ROUNDS):
        yes = np.where(votes == 2, right[1], np.where(votes == 0, 1 - right[1], 1)).prod(axis=1) * share
        no = np.where(votes == 0, right[0], np.where(votes == 2, 1 - right[0], 1)).prod(axis=1) * (1 - share)
        belief = yes / (yes + no)
        for side, weight, vote in ((1, belief * counts, 2), (0, (1 - belief) * counts, 0)):
            agreed, voted = weight @ (votes == vote), weight @ (votes != 1)
            right[side] = np.clip((agreed + 8) / (voted + 10), 0.55, 0.98)
        share = np.clip((belief @ counts + 1) / (counts.sum() + 2), 0.05, 0.95)
    return belief


def indicators(features: np.ndarray) -> np.ndarray:
    """Feature codes as rows of zeros and ones."""
    columns = [np.ones(len(features), bool)]
    for values in (3, 3, 4, 4, 2):
        columns += [features % values == v for v in range(values)]
        features = features // values
    return np.stack(columns, axis=1).astype(float)


def accepted_features(counts: DataFrame) -> list[int]:
    """Train on ``votes, features, n`` and list the features that mean private data."""
    rows = counts.toPandas()
    if rows.empty:
        return []
    codes, n = rows["votes"].to_numpy(), rows["n"].to_numpy(float)
    votes = np.stack([codes // 3 ** i % 3 for i in range(LABELERS)], axis=1)
    belief = believe(votes, n)
    inputs, weights = indicators(rows["features"].to_numpy()), np.zeros(17)
    for _ in range(30):  # logistic regression by Newton's method, with a small penalty
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (n * (belief - guess)) - weights
        bend = (inputs * (n * guess * (1 - guess))[:, None]).T @ inputs + np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -4, 4)
    known = np.unique(rows["features"])
    return known[indicators(known) @ weights > 0].tolist()


def learn(found: DataFrame) -> list[int]:
    """Accepted features, from a column ``found`` of scans of the whole corpus."""
    spans = found.select(F.explode("found.others").alias("s"))
    return accepted_features(spans.groupBy("s.votes", "s.features").agg(F.count("*").alias("n")).orderBy("votes", "features"))


def all_spans(accepted: list[int]) -> Column:
    """``kind:first:end`` of all spans of a scan, by kind and then by place."""
    if not accepted:
        return F.col("found.base")
    chosen = F.filter("found.others", lambda s: F.array_contains(F.lit(accepted), s["features"]))
    name = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["first"], s["end"])
    return F.concat("found.base", F.transform(F.array_sort(chosen), name))


def find_private(docs: DataFrame) -> DataFrame:
    """Personal data and secrets in every row of ``docs``.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the fixed
    kinds' spans), spans (all, comma-joined).  Offsets count code points, ends
    are exclusive.  Null and empty texts have none; repeated rows are answered
    each; other columns are ignored.
    """
    stored = fresh_dir(docs.sparkSession, "private-spans")
    docs.select("doc_id", scanned(F.col("text")).alias("found")).write.parquet(stored)  # texts are scanned once
    found = docs.sparkSession.read.parquet(stored)
    counts = [F.col("found.counts")[i].alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(F.array_join("found.base", ","), 256).alias("base_sha256"),
                        F.array_join(all_spans(learn(found)), ",").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with private spans replaced by their kind, as in ``<email>``.

    Overlapping spans become one, named after the first.  ``n_chars``, if
    there, follows the text.  Texts without private data stay as they are.
    """
    accepted = learn(docs.select(scanned(F.col("text")).alias("found")))

    @F.arrow_udf("string")
    def replace_spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array((masked(value.as_py(), accepted) for value in column), pa.string(), size=len(column))

    out = docs.withColumn("text", replace_spans.asNondeterministic()("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def masked(text: str | None, accepted: list[int]) -> str | None:
    if not text:
        return text
    fixed = fixed_spans(text)
    spans = [(first, end, kind) for kind, found in zip(KINDS, fixed) for first, end in found]
    spans += [(first, end, KINDS[kind]) for kind, first, end, _, features
              in other_candidates(text, [span for found in fixed for span in found]) if features in accepted]
    parts, reached = [], 0
    for first, end, kind in sorted(spans):
        if first >= reached:
            parts += [text[reached:first], f"<{kind}>"]
        reached = max(reached, end)
    return "".join([*parts, text[reached:]]) if parts else text


cloudpickle.register_pickle_by_value(sys.modules[__name__])
