"""Conversations from messages that quote one another.

A message's lines are read by quote level.  Runs of lines of one level, their
paragraphs and their single lines are passages; their normalised text is hashed
and looked up among the passages that earlier messages wrote themselves, so
that a reply may quote any part.  The longest hit of the nearest quoted level
names the message replied to, so a reply to a lost message still finds the
one before it.  A hit on a small part of a run, which may be a mere greeting,
counts only where no level has a better one.

Many messages may say the same, such as "Thanks".  So each passage is also
hashed together with the text it answers, which is quoted a level deeper next
to it; the passage alone decides only where that finds no author.  Following replies upwards gives each message its conversation
and its depth in it.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.components import stored

QUOTE_MARKS = re.compile(r"[ \t]*(?:>[ \t]?)+")
ATTRIBUTION = re.compile(r".{0,200}(?:wrote|écrit|schrieb|escribió)\s*:\s*\Z")
# Messages sent in one bucket are searched together; bounds the work on a
# passage that very many messages share.
BUCKET_MESSAGES = 10_000
PAIR_FACTOR = 0x9E3779B97F4A7C15  # odd, so that each part of a pair changes the joint hash

PARSED = "struct<own:string,passages:array<struct<level:int,hash:bigint,chars:int,context:int,most:boolean>>>"


def parts(lines: list[str]) -> dict[int, int]:
    """Hash and length of a run of lines, of its paragraphs and of its lines, the run first."""
    paragraphs = [list(some) for filled, some in groupby(lines, key=lambda line: bool(line.strip())) if filled]
    found = {}
    for some in [lines, *paragraphs, *([line] for line in lines)]:
        plain = " ".join(" ".join(some).lower().split())
        if plain:
            digest = hashlib.blake2b(plain.encode("utf-8", "replace"), digest_size=8).digest()
            found[int.from_bytes(digest, "little", signed=True)] = len(plain)
    return found


def in_context(found: dict[int, int], answered: dict[int, int]) -> list[tuple[int, int, int]]:
    """Joint hash, part and length of the context, for parts of a run and of the text it answers.

    One of the two is always whole, so the number of pairs grows with the
    length of the text, not with its square.
    """
    if not answered:
        return []
    run, context = next(iter(found)), next(iter(answered))
    pairs = [(run, other) for other in answered] + [(part, context) for part in found if part != run]
    joint = lambda part, other: (part * PAIR_FACTOR + other + (1 << 63)) % (1 << 64) - (1 << 63)
    return [(joint(part, other), part, answered[other]) for part, other in pairs]


def parse(text: str | None) -> dict:
    """Own text without quotes, and all passages by quote level (0: own)."""
    lines = []
    for line in (text or "").split("\n"):
        marks = QUOTE_MARKS.match(line)
        lines.append((marks[0].count(">") if marks else 0, line[marks.end():] if marks else line))
    kept = [(level, line) for at, (level, line) in enumerate(lines)
            if level or not (ATTRIBUTION.match(line) and at + 1 < len(lines) and lines[at + 1][0])]
    runs = [(level, parts([line for _, line in run])) for level, run in groupby(kept, key=lambda x: x[0])]
    runs = [(level, found) for level, found in runs if found]
    passages = {}
    for at, (level, found) in enumerate(runs):
        answered = next((deeper for above, deeper in runs[max(at - 1, 0):at] + runs[at + 1:at + 2] if above == level + 1), {})
        hits = [(digest, digest, 0) for digest in found] + in_context(found, answered)
        for digest, part, context in hits:
            most = 2 * found[part] >= max(found.values()) or passages.get((level, digest), {}).get("most", False)
            passages[level, digest] = {"level": level, "hash": digest, "chars": found[part], "context": context, "most": most}
    return {"own": "\n".join(line for level, line in kept if not level).strip("\n"), "passages": list(passages.values())}


def parsed(messages: DataFrame) -> DataFrame:
    @F.arrow_udf(PARSED)
    def parse_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passage = pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("chars", pa.int32()),
                             ("context", pa.int32()), ("most", pa.bool_())])
        kind = pa.struct([("own", pa.string()), ("passages", pa.list_(passage))])
        for column in columns:
            yield pa.array((parse(value.as_py()) for value in column), kind, size=len(column))

    return messages.select("message_id", "sent", "role", parse_texts.asNondeterministic()("text").alias("p")).select(
        "message_id", "sent", "role", "p.*")


def reply_links(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id``: the latest earlier author of what a message quotes.

    An as-of join in two steps, inside buckets of time and across them, so
    that a passage which many messages share is split over tasks.
    """
    passages = (messages.where("message_id is not null and sent is not null")
                .select("message_id", "sent", F.explode("passages").alias("p")).select("message_id", "sent", "p.*")
                .withColumn("bucket", F.floor(F.col("sent") / BUCKET_MESSAGES)))
    author = F.when(F.col("level") == 0, F.struct("sent", "message_id"))
    inside = Window.partitionBy("hash", "bucket").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("hash").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = passages.groupBy("hash", "bucket").agg(F.max(author).alias("top")).withColumn("top", F.max("top").over(across))
    found = (passages.withColumn("near", F.max(author).over(inside)).where("level > 0")
             .join(before, ["hash", "bucket"]).withColumn("author", F.coalesce("near", "top")).where("author is not null"))
    best = F.max_by("author.message_id", F.struct("most", -F.col("level"), "chars", "context", "author.sent", "author.message_id"))
    return found.groupBy("message_id").agg(best.alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order, without what they quote.

    ``messages`` has message_id (unique), sent (a number that grows with
    time), role and text.  Columns of the result, which is sorted by
    conversation, depth and time: conversation_id (its first message), depth,
    message_id, parent_id, sent, role, text.  A message that quotes nothing
    known starts a conversation, as do messages with a null id or time.  A
    null text is an empty message.
    """
    read = stored(parsed(messages), "messages")
    parents = stored(reply_links(read), "replies")
    # jump to ever higher ancestors: twice as far in each round
    ways = parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    while True:
        higher = ways.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        ways = stored(ways.join(higher, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved")), "ancestors")
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return (read.join(parents, "message_id", "left").join(ways.drop("moved"), "message_id", "left")
            .select(F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "message_id", "parent_id", "sent", "role", F.col("own").alias("text"))
            .orderBy("conversation_id", "depth", "sent", "message_id"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
