"""Web archives as an exact round trip, and conversations from quotes."""

from __future__ import annotations

import base64
import hashlib

from eventlens.llm import quote_threads, warc_chunks


def test_pages_round_trip(spark):
    pages = {1: "<p>é</p>", 2: None, 3: "", 4: "long " * 3000, 5: "<p>é</p>", 6: "a\r\n\r\nWARC/1.1\r\n"}
    rows = [(i, None if i == 4 else f"http://example.com/{i}", html, "x") for i, html in pages.items()]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string, sha1 string")
    found = {r.page_id: r for r in warc_chunks.archived_pages(frame).collect()}
    for page, html in pages.items():
        data, row = (html or "").encode(), found[page]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == {1: ("revisit", 5), 2: ("revisit", 3)}.get(page, ("response", None))
    chunks = warc_chunks.read_chunks(warc_chunks.store_pages(frame), chunk_bytes=1000).where("record_id = 'urn:page:4'")
    chunks = sorted(chunks.collect(), key=lambda r: r.chunk_no)
    assert b"".join(r.data for r in chunks) == pages[4].encode() and len(chunks) == 15
    assert chunks[1].running_sha1 == hashlib.sha1(pages[4][:2000].encode()).hexdigest()
    assert warc_chunks.archived_pages(frame.where("false")).count() == 0


def test_conversations_follow_quotes(spark):
    # made-up messages; 3 replies to 2, 4 to a lost message that quoted 1
    messages = [(1, 10, "user", "First question\nin two lines"), (2, 20, "assistant", "> First question\n> in two  lines\nAn answer"),
                (3, 30, "user", "They wrote:\n> > First question\n> > in two lines\n> An answer\n\nThanks"),
                (4, 40, "user", ">> First question in two lines\n> lost words\nLate"), (5, 50, "user", None),
                (6, None, "user", "> An answer\nno time"), (None, 70, "user", "no id")]
    frame = spark.createDataFrame(messages, "message_id bigint, sent bigint, role string, text string")
    rows = quote_threads.conversations(frame).collect()
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in rows}
    assert found == {1: (1, 0, None, "First question\nin two lines"), 2: (1, 1, 1, "An answer"), 3: (1, 2, 2, "Thanks"),
                     4: (1, 1, 1, "Late"), 5: (5, 0, None, ""), 6: (6, 0, None, "no time"), None: (None, 0, None, "no id")}
    assert quote_threads.conversations(frame.where("false")).count() == 0


def parents(spark, messages):
    """The message each message replies to; they are numbered in the order they were sent."""
    rows = [(i, i, "user", text) for i, text in enumerate(messages, 1)]
    frame = spark.createDataFrame(rows, "message_id bigint, sent bigint, role string, text string")
    return {r.message_id: r.parent_id for r in quote_threads.conversations(frame).collect()}


def test_replies_may_quote_parts(spark):
    # made-up messages
    found = parents(spark, [
        "Hello,\nthe pump is broken.\nWho can mend it?\n\nThe spare key hangs\nbehind the door.",
        "> Who can mend it?\nI can.",                                          # a line
        "> The spare key hangs behind\n> the door.\nNot any more.",            # a paragraph, wrapped anew
        "> the pump is broken.\nSince when?\n> Who can mend it?\nAsk Kim.",    # answers in between
        "> Hello,\n> the pump is broken.\n> [...]\n> behind the door.\nSeen.",  # with a gap
        ">> I can.\n> Hello,\n> these words are lost.\nGood."])                # a greeting is no better than a whole quote
    assert found == {1: None, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2}


def test_equal_answers_are_told_apart_by_what_they_answer(spark):
    # made-up messages of two threads at the same time
    found = parents(spark, [
        "Shall we paint the fence?\nIt is grey.", "Shall we sell the boat?",
        "> Shall we paint the fence?\n> It is grey.\nThanks", "> Shall we sell the boat?\nThanks",
        ">> Shall we paint the fence?\n>> It is grey.\n> Thanks\nNo trouble.",
        ">> It is grey.\n> Thanks\nOr green?",               # trimmed
        "Tomorrow.\n> Thanks\n>> Shall we paint the fence?",  # the answer comes first
        "> Thanks\nTo whom?"])                               # nothing but the latest
    assert found == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 3, 7: 3, 8: 4}
