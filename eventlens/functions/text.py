"""Text functions on commit messages, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space code points stripped from both ends of a message before
# its words are counted: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
OUTER_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Words are the pieces between single spaces (U+0020), empty pieces included.
WORD_SEPARATOR = " "


def strip_outer_whitespace(message: Column) -> Column:
    """Remove :data:`OUTER_WHITESPACE` characters from both ends."""
    return F.btrim(message, F.lit(OUTER_WHITESPACE))


def word_count(message: Column) -> Column:
    """Number of words in a message; null for a null message.

    The message is stripped of outer white space and split on every single
    space, so an empty message counts 1, two adjacent spaces add an empty
    word, and tabs or newlines inside a message do not separate words.
    """
    pieces = F.split(strip_outer_whitespace(message), WORD_SEPARATOR, -1)
    return F.when(message.isNotNull(), F.size(pieces))


def mean_words_per_commit(messages: Column) -> Column:
    """Mean word count over an array of messages.

    0.0 for an empty array; null when the array or any message is null.
    """
    total = F.aggregate(
        F.transform(messages, lambda m: word_count(m).cast("bigint")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return (F.when(messages.isNull(), F.lit(None).cast("double"))
            .when(F.size(messages) == 0, F.lit(0.0))
            .otherwise(total.cast("double") / F.size(messages).cast("double")))
