"""Reference-SQL fragments (DuckDB dialect) shared by the query modules.

The library computes everything with Spark; these fragments only spell the
same rules in SQL so each query can be checked against an independent
engine over the same tables.
"""

from __future__ import annotations

from eventlens.functions.text import OUTER_WHITESPACE
from eventlens.schema import EVENT_SCHEMA, schema_leaves

# The stripped white-space characters, spelled as chr() calls.
WHITESPACE_SQL = "||".join(f"chr({ord(c)})" for c in OUTER_WHITESPACE)

TIME_REGEX_SQL = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z'"


def event_time_sql(col: str = "created_at") -> str:
    """Event time of ISO-8601 text, null unless valid."""
    return (f"(CASE WHEN regexp_full_match({col}, {TIME_REGEX_SQL}) "
            f"THEN TRY_CAST(replace(replace({col}, 'T', ' '), 'Z', '') AS TIMESTAMP) END)")


def word_count_sql(col: str) -> str:
    """Words of a message: strip outer white space, split on single spaces."""
    return f"CAST(len(string_split(trim({col}, {WHITESPACE_SQL}), ' ')) AS INTEGER)"


def mean_words_sql(commits: str = "payload.commits") -> str:
    """Mean words per listed commit; 0.0 when empty, null on any null."""
    msgs = f"list_transform({commits}, lambda c: c.message)"
    words = f"list_transform({commits}, lambda c: {word_count_sql('c.message')})"
    return (f"(CASE WHEN {commits} IS NULL THEN NULL "
            f"WHEN len({commits}) = 0 THEN 0.0 "
            f"WHEN list_count({msgs}) < len({commits}) THEN NULL "
            f"ELSE CAST(list_sum({words}) AS DOUBLE) / len({commits}) END)")


def flat_select_sql() -> str:
    """Select list that flattens nested events, one column per leaf."""
    parts = []
    for path, _dtype, in_array in schema_leaves(EVENT_SCHEMA, [], False):
        name = "_".join(path)
        quoted = [f'"{p}"' for p in path]
        if in_array:
            # path is payload.commits.<leaf...>
            inner = ".".join(["c"] + quoted[2:])
            expr = f"list_transform(payload.commits, lambda c: {inner})"
        else:
            expr = ".".join(quoted)
        parts.append(f"{expr} AS {name}")
    return ",\n  ".join(parts)


FLAT_SELECT_SQL = flat_select_sql()
