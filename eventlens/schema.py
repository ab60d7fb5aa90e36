"""The declared nested schema of an activity event, and its flat form.

Events arrive as JSON objects whose ``type`` decides which ``payload`` fields
are set.  Declaring the schema, instead of inferring it, costs no extra pass
over the input and gives every table the same column types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, B = T.StringType(), T.LongType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMMIT = _struct(
    ("sha", S),
    ("author", _struct(("name", S), ("email", S))),
    ("message", S),
    ("distinct", B),
)

BASE_REPO = _struct(
    ("id", L), ("name", S), ("language", S),
    ("forks_count", L), ("open_issues_count", L), ("stargazers_count", L),
)

PULL_REQUEST = _struct(
    ("id", L), ("number", L), ("state", S), ("merged", B), ("title", S),
    ("base", _struct(("ref", S), ("repo", BASE_REPO))),
)

PAYLOAD = _struct(
    ("action", S),
    ("push_id", L), ("size", L), ("distinct_size", L),
    ("ref", S), ("ref_type", S), ("head", S),
    ("commits", T.ArrayType(COMMIT, True)),
    ("number", L),
    ("pull_request", PULL_REQUEST),
    ("review", _struct(("state", S))),
    ("comment", _struct(("body", S))),
    ("issue", _struct(("number", L), ("title", S), ("state", S))),
    ("forkee", _struct(("id", L), ("full_name", S))),
    ("release", _struct(("tag_name", S))),
)

EVENT_SCHEMA = _struct(
    ("id", S),
    ("type", S),
    ("actor", _struct(("id", L), ("login", S))),
    ("repo", _struct(("id", L), ("name", S))),
    ("payload", PAYLOAD),
    ("public", B),
    ("created_at", S),
    ("org", _struct(("id", L), ("login", S))),
)

# The three event types that carry a pull-request snapshot.
PULL_REQUEST_TYPES = ("PullRequestEvent", "PullRequestReviewEvent",
                      "PullRequestReviewCommentEvent")


def schema_leaves(dtype: T.DataType, path: list[str], in_array: bool):
    """Yield (path, leaf type, under an array) for every leaf of a type."""
    if isinstance(dtype, T.StructType):
        for field in dtype.fields:
            yield from schema_leaves(field.dataType, path + [field.name], in_array)
    elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        yield from schema_leaves(dtype.elementType, path, True)
    else:
        yield path, dtype, in_array


def flat_columns(schema: T.StructType = EVENT_SCHEMA) -> list[Column]:
    """One column per leaf, named by its path joined with underscores.

    A leaf under a struct is null when any struct above it is null.  A leaf
    inside the ``commits`` array of structs becomes an array with one entry
    per element, in order, null where the element (or a struct inside it)
    is null; the array is null when ``commits`` is null.
    """
    cols = []
    for path, _dtype, _in_array in schema_leaves(schema, [], False):
        dotted = ".".join(f"`{p}`" for p in path)
        cols.append(F.col(dotted).alias("_".join(path)))
    return cols


def flat_schema(schema: T.StructType = EVENT_SCHEMA) -> T.StructType:
    """The schema that :func:`flatten_events` produces."""
    fields = []
    for path, dtype, in_array in schema_leaves(schema, [], False):
        leaf = T.ArrayType(dtype, True) if in_array else dtype
        fields.append(T.StructField("_".join(path), leaf, True))
    return T.StructType(fields)


FLAT_EVENT_COLUMNS = [f.name for f in flat_schema().fields]


def flatten_events(events: DataFrame) -> DataFrame:
    """Nested events to one column per leaf field (see :func:`flat_columns`)."""
    return events.select(*flat_columns(EVENT_SCHEMA))
