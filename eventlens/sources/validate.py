"""Exact JSON checks on one raw event line, in plain Python.

These run inside a vectorised UDF on the executors.  The module's functions
are pickled by value (with the schema they check against), so the Python
workers need no installed copy of the library.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import types as T

from eventlens.schema import EVENT_SCHEMA

# Characters stripped around a line: JSON white space, after one leading BOM.
JSON_WHITESPACE = " \t\r\n"
BOM = "\ufeff"

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def _strip(line: str) -> str:
    if line.startswith(BOM):
        line = line[1:]
    return line.strip(JSON_WHITESPACE)


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _fits(value, dtype: T.DataType) -> bool:
    """True when a parsed JSON value has the kind ``dtype`` needs."""
    if value is None:
        return True
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    if isinstance(dtype, T.LongType):
        return isinstance(value, int) and not isinstance(value, bool) and LONG_MIN <= value <= LONG_MAX
    if isinstance(dtype, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return False
        return all(_fits(value[f.name], f.dataType) for f in dtype.fields if f.name in value)
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(_fits(v, dtype.elementType) for v in value)
    return True


def _clean(value, dtype: T.DataType):
    """Keep schema fields only, with wrong-kind values replaced by null."""
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return None
        return {f.name: _clean(value[f.name], f.dataType) for f in dtype.fields if f.name in value}
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, list):
            return None
        return [_clean(v, dtype.elementType) for v in value]
    return value if _fits(value, dtype) else None


def classify_line(line: str | None, schema: T.StructType = EVENT_SCHEMA) -> tuple[str | None, str | None]:
    """(reason, text to parse) for one line, by the JSON checks.

    The reason is null when the line passes the JSON checks; the text is
    the stripped line, a rewritten line for ``bad_field``, or null when
    there is no object to parse.
    """
    if line is None:
        return "blank", None
    text = _strip(line)
    if not text:
        return "blank", None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    if not _fits(value, schema):
        return "bad_field", json.dumps(_clean(value, schema))
    return None, text



cloudpickle.register_pickle_by_value(sys.modules[__name__])
