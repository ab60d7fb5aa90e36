"""Repeatable per-row uniform numbers for sampling.

``unit_hash(seed, stage, key)`` takes the first 8 hex digits of the MD5 of the
text ``'<seed>:<stage>:<key>'`` as an integer and divides it by 2**32.  It is a
pure function of the row key, so a sample is the same for any partitioning,
survives task retries and lost executors, and can be recomputed anywhere
(unlike ``rand(seed)``, whose stream depends on the partition layout).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_DIGITS = 8
HASH_SCALE = 4294967296.0  # 16 ** HASH_DIGITS


def unit_hash(seed, stage, key: Column) -> Column:
    """Uniform number in [0, 1) from a seed, a stage number and a row key.

    ``seed`` and ``stage`` may be Python values or columns.
    """
    seed_c = seed if isinstance(seed, Column) else F.lit(str(seed))
    stage_c = stage if isinstance(stage, Column) else F.lit(str(stage))
    text = F.concat(seed_c.cast("string"), F.lit(":"), stage_c.cast("string"),
                    F.lit(":"), key.cast("string"))
    digits = F.substring(F.md5(text), 1, HASH_DIGITS)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(HASH_SCALE)


def repo_hour_key(name: Column, date_hour: Column) -> Column:
    """Row key of an hourly commit row: name, '|', then the hour as text.

    Null parts become empty text, so every row has a key.
    """
    return F.concat(F.coalesce(name, F.lit("")), F.lit("|"),
                    F.coalesce(F.date_format(date_hour, "yyyy-MM-dd HH:mm:ss"), F.lit("")))
