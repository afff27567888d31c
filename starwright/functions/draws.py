"""Repeatable uniform draws in [0, 1) derived from text hashes.

The draw for (seed, column, i) is the first 8 hex digits of md5('seed:column:i')
read as an integer and divided by 2^32, so any engine can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(seed: int, column: str, row_id: Column) -> Column:
    text = F.concat(F.lit(f"{seed}:{column}:"), row_id.cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(TWO_POW_32)
