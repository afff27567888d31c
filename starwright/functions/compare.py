"""Null-safe comparisons of attribute sets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, two nulls counting as equal."""
    pairs = [a.eqNullSafe(b) for a, b in zip(left, right)]
    return reduce(lambda x, y: x & y, pairs, F.lit(True))


def changed(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs; a change to or from null counts."""
    return ~same(left, right)
