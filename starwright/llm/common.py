"""Shared helpers: mapping text columns in bounded slices, and hashing words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Characters of text one call of a mapped function gets at most, unless a single text is longer.
SLICE_CHARS = 2_000_000


def slices(texts: pa.Array, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``limit`` bytes together, one row at least."""
    measure = pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    lengths = np.asarray(pc.fill_null(measure(texts), 0), dtype=np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def map_texts(
    df: DataFrame,
    text: str,
    compute: Callable[[list], Sequence],
    fields: list[tuple[str, T.DataType]],
    limit: int = SLICE_CHARS,
) -> DataFrame:
    """Replace column ``text`` by the columns that ``compute`` makes of it, row by row.

    ``compute`` gets a list of texts (None for null) of bounded total length; the
    rest is as for ``map_arrays``.
    """
    return map_arrays(df, text, lambda texts: compute(texts.to_pylist()), fields, limit)


def map_arrays(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence],
    fields: list[tuple[str, T.DataType]],
    limit: int = SLICE_CHARS,
) -> DataFrame:
    """Replace ``column`` (of texts or lists) by the columns that ``compute`` makes of its Arrow arrays.

    ``compute`` returns one sequence per field, as long as the array. All other
    columns stay, but for those that have the name of a new field.
    Rows are streamed in Arrow batches, so memory does not depend on the size of
    a partition, and a lost task is simply run again.
    """
    df = df.drop(*(n for n, _ in fields if n != column))
    kept = [f for f in df.schema.fields if f.name != column]
    schema = T.StructType([*kept, *(T.StructField(n, t) for n, t in fields)])
    names = schema.names
    types = [to_arrow_type(t) for _, t in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            for start, stop in slices(batch.column(at), limit):
                part = batch.slice(start, stop - start)
                made = compute(part.column(at))
                others = [part.column(i) for i in range(part.num_columns) if i != at]
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*others, *arrays], names)

    return df.mapInArrow(run, schema)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def drawn(value: Column, share: Column | float) -> Column:
    """Whether a value is in a sample of this share of all values, by its 64-bit hash; a share of 1 takes all."""
    return (F.lit(share) >= 1) | (F.xxhash64(value) / F.lit(2.0**64) + 0.5 < share)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
