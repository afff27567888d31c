"""Measures of a text from one finite-state pass over its UTF-8 bytes.

A table gives for each byte the state it leads to (inside or between words) and
what it adds to the counts. As the state after a byte depends on that byte
alone, all bytes of a slice step through the table at once. The spans of words
that the pass emits go into an open-addressing hash table; a span counts as
known only if its bytes equal those of the span stored there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .common import map_arrays, mixed

WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#$%&*|"
#: Bytes of one pass. Longer texts are cut between words where they have any.
BLOCK = 1 << 20

WORD, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8
_ADDS = np.zeros(256, np.uint8)
_ADDS[[b for b in range(256) if b not in WHITE]] |= WORD
_ADDS[ord("A") : ord("Z") + 1] |= CAPITAL
_ADDS[[b for b in range(256) if not 0x80 <= b < 0xC0]] |= CODE_POINT
_ADDS[list(SYMBOLS)] |= SYMBOL

MEASURES = ["n_words", "n_distinct", "n_capitals", "n_code_points", "n_symbols"]
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64, kept for the next pass."""
    size = max(BLOCK + 1, n)
    if size not in _POWERS:
        made = []
        for factor in (_FACTOR, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if size > BLOCK + 1:
            return made[0], made[1]
        _POWERS[size] = (made[0], made[1])
    return _POWERS[size]


def _equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether spans at ``a`` and ``b`` hold the same bytes. ``data`` has eight spare bytes at its end."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    same = np.ones(len(a), bool)
    short = lengths <= 64
    at = np.flatnonzero(short)
    done = 0
    while len(at):
        left = np.minimum(lengths[at] - done, 8).astype(np.uint64)
        mask = np.uint64(2**64 - 1) >> (np.uint64(64) - left * np.uint64(8))
        same[at] &= ((eights[a[at] + done] ^ eights[b[at] + done]) & mask) == 0
        done += 8
        at = at[lengths[at] > done]
    for i in np.flatnonzero(~short):
        n = lengths[i]
        same[i] = np.array_equal(data[a[i] : a[i] + n], data[b[i] : b[i] + n])
    return same


def first_spans(data: np.ndarray, owners: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Mark one span of each distinct byte sequence of each owner.

    Linear probing over a table twice as large as the number of spans. All
    spans that still look for a place take one step at a time.
    """
    n = len(starts)
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    hashes = mixed((sums[starts + lengths] - sums[starts]) * inverse[starts] ^ mixed(owners.astype(np.uint64)))
    size = 1 << max(4, int(2 * n).bit_length())
    table = np.full(size, -1, np.int64)
    slots = (hashes & np.uint64(size - 1)).astype(np.int64)
    new = np.zeros(n, bool)
    waiting = np.arange(n)
    while len(waiting):
        at = slots[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        held = table[at]
        placed = held == waiting
        new[waiting[placed]] = True
        known = ~placed & (hashes[held] == hashes[waiting]) & (owners[held] == owners[waiting]) & (lengths[held] == lengths[waiting])
        i = np.flatnonzero(known)
        known[i] = _equal(data, starts[held[i]], starts[waiting[i]], lengths[waiting[i]])
        waiting = waiting[~(placed | known)]
        slots[waiting] = (slots[waiting] + 1) & (size - 1)
    return new


def _pass(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text between ``bounds``, and start and length of its distinct words. ``data`` ends in eight spare bytes."""
    n = len(data) - 8
    if n == 0:
        return np.zeros((len(bounds) - 1, len(MEASURES)), np.int64), bounds[:0], bounds[:0]
    adds = _ADDS[data[:n]]
    inside = (adds & WORD).astype(bool)
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    follows = np.concatenate([[False], inside[:-1]]) & ~cut[:-1]
    precedes = np.concatenate([inside[1:], [False]]) & ~cut[1:]
    starts = np.flatnonzero(inside & ~follows)
    lengths = np.flatnonzero(inside & ~precedes) + 1 - starts
    owners = np.searchsorted(bounds, starts, side="right") - 1
    new = first_spans(data, owners, starts, lengths)
    texts = len(bounds) - 1
    counts = [np.bincount(owners, minlength=texts), np.bincount(owners[new], minlength=texts)]
    for kind in (CAPITAL, CODE_POINT, SYMBOL):
        at = np.concatenate([[0], np.cumsum((adds & kind) > 0)])
        counts.append(at[bounds[1:]] - at[bounds[:-1]])
    return np.stack(counts, axis=1), starts[new], lengths[new]


def _blocks(text: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of a long text of about ``BLOCK`` bytes, each ending before white space or at the end."""
    start = 0
    while start < len(text):
        end = start + BLOCK
        while end < len(text):
            gaps = np.flatnonzero((_ADDS[text[end : end + BLOCK]] & WORD) == 0)
            if len(gaps):
                end += int(gaps[0])
                break
            end += BLOCK
        yield text[start:end]
        start = end


def _padded(data: np.ndarray) -> np.ndarray:
    return np.concatenate([data, np.zeros(8, np.uint8)])


def measure(texts: pa.Array) -> np.ndarray:
    """``MEASURES`` of each text, one row each; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held is not None else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    out = np.zeros((len(texts), len(MEASURES)), np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + BLOCK, side="right")) - 1)
        part = data[bounds[start] : bounds[stop]]
        if len(part) <= BLOCK:
            out[start:stop] = _pass(_padded(part), bounds[start : stop + 1] - bounds[start])[0]
        else:
            words = set()
            for block in _blocks(part):
                counts, starts, lengths = _pass(_padded(block), np.array([0, len(block)]))
                out[start] += counts[0]
                words.update(block[a : a + n].tobytes() for a, n in zip(starts, lengths, strict=True))
            out[start, 1] = len(words)
        start = stop
    return out


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its ``MEASURES``; all other columns stay. Null and empty texts have zeros."""
    return map_arrays(docs, text, lambda texts: [pa.array(column) for column in measure(texts).T], [(m, T.LongType()) for m in MEASURES])
