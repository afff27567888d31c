"""Byte-level BPE: encoding texts of any length to token ids, and ids back to bytes.

A long text is cut into overlapping chunks. Each chunk is split into pre-tokens
on its own, side by side with the others; a chunk that starts inside a word
begins with wrong boundaries, but soon has the same ones as the chunk before it.
From the first boundary both share in their overlap on, both stay equal, so the
text is stitched there and each piece is encoded by itself. White space is split
by what follows it, so no piece ends with any. Where an overlap has no common
boundary of this kind (one endless run of letters), the earlier chunk is carried
on until there is one. The ids equal those of the text encoded in one go.
"""

from __future__ import annotations

import base64
import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .common import map_arrays, map_texts

#: Contractions, letters, digits and other signs with a leading blank, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT)
#: Characters that are white space to some engines only.
_UNSURE = "\x1c\x1d\x1e\x1f"
CHUNK, OVERLAP = 50_000, 1_000


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Ranks from a file of base64 tokens; by default that of the folder in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Starts of the pre-tokens found from ``start`` on, without what the cut at ``end`` may have changed."""
    found = [m.start() for m in _SPLIT.finditer(text, start, end, concurrent=True)]
    return found if end >= len(text) else found[:-1]


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """Cut ``text`` at pre-token boundaries into parts of about ``chunk`` characters."""
    if len(text) <= chunk + overlap:
        return [text]
    starts = range(0, len(text), chunk)
    with ThreadPoolExecutor(2) as pool:
        split = list(pool.map(lambda s: boundaries(text, s, min(len(text), s + chunk + overlap)), starts))
    cuts, before = [0], split[0]
    for start, own in zip(starts[1:], split[1:], strict=True):
        common = set(own).intersection(b for b in before if b > cuts[-1] and not (text[b - 1].isspace() or text[b] in _UNSURE))
        if common:
            cuts.append(min(common))
            before = own
        else:
            before = boundaries(text, cuts[-1], min(len(text), start + chunk + overlap))
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class Codec:
    """Encoder and decoder for one set of ranks, built once in each worker."""

    def __init__(self, ranks: dict[bytes, int], chunk: int = CHUNK, overlap: int = OVERLAP):
        self.ranks, self.chunk, self.overlap = ranks, chunk, overlap
        self._encoding = self._tokens = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoding": None, "_tokens": None}

    def encode(self, text: str | None) -> list[int]:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        ids: list[int] = []
        for piece in pieces(text or "", self.chunk, self.overlap):
            ids += self._encoding.encode_ordinary(piece)
        return ids

    def decode(self, ids: list[int] | None) -> bytes:
        return self.decode_lists(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """Bytes of each list of ids; null lists give none, unknown ids are an error."""
        if self._tokens is None:
            tokens = dict(zip(self.ranks.values(), self.ranks, strict=True))
            self._tokens = pa.array([tokens.get(i) for i in range(max(tokens, default=-1) + 1)], pa.binary())
        # the bytes of tokens taken in a row lie one after the other, so only the ends of the lists are needed
        taken = self._tokens.take(ids.flatten())
        if taken.null_count:
            raise ValueError("an id has no token")
        lengths = np.asarray(pc.fill_null(pc.list_value_length(ids), 0), dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(taken), dtype=np.int64)])
        at = ends[np.concatenate([[0], np.cumsum(lengths)])]
        joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at.tobytes()), taken.buffers()[2]])
        return joined.cast(pa.binary())


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by its token ids; a null text counts as empty. No special tokens are used."""
    shared = docs.sparkSession.sparkContext.broadcast(Codec(ranks))
    return map_texts(
        docs, text, lambda texts: ([shared.value.encode(t) for t in texts],), [(ids, T.ArrayType(T.IntegerType()))]
    )


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace column ``ids`` by the bytes its tokens stand for; null ids give no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(Codec(ranks))
    return map_arrays(tokens, ids, lambda rows: (shared.value.decode_lists(rows),), [(decoded, T.BinaryType())])
