"""Greedy word-piece counts in linear time.

The pieces of a vocabulary form a trie. Where a word leaves the trie, the
failure link of the node leads to what is left after the longest pieces are
taken off, and the number of those pieces is stored with it. So a word is read
once, sign by sign, and its pieces are counted without being built.
"""

from __future__ import annotations

import json
import os

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .common import map_texts

WORD_END = "</w>"
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Added to the last byte of a word, so that it is another sign than within the word.
_END = 256
#: Tokens whose count a task remembers before it starts afresh.
REMEMBERED = 500_000


def load_vocabulary(path: str | None = None) -> list[str]:
    """Pieces of a tokenizer file; by default the one with word ends in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return list(json.load(f)["model"]["vocab"])


def byte_alphabet() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Automaton(dict):
    """Number of pieces of each token between blanks; filled as tokens are asked for."""

    def __init__(self, vocabulary: list[str]):
        super().__init__()
        alphabet = byte_alphabet()
        self.next: dict[int, int] = {}
        ends, parents = {0: False}, [(0, 0)]
        for piece in vocabulary:
            body = piece.removesuffix(WORD_END)
            if not body or any(c not in alphabet for c in body):
                continue
            signs = [alphabet[c] for c in body]
            signs[-1] += _END * (body != piece)
            node = 0
            for sign in signs:
                key = node * 512 + sign
                if key not in self.next:
                    self.next[key] = len(parents)
                    parents.append((node, sign))
                node = self.next[key]
            ends[node] = True
        self.link, self.popped = [-1] * len(parents), [0] * len(parents)
        depth = [0] * len(parents)
        for node in range(1, len(parents)):
            depth[node] = depth[parents[node][0]] + 1
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            if ends.get(node):
                self.link[node], self.popped[node] = 0, 1
                continue
            parent, sign = parents[node]
            count, at = self.popped[parent], self.link[parent]
            while at >= 0 and at * 512 + sign not in self.next:
                count, at = count + self.popped[at], self.link[at]
            if at >= 0:
                self.link[node], self.popped[node] = self.next[at * 512 + sign], count

    def __reduce__(self):
        return _restored, (self.next, self.link, self.popped)

    def __missing__(self, token: str) -> int:
        count = sum(map(self.pieces, _WORDS.findall(token)))
        if len(self) > REMEMBERED:
            self.clear()
        self[token] = count
        return count

    def pieces(self, word: str) -> int:
        """Number of longest pieces that make up a word; 1 if some part has none."""
        node, count = 0, 0
        signs = [*word.encode()]
        signs[-1] += _END
        for sign in signs:
            while node * 512 + sign not in self.next:
                count, node = count + self.popped[node], self.link[node]
                if node < 0:
                    return 1
            node = self.next[node * 512 + sign]
        while node:
            count, node = count + self.popped[node], self.link[node]
            if node < 0:
                return 1
        return count

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, (text or "").lower().split()))


def _restored(following: dict, link: list, popped: list) -> Automaton:
    made = Automaton([])
    made.next, made.link, made.popped = following, link, popped
    return made


def count_pieces(docs: DataFrame, vocabulary: list[str], text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_pieces``: its lower-cased words cut greedily into the longest pieces.

    A word with a part that no piece covers counts as one unknown piece. Null
    and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Automaton(vocabulary))
    return map_texts(docs, text, lambda texts: ([shared.value.count(t) for t in texts],), [("n_pieces", T.LongType())])
