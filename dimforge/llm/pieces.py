"""Unigram piece models that sum over every segmentation of a word.

The pieces come from a fixed public vocabulary. A word's probability in a
language is the total over all ways to cut it into pieces, which the forward
algorithm adds up letter by letter; many words of one length go through it
together as arrays.
"""

from __future__ import annotations

import base64
from collections import Counter, defaultdict

import numpy as np

#: Longer runs of letters are scored in parts of this length, which also keeps products above underflow.
LONGEST_WORD = 30
LONGEST_PIECE = 12
_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(ranks: bytes) -> list[str]:
    """Lower-case letter pieces of a vocabulary file with a base64 piece and its rank on each line."""
    found = set()
    for line in ranks.splitlines():
        piece = base64.b64decode(line.split()[0]).decode("utf-8", "ignore").strip().lower() if line.strip() else ""
        if piece.isalpha() and len(piece) <= LONGEST_PIECE:
            found.add(piece)
    return sorted(found | set("abcdefghijklmnopqrstuvwxyz"))


def split_long(words: Counter) -> Counter:
    """The same words, those over LONGEST_WORD letters in parts."""
    for word in [w for w in words if len(w) > LONGEST_WORD]:
        n = words.pop(word)
        for i in range(0, len(word), LONGEST_WORD):
            words[word[i : i + LONGEST_WORD]] += n
    return words


class PieceModel:
    """``probabilities``: one row for each piece, one column for each language.

    A letter outside the vocabulary counts as one rare piece, alike in all languages.
    """

    def __init__(self, pieces: list[str], probabilities: np.ndarray):
        self.unknown = len(pieces)
        hashes = np.zeros(len(pieces), np.uint64)
        codes = np.array(pieces, dtype=f"U{LONGEST_PIECE}").view(np.uint32).reshape(len(pieces), LONGEST_PIECE).astype(np.uint64)
        for column in codes.T:
            hashes = np.where(column > 0, hashes * _BASE + column, hashes)
        self.order = np.argsort(hashes).astype(np.int32)
        self.hashes = hashes[self.order]
        self.absent = self.unknown + 1
        width = probabilities.shape[1]
        self.table = np.vstack([probabilities, np.full((1, width), 1e-7), np.zeros((1, width))])

    def _edges(self, words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """For words of one length: the piece between each start and end, where any word has one."""
        length = len(words[0])
        letters = np.array(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length).astype(np.uint64)
        edges = {}
        for start in range(length):
            hashes = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(length, start + LONGEST_PIECE) + 1):
                hashes = hashes * _BASE + letters[:, end - 1]
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                found = self.hashes[at] == hashes
                if end == start + 1:
                    edges[start, end] = np.where(found, self.order[at], self.unknown)
                elif found.any():
                    edges[start, end] = np.where(found, self.order[at], self.absent)
        return edges

    def _by_length(self, words: list[str]) -> dict[int, list[int]]:
        groups = defaultdict(list)
        for i, w in enumerate(words):
            groups[len(w)].append(i)
        return groups

    def _forward(self, edges: dict[tuple[int, int], np.ndarray], length: int, rows: int) -> np.ndarray:
        sums = np.zeros((length + 1, rows, self.table.shape[1]))
        sums[0] = 1
        for end in range(1, length + 1):
            for start in range(max(0, end - LONGEST_PIECE), end):
                if (ids := edges.get((start, end))) is not None:
                    sums[end] += sums[start] * self.table[ids]
        return sums

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Per word and language, over all segmentations. Words are lower-case letters, LONGEST_WORD at most."""
        out = np.zeros((len(words), self.table.shape[1]))
        for length, at in self._by_length(words).items():
            for i in range(0, len(at), 20_000):
                part = at[i : i + 20_000]
                group = [words[k] for k in part]
                out[part] = np.log(self._forward(self._edges(group), length, len(group))[length])
        return out

    def expected_counts(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations; ``weights``: uses of each word per language."""
        counts = np.zeros((self.absent + 1, weights.shape[1]))
        for length, at in self._by_length(words).items():
            for i in range(0, len(at), 20_000):
                part = at[i : i + 20_000]
                group = [words[k] for k in part]
                edges = self._edges(group)
                forward = self._forward(edges, length, len(group))
                backward = np.zeros_like(forward)
                backward[length] = weights[part] / forward[length]
                for start in range(length - 1, -1, -1):
                    for end in range(start + 1, min(length, start + LONGEST_PIECE) + 1):
                        if (ids := edges.get((start, end))) is not None:
                            used = self.table[ids] * backward[end]
                            backward[start] += used
                            used = used * forward[start]
                            for column in range(used.shape[1]):
                                counts[:, column] += np.bincount(ids, used[:, column], self.absent + 1)
        return counts[: self.unknown]
