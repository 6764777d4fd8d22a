"""Restores words whose spelling hides them from word filters.

The writer is seen as a noisy channel: letters may be replaced by look-alike
digits and signs ("1d10t"), stretched ("idiooot") or spaced out ("i d i o t").
Every suspicious token becomes a lattice of possible readings, and Viterbi
decoding picks the reading that a character trigram model of the corpus finds
most likely, less the price of the changes it assumes.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

#: Letters that a digit or sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
EDGE = " "
OTHER = "�"
#: Letters the model tells apart; all others count as OTHER. 60 symbols bound it to 216,000 trigrams.
LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ")

SWAP_COST = 0.5
COLLAPSE_COST = 0.5
SPLIT_COST = 1.0

#: Marks before a word, and after it. A look-alike that seldom starts a word in plain writing isn't trimmed there.
_BEFORE, _AFTER = "(.-_*|", "(.-_*|!"
_LETTER = r"[^\W\d_]"
_SIGNS = r"0-9@$!|+(€£"
_SPACED = re.compile(rf"(?<!\w)(?:{_LETTER}|[0-9@$!|+])(?:[ .\-_*](?:{_LETTER}|[0-9@$!|+])){{2,}}(?!\w)")
_ANY_LETTER, _ANY_SIGN = re.compile(_LETTER), re.compile(rf"[{_SIGNS}]")
_REPEATED = re.compile(rf"([a-zß-öø-ÿ])\1|({_LETTER})\2\2")
#: Vowel signs and accents that stand after their letter.
_MARKS = "".join(c for c in map(chr, range(0x300, 0x20000)) if unicodedata.category(c)[0] == "M")
_TOKEN_PARTS = re.compile(rf"[\w{_SIGNS}.\-*{_MARKS}]+")
_WORDS = re.compile(rf"{_LETTER}(?:{_LETTER}|[{_MARKS}])*")
_READINGS_HELD, _LONGEST_HELD = 200_000, 60


def _symbols(word: str) -> str:
    return EDGE + EDGE + "".join(c if c in LETTERS else OTHER for c in word) + EDGE


def count_trigrams(words: dict[str, int]) -> Counter:
    """Character trigrams of lower-case words, weighted by how often each word occurs."""
    counts: Counter = Counter()
    for word, n in words.items():
        s = _symbols(word)
        for i in range(len(s) - 2):
            counts[s[i : i + 3]] += n
    return counts


class CharacterModel:
    """Interpolated character trigram model; unseen contexts fall back to shorter ones."""

    def __init__(self, trigrams: dict[str, int]):
        self.tri = dict(trigrams)
        self.pair_context: Counter = Counter()
        self.bi: Counter = Counter()
        self.context: Counter = Counter()
        for t, n in self.tri.items():
            self.pair_context[t[:2]] += n
            self.bi[t[1:]] += n
            self.context[t[1]] += n
        self.known: dict[str, float] = {}
        self.readings: dict[str, str] = {}

    def log_probability(self, trigram: str) -> float:
        found = self.known.get(trigram)
        if found is None:
            pair = (self.bi[trigram[1:]] + 0.5) / (self.context[trigram[1]] + 30)
            found = math.log((self.tri.get(trigram, 0) + 5 * pair) / (self.pair_context[trigram[:2]] + 5))
            self.known[trigram] = found
        return found


def _readings(token: str) -> list[list[tuple[str, str, float]]]:
    """The lattice: for every run of one character, what the model and the reader see in it and at what price."""
    lattice, i = [], 0
    while i < len(token):
        c, j = token[i], i + 1
        while j < len(token) and token[j] == c:
            j += 1
        run = j - i
        if c in " .-_*":
            options = [("", "", 0.0), (EDGE, EDGE, SPLIT_COST)]
        elif c in LOOK_ALIKES:
            options = [(OTHER * min(run, 3), c * run, 0.0)]
            for letter in LOOK_ALIKES[c]:
                options += [(letter, letter, SWAP_COST + COLLAPSE_COST * (run > 1))] + [(letter * 2, letter * 2, SWAP_COST)] * (run > 1)
        else:
            letter = c if c in LETTERS else OTHER
            once, twice = (letter, c, COLLAPSE_COST * (run > 1)), (letter * 2, c * 2, COLLAPSE_COST * (run > 2))
            options = [once] if run == 1 else [twice] if run == 2 and letter == OTHER else [once, twice]
        lattice.append(options)
        i = j
    return lattice


def decode(token: str, model: CharacterModel) -> str:
    """The most likely reading of a lower-case token; words in it are separated by spaces.

    Time and memory grow with the token's length, and a run of one character counts as one.
    """
    start = EDGE + EDGE
    paths: dict[str, tuple[float, tuple]] = {start: (0.0, ())}
    for options in [*_readings(token), [(EDGE, EDGE, 0.0)]]:
        following: dict[str, tuple[float, tuple]] = {}
        for state, (score, before) in paths.items():
            for letters, written, cost in options:
                at, s = state, score - cost
                for c in letters:
                    if at != start or c != EDGE:
                        s += model.log_probability(at + c)
                        at = start if c == EDGE else at[1] + c
                if at not in following or s > following[at][0]:
                    following[at] = (s, (before, written))
        paths = following
    (_, last), = paths.values()
    read = []
    while last:
        last, written = last
        read.append(written)
    return "".join(reversed(read)).strip()


def plain_word(token: str, model: CharacterModel) -> str:
    """The words of a lower-case token without marks, separated by spaces and restored if their spelling may be altered.

    That is where letters stand with look-alikes, or a letter is repeated. All
    other parts have a single reading, so they aren't decoded.
    """
    token = token.rstrip(".,;:!?\"')]»”…").lstrip("\"'([«“„")
    if token.isalpha() and not _REPEATED.search(token):
        return token
    found = model.readings.get(token)
    if found is None:
        words = []
        for part in _TOKEN_PARTS.findall(token):
            part = part.lstrip(_BEFORE).rstrip(_AFTER)
            if (_ANY_SIGN.search(part) and _ANY_LETTER.search(part)) or _REPEATED.search(part):
                part = decode(part, model)
            words += _WORDS.findall(part)
        found = " ".join(words)
        if len(model.readings) >= _READINGS_HELD:
            model.readings.clear()
        if len(token) <= _LONGEST_HELD:
            model.readings[token] = found
    return found


def spaced_words(text: str, model: CharacterModel) -> list[str]:
    """Words hidden in a lower-case text as three or more single characters in a row."""
    return [w for m in _SPACED.finditer(text) for w in decode(m[0], model).split()]
