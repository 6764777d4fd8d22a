"""Toxicity scores of whole documents, robust to disguised spelling.

Words are first restored by the noisy-channel decoder in
``dimforge.llm.deobfuscate``, whose character model is counted over the whole
corpus. A lexicon of word beginnings that mark toxic documents is learned from
labelled documents, and a logistic regression turns a document's lexicon hits
into a probability.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm import logistic
from dimforge.llm.batches import gather, keep_rows, score_texts
from dimforge.llm.deobfuscate import CharacterModel, count_trigrams, plain_word, spaced_words
from dimforge.sources.tables import checkpoint_dir

#: Documents from which the lexicon and the regression are learned, at most.
MAX_TRAINING_DOCUMENTS = 20_000
#: Word beginnings kept, the most telling first.
MAX_LEXICON = 20_000
STEM_LENGTHS = (3, 4, 5, 6)
LEAST_SCORE = 1.5
_WORDS_HELD, _LONGEST_HELD = 500_000, 60
#: Letters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_UNSPACED_LENGTHS = (1, 2, 3, 4)


def stems(word: str) -> list[str]:
    """The whole word, marked by a final "$", and its beginnings; in scripts without spaces only these."""
    if _UNSPACED.match(word):
        return [word[:k] for k in _UNSPACED_LENGTHS if len(word) >= k]
    return [word + "$", *(word[:k] for k in STEM_LENGTHS if len(word) >= k)]


def words_in(token: str, model: CharacterModel) -> list[str]:
    """The restored words of a token. In scripts without spaces a word may start at every character."""
    words: list[str] = []
    for word in plain_word(token, model).split():
        if word.isascii() or not _UNSPACED.search(word):
            words.append(word)
            continue
        words += _UNSPACED.sub(" ", word).split()
        words += [word[m.start() : m.start() + _UNSPACED_LENGTHS[-1]] for m in _UNSPACED.finditer(word)]
    return words


def stem_score(toxic: float, clean: float, all_toxic: float, all_clean: float) -> float:
    """Cautious log odds of a stem: its log odds less 1.5 standard errors."""
    odds = math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))
    return odds - 1.5 * math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5) * (clean > 0))


class Lexicon:
    """Scores words by their most telling stem."""

    def __init__(self, counts: dict[str, tuple[int, int]], all_toxic: int, all_clean: int, model: CharacterModel):
        self.counts, self.totals, self.model = counts, (all_toxic, all_clean), model
        self.scores = {s: stem_score(*n, *self.totals) for s, n in counts.items()}
        self.known: dict[str, tuple[int, list[float]]] = {}

    def token_scores(self, token: str) -> tuple[int, list[float]]:
        """How many words a token has, and the scores of the telling ones."""
        found = self.known.get(token)
        if found is None:
            words = words_in(token, self.model)
            found = len(words), [s for s in map(self.restored_score, words) if s >= LEAST_SCORE]
            if len(self.known) >= _WORDS_HELD:
                self.known.clear()
            if len(token) <= _LONGEST_HELD:
                self.known[token] = found
        return found

    def restored_score(self, word: str) -> float:
        return max(self.scores.get(s, 0.0) for s in stems(word))

    def without(self, label: int) -> Lexicon:
        """The lexicon as if one document of this label had not been counted."""
        counts = {s: (t - label, c - (1 - label)) for s, (t, c) in self.counts.items() if t > label}
        counts = {s: (t, max(c, 0)) for s, (t, c) in counts.items()}
        return Lexicon(counts, self.totals[0] - label, self.totals[1] - (1 - label), self.model)

    def hits(self, text: str | None) -> list[float]:
        """What the regression sees: the three strongest words, the sum of all, and their share."""
        lower = (text or "").lower()
        n_words, found = 0, []
        for n, scores in map(self.token_scores, lower.split()):
            n_words += n
            found += scores
        found += [s for w in spaced_words(lower, self.model) if (s := self.restored_score(w)) >= LEAST_SCORE]
        top = [*heapq.nlargest(3, found), 0.0, 0.0, 0.0]
        return [top[0], top[1], top[2], math.log1p(sum(found)), min(1.0, 20 * len(found) / (n_words + 1))]


def corpus_model(documents: DataFrame) -> CharacterModel:
    """The character model, counted over all texts; its size is bounded by the letters it tells apart."""

    def count(parts: Iterator[list[tuple]]) -> Iterator[list[dict]]:
        words: Counter = Counter()
        trigrams: Counter = Counter()
        for rows in parts:
            for (text,) in rows:
                words.update((text or "").lower().split())
                if len(words) > _WORDS_HELD:
                    trigrams.update(count_trigrams(words))
                    words.clear()
        trigrams.update(count_trigrams(words))
        yield [{"trigram": t, "n": n} for t, n in trigrams.items()]

    counted = gather(documents.select("text"), count, "trigram string, n long")
    return CharacterModel(dict(counted.groupBy("trigram").agg(F.sum("n")).toPandas().itertuples(index=False, name=None)))


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        return logistic.predict(np.array([self.lexicon.hits(t) for t in texts]).reshape(len(texts), -1), self.weights)


def fit(documents: DataFrame, labels: DataFrame, max_training_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of some ``documents`` (``doc_id``, ``text``).

    Of more than ``max_training_documents`` labelled documents, those with the
    smallest hash of their id are used. A repeated label counts once, as toxic
    if any of its rows says so; null labels and ids are left out. Without any
    label, every document scores one half.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    model = corpus_model(documents)
    shared_model = spark.sparkContext.broadcast(model)
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_documents)
    )
    training = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").checkpoint()
    totals = dict(training.groupBy("label").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)

    def count(parts: Iterator[list[tuple]]) -> Iterator[list[dict]]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for rows in parts:
            for text, label in rows:
                words = {w for t in set((text or "").lower().split()) for w in words_in(t, shared_model.value)}
                found[label].update({s for w in words for s in stems(w)})
        stems_found = [*(found[0].keys() | found[1].keys())]
        for i in range(0, len(stems_found), 50_000):
            yield [{"stem": s, "toxic": found[1][s], "clean": found[0][s]} for s in stems_found[i : i + 50_000]]

    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.greatest(F.col("clean") - 1, F.lit(0)) + 0.5) / (clean + 1))
    telling = (
        gather(training, count, "stem string, toxic long, clean long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 2").withColumn("odds", odds).where(F.col("odds") >= LEAST_SCORE)
        .orderBy(F.desc(F.col("odds") * F.log1p("toxic")), "stem").limit(MAX_LEXICON)
    )
    lexicon = Lexicon({r.stem: (r.toxic, r.clean) for r in telling.collect()}, toxic, clean, model)
    unseen = spark.sparkContext.broadcast([lexicon.without(0), lexicon.without(1)])

    def describe(parts: Iterator[list[tuple]]) -> Iterator[list[dict]]:
        for rows in parts:
            yield [{"hits": unseen.value[label].hits(text), "label": label} for text, label in rows]

    known = sorted(gather(training, describe, "hits array<double>, label int").collect(), key=lambda r: (r.label, r.hits))
    x = np.array([r.hits for r in known]).reshape(len(known), -1 if known else 5)
    return ToxicityModel(lexicon, logistic.fit(x, np.array([r.label for r in known], dtype=float)))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text scores as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return score_texts(documents, lambda texts: {"score": shared.value.score(texts)}, "score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return keep_rows(documents, lambda texts: (shared.value.score(texts) < threshold).tolist())
