"""Language identification with segmentation-marginalised piece unigrams."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.batches import gather, keep_rows, score_texts
from dimforge.llm.pieces import PieceModel, split_long, vocabulary

UNDETERMINED = "und"
SMOOTHING = 0.1
_LETTERS = re.compile(r"[^\W\d_]+")
_WORDS_HELD = 400_000


def words_of(text: str | None) -> Counter:
    """Lower-case runs of letters and how often each occurs; very long runs come in parts."""
    runs = _LETTERS.findall((text or "").lower())
    # The pattern also takes numbers such as "½" and "Ⅷ" for letters.
    return split_long(Counter(w for run in runs for w in ((run,) if run.isalpha() else "".join(c if c.isalpha() else " " for c in run).split())))


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: PieceModel | None
    prior: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    def predict(self, texts: list[str | None]) -> dict[str, list]:
        """The likeliest language of each text and its posterior probability.

        A null text, or one without a letter, is UNDETERMINED with score 0.
        """
        counted = [words_of(t) for t in texts]
        if len(self.known) > _WORDS_HELD:
            self.known.clear()
            self.scores.clear()
        if self.pieces:
            fresh = [*{w for c in counted for w in c if w not in self.known}]
            if fresh:
                start = len(self.known)
                self.known.update((w, start + i) for i, w in enumerate(fresh))
                self.scores.append(self.pieces.log_probabilities(fresh))
                self.scores = [np.concatenate(self.scores)]
        languages, posteriors = [], []
        for words in counted:
            if not words or not self.pieces:
                languages.append(UNDETERMINED)
                posteriors.append(0.0)
                continue
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            total = np.fromiter(words.values(), float, len(words)) @ self.scores[0][at] + self.prior
            best = int(total.argmax())
            languages.append(self.languages[best])
            posteriors.append(float(1 / np.exp(total - total[best]).sum()))
        return {"lang_pred": languages, "score": posteriors}


def fit(documents: DataFrame, ranks: bytes) -> LanguageModel:
    """Learn piece probabilities of each language from all ``documents`` (``text``, ``lang``).

    One expectation step starts from equal pieces and so favours segmentations
    with few pieces; every labelled document takes part. Each task sends at
    most one row for each language and piece. ``ranks`` is the content of a
    public vocabulary file. Rows without a language or text are left out.
    """
    names = vocabulary(ranks)
    spark = documents.sparkSession
    start = spark.sparkContext.broadcast(PieceModel(names, np.full((len(names), 1), 1 / len(names))))

    def count(parts: Iterator[list[tuple]]) -> Iterator[list[dict]]:
        totals: dict[str, np.ndarray] = {}
        documents_seen: Counter = Counter()
        held: dict[str, Counter] = defaultdict(Counter)

        def flush(language: str) -> None:
            words = held.pop(language)
            used = start.value.expected_counts([*words], np.fromiter(words.values(), float, len(words))[:, None])[:, 0]
            totals[language] = totals.get(language, 0) + used

        for rows in parts:
            for text, language in rows:
                documents_seen[language] += 1
                held[language].update(words_of(text))
                if len(held[language]) > _WORDS_HELD:
                    flush(language)
        for language in [*held]:
            flush(language)
        for language, used in totals.items():
            at = np.flatnonzero(used > 1e-6)
            yield [{"lang": language, "piece": -1, "n": float(documents_seen[language])}, *({"lang": language, "piece": int(i), "n": float(used[i])} for i in at)]

    labelled = documents.where("text is not null and lang is not null").select("text", "lang")
    counted = gather(labelled, count, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    if not languages:
        return LanguageModel([], None, np.zeros(0))
    table, seen = np.full((len(names), len(languages)), SMOOTHING), np.zeros(len(languages))
    column = counted["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    piece, n = counted["piece"].to_numpy(), counted["n"].to_numpy()
    table[piece[piece >= 0], column[piece >= 0]] += n[piece >= 0]
    seen[column[piece < 0]] = n[piece < 0]
    return LanguageModel(languages, PieceModel(names, table / table.sum(axis=0)), np.log(seen / seen.sum()))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return score_texts(documents, lambda texts: shared.value.predict(texts), "lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose language is clear, with all their columns.

    Texts without letters go, and texts whose likeliest language has a
    posterior under ``least_score``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(texts: list[str | None]) -> list[bool]:
        found = shared.value.predict(texts)
        return [name != UNDETERMINED and score >= least_score for name, score in zip(*found.values(), strict=True)]

    return keep_rows(documents, keep)
