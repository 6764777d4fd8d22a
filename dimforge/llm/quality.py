"""Quality scores of whole documents by attention over their passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm import attention
from dimforge.llm.batches import gather, score_texts

PASSAGE_WORDS = 64
#: Labelled documents from which the model is learned, at most.
MAX_TRAINING_DOCUMENTS = 10_000

_LOWER = bytes(range(97, 123)) + bytes(range(128, 256))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_STOPS = b".,;:'\"-()?"
_SIGNS = (b"|", b"!", b"%", b"&", b"$", b"#", b"*", b"=", b"<", b"/")


def encode_passages(text: str | None) -> list[list[float]]:
    """What a reader sees at a glance in each run of 64 words: letters, cases, marks, word lengths, repetition.

    A text without words is one empty passage.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    rows = []
    for i in range(0, len(words) or 1, PASSAGE_WORDS):
        part = words[i : i + PASSAGE_WORDS]
        joined = b"".join(part)
        size, count = len(joined) + 1e-9, len(part) + 1e-9
        distinct = len(set(part))
        rows.append([
            (size - len(joined.translate(None, _LOWER))) / size, (size - len(joined.translate(None, _UPPER))) / size,
            (size - len(joined.translate(None, _DIGITS))) / size, (size - len(joined.translate(None, _STOPS))) / size,
            *(joined.count(s) / count for s in _SIGNS),
            size / count / 10, distinct / count, sum(a == b for a, b in zip(part, part[1:], strict=False)) / count, count / PASSAGE_WORDS, min(i, 1.0),
        ])
    return rows


FEATURES = len(encode_passages("")[0])


def _bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    bags = [encode_passages(t) for t in texts]
    starts = np.cumsum([0, *map(len, bags)])[:-1]
    return np.array([row for bag in bags for row in bag]).reshape(-1, FEATURES), starts


def fit(documents: DataFrame, labels: DataFrame, max_training_documents: int = MAX_TRAINING_DOCUMENTS) -> attention.AttentionModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of some ``documents`` (``doc_id``, ``text``).

    Of more than ``max_training_documents`` labelled documents, those with the
    smallest hash of their id are used, with their whole texts. A repeated
    label counts once, by its lowest value; null labels and ids are left out.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min(F.col("quality").cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_documents)
    )

    def describe(parts: Iterator[list[tuple]]) -> Iterator[list[dict]]:
        for rows in parts:
            yield [{"doc_id": i, "label": label, "passages": np.array(encode_passages(text), "<f4").tobytes()} for i, text, label in rows]

    training = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    known = sorted(gather(training, describe, "doc_id long, label int, passages binary").collect(), key=lambda r: (r.doc_id, r.passages))
    bags = [np.frombuffer(r.passages, "<f4").reshape(-1, FEATURES) for r in known]
    starts = np.cumsum([0, *map(len, bags)])[:-1]
    passages = np.concatenate(bags) if bags else np.zeros((0, FEATURES))
    return attention.fit(passages.astype(float), starts.astype(int), np.array([r.label for r in known], float))


def score_documents(documents: DataFrame, model: attention.AttentionModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; a null text scores as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str | None]) -> dict[str, np.ndarray]:
        parts = [shared.value.score(*_bags(texts[i : i + 256])) for i in range(0, len(texts), 256)]
        return {"score": np.concatenate(parts) if parts else np.zeros(0)}

    return score_texts(documents, compute, "score double")
