"""Gated-attention pooling over the passages of a document, trained with numpy.

A document is a bag of passages with one label. Each passage is encoded,
a gated attention unit weighs it against the document's other passages, and
the weighted mean of the encodings is classified.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dimforge.llm.logistic import sigmoid

ENCODED = 16
GATES = 8
STEPS = 600
BATCH = 256
RATE = 0.02
DECAY = 1e-4


@dataclass
class AttentionModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _inputs(self, passages: np.ndarray) -> np.ndarray:
        return np.clip((passages - self.mean) / self.scale, -6, 6)

    def score(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 per document; ``starts``: the first passage of each."""
        return _forward(self._inputs(passages), starts, self.weights)["p"]


def _forward(x: np.ndarray, starts: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    encoded = np.tanh(x @ w["encode"] + w["encode_0"])
    view, gate = np.tanh(encoded @ w["view"]), sigmoid(encoded @ w["gate"])
    logit = (view * gate) @ w["attend"]
    share = np.exp(logit - np.maximum.reduceat(logit, starts)[owner])
    share /= np.add.reduceat(share, starts)[owner]
    pooled = np.add.reduceat(encoded * share[:, None], starts)
    return {"owner": owner, "encoded": encoded, "view": view, "gate": gate, "share": share, "pooled": pooled, "p": sigmoid(pooled @ w["out"] + w["out_0"])}


def _gradients(x: np.ndarray, starts: np.ndarray, y: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    f = _forward(x, starts, w)
    error = (f["p"] - y) / len(y)
    to_pooled = (error[:, None] * w["out"])[f["owner"]]
    to_share = (to_pooled * f["encoded"]).sum(axis=1)
    to_logit = f["share"] * (to_share - np.add.reduceat(f["share"] * to_share, starts)[f["owner"]])
    to_view = to_logit[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
    to_gate = to_logit[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
    to_encoded = (to_pooled * f["share"][:, None] + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - f["encoded"] ** 2)
    return {
        "encode": x.T @ to_encoded, "encode_0": to_encoded.sum(axis=0),
        "view": f["encoded"].T @ to_view, "gate": f["encoded"].T @ to_gate,
        "attend": (f["view"] * f["gate"]).T @ to_logit,
        "out": f["pooled"].T @ error, "out_0": error.sum(keepdims=True),
    }


def fit(passages: np.ndarray, starts: np.ndarray, labels: np.ndarray, seed: int = 0) -> AttentionModel:
    """Train by Adam on batches of bags; the same input gives the same model."""
    rng, width = np.random.default_rng(seed), passages.shape[1]
    mean, scale = (passages.mean(axis=0), passages.std(axis=0) + 1e-3) if len(passages) else (np.zeros(width), np.ones(width))
    w = {
        "encode": rng.normal(0, width**-0.5, (width, ENCODED)), "encode_0": np.zeros(ENCODED),
        "view": rng.normal(0, 0.3, (ENCODED, GATES)), "gate": rng.normal(0, 0.3, (ENCODED, GATES)), "attend": rng.normal(0, 0.3, GATES),
        "out": np.zeros(ENCODED), "out_0": np.array([np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))]),
    }
    model = AttentionModel(mean, scale, w)
    if len(set(labels.tolist())) < 2:
        return model
    x = model._inputs(passages)
    first, second = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    ends = np.append(starts[1:], len(x))
    for step in range(1, STEPS + 1):
        bags = rng.choice(len(starts), min(BATCH, len(starts)), replace=False)
        sizes = ends[bags] - starts[bags]
        begin = np.cumsum(sizes) - sizes
        rows = np.repeat(starts[bags] - begin, sizes) + np.arange(sizes.sum())
        for k, g in _gradients(x[rows], begin, labels[bags], w).items():
            g = g + DECAY * w[k] * (not k.endswith("_0"))
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            w[k] -= RATE * (1 - step / (STEPS + 1)) * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model
