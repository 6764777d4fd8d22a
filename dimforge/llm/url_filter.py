"""URL filtering: explicit host and path rules first, a learned classifier for the rest."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.batches import arrow_schema
from dimforge.llm.logistic import sigmoid

ALLOW, BLOCK = "allow", "block"
GRAMS = (3, 4, 5)
BUCKETS = 1 << 16
#: Labelled URLs from which the classifier is learned, at most.
MAX_LABELLED = 50_000
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path. Without "://" both are empty."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    path = rest[end:]
    return rest[:end].translate(_LOWER), path[: next((i for i, c in enumerate(path) if c in "?#"), len(path))]


@dataclass
class Rules:
    """Verdicts for hosts with all their subdomains, below a path. Strings like ``example.com/en/``."""

    by_host: dict[str, list[tuple[str, str, str]]]

    @staticmethod
    def of(rules: dict[str, str]) -> Rules:
        by_host: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            by_host.setdefault(host.translate(_LOWER), []).append((slash + path, rule, verdict))
        return Rules(by_host)

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits and its verdict; of equally long ones, that of the longer host."""
        found, at = [], 0
        while host:
            found += [(len(rule), len(host) - at, rule, verdict) for start, rule, verdict in self.by_host.get(host[at:], ()) if path.startswith(start)]
            at = host.find(".", at) + 1
            if not at:
                break
        return max(found)[2:] if found else (None, None)


def features(host: str, path: str) -> np.ndarray:
    """Buckets of the distinct character n-grams of host and path, which are kept apart."""
    found = {crc32((part + s[i : i + n]).encode("utf-8", "surrogatepass")) % BUCKETS for part, s in (("h", f".{host}."), ("p", path)) for n in GRAMS for i in range(len(s) - n + 1)}
    return np.fromiter(found, np.int64, len(found))


@dataclass
class UrlModel:
    weights: np.ndarray
    intercept: float

    def score(self, host: str, path: str) -> float:
        """Probability that the URL should be blocked."""
        at = features(host, path)
        return float(sigmoid(self.weights[at].sum() / max(1.0, len(at)) ** 0.5 + self.intercept))


def fit(labelled: DataFrame, max_labelled: int = MAX_LABELLED, epochs: int = 60, rate: float = 0.5, decay: float = 1e-4) -> UrlModel:
    """Logistic regression on ``labelled`` (``url``, ``blocked`` 0 or 1), a small table.

    Rows are taken in the order of a hash of their url, up to ``max_labelled``;
    null urls and labels are left out. Without both labels, every URL scores
    by the share of blocked ones.
    """
    rows = labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("int")).distinct().orderBy(F.xxhash64("url"), "url", "blocked").limit(max_labelled).collect()
    y = np.array([r[1] for r in rows], float)
    x = [features(*split_url(r[0])) for r in rows]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = UrlModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    if 0 < y.sum() < len(y):
        for epoch in range(epochs):
            step = rate / (1 + 0.1 * epoch)
            for at, label in zip(x, y, strict=True):
                size = max(1.0, len(at)) ** 0.5
                error = float(sigmoid(model.weights[at].sum() / size + model.intercept)) - label
                model.weights[at] -= step * (error / size + decay * model.weights[at])
                model.intercept -= 0.1 * step * error
    return model


def judge(pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` of every row.

    The longest fitting rule decides. Where none fits, ``rule`` is null and the
    URL is blocked if it scores ``threshold`` or more. A null or malformed url
    has an empty host and path, and is judged like any other.
    """
    shared = pages.sparkSession.sparkContext.broadcast((rules, model))
    fields = "page_id long, host string, path string, rule string, score double, verdict string"
    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, model = shared.value
        for batch in batches:
            found = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule, verdict = rules.match(host, path)
                score = model.score(host, path)
                found.append((host, path, rule, score, verdict or (BLOCK if score >= threshold else ALLOW)))
            columns = zip(*found, strict=True) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *(pa.array(c, f.type) for c, f in zip(columns, [*schema][1:], strict=True))], schema=schema)

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url")).mapInArrow(run, fields)
