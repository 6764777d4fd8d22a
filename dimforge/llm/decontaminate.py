"""Benchmark passages in training documents, found by a prefix-filtered containment join.

An item leaks where a window of its consecutive words occurs in a document.
Containment must be complete, so a window occurs only where each of its
shingles does, and one shingle per window, the rarest in the corpus, is prefix
enough. A document's shingles are looked up among these prefixes; the
shingle's place in the window gives the place the window would start in the
document, windows that would pass either end are discarded, and the rest are
compared word for word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.batches import gather, keep_rows, score_texts
from dimforge.sources.tables import checkpoint_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Benchmark characters that are matched in one pass; a larger benchmark takes several.
BLOCK_CHARACTERS = 50_000_000

_KEPT = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
#: Lower-cases A-Z and turns every other ASCII byte that is not a digit or letter into a space.
_FOLD = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c in _KEPT else 0x20 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII digits and letters, A-Z as a-z, and of all characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def windows_of(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    """Every window of ``size`` consecutive words; fewer words, but not none, are one window."""
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def shingles_of(words: list[bytes] | tuple[bytes, ...], size: int) -> list[bytes]:
    """Word runs of ``size``, joined by spaces; fewer words are one run."""
    return [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]


@dataclass
class WindowIndex:
    """Windows of benchmark items, reached through their prefix shingles.

    ``starts``: the first words of prefixes and their lengths in words.
    ``places``: for a prefix, each (words before it, words in the window).
    """

    items: dict[bytes, set[str]]  # empty for a window whose items have no id
    starts: dict[bytes, tuple[int, ...]]
    places: dict[bytes, set[tuple[int, int]]]

    def find(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Places of all words inside any occurring window, and the ids of the windows' items."""
        spans, found, starts = set(), set(), self.starts
        for at in [i for i, w in enumerate(words) if w in starts]:
            for size in starts[words[at]]:
                for before, length in self.places.get(b" ".join(words[at : at + size]), ()):
                    first = at - before
                    if first >= 0 and first + length <= len(words):
                        ids = self.items.get(b" ".join(words[first : first + length]))
                        if ids is not None:
                            spans.add((first, first + length))
                            found |= ids
        return sorted({i for first, end in spans for i in range(first, end)}), found


def _count_shingles(documents: DataFrame, wanted: set[bytes]) -> Counter:
    """Occurrences in all documents of the benchmark's own shingles."""
    starts: dict[bytes, set[int]] = defaultdict(set)
    for shingle in wanted:
        parts = shingle.split()
        starts[parts[0]].add(len(parts))
    shared = documents.sparkSession.sparkContext.broadcast((wanted, dict(starts)))

    def count(parts: Iterator[list[tuple]]) -> Iterator[list[dict]]:
        known, first = shared.value
        found: Counter = Counter()
        for rows in parts:
            for (text,) in rows:
                words = words_of(text)
                found.update(s for i, w in enumerate(words) if w in first for n in first[w] if (s := b" ".join(words[i : i + n])) in known)
        yield [{"shingle": s, "n": n} for s, n in found.items()]

    counted = gather(documents.select("text"), count, "shingle binary, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return Counter({bytes(r.shingle): r.n for r in counted.collect()})


def build_index(documents: DataFrame, items: list[tuple[str | None, str]], window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS) -> WindowIndex:
    """Index (item id, text) pairs, with shingles ordered by their rarity in ``documents``."""
    owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item, text in items:
        for window in windows_of(words_of(text), window_words):
            owners[window].update(() if item is None else (item,))
    frequency = _count_shingles(documents, {s for w in owners for s in shingles_of(w, shingle_words)})
    places, starts = defaultdict(set), defaultdict(set)
    for window in owners:
        prefix, before = min((frequency[s], s, i) for i, s in enumerate(shingles_of(window, shingle_words)))[1:]
        places[prefix].add((before, len(window)))
        starts[window[before]].add(min(shingle_words, len(window)))
    return WindowIndex({b" ".join(w): ids for w, ids in owners.items()}, {w: tuple(n) for w, n in starts.items()}, dict(places))


def benchmark_blocks(benchmark: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> Iterator[list[tuple[str | None, str]]]:
    """The items (``item_id``, ``text``) in blocks of bounded size, one at a time; rows without text have no windows."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= block_characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a benchmark window) and the sorted ``item_ids``.

    A null text has no words; repeated items and documents do no harm. A
    benchmark within ``block_characters`` is matched in one pass. A larger one
    takes a pass for each block over a checkpoint of the documents, and the
    passes' findings are put together by row.
    """
    share = documents.sparkSession.sparkContext.broadcast
    blocks = benchmark_blocks(benchmark, block_characters)
    first, second = next(blocks, []), next(blocks, None)
    index = share(build_index(documents, first, window_words))
    if second is None:

        found = score_texts(documents, _places(index), "n_words long, places array<int>, item_ids array<string>")
        return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_hit"), "item_ids")
    checkpoint_dir(documents.sparkSession)
    rows = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = None
    for block in (first, second, *blocks):
        index = share(build_index(rows, block, window_words))
        part = score_texts(rows, _places(index), "n_words long, places array<int>, item_ids array<string>", id_column="row")
        found = part if found is None else found.unionByName(part)
    merged = found.withColumnRenamed("doc_id", "row").groupBy("row").agg(
        F.first("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )
    return rows.select("doc_id", "row").join(merged, "row").drop("row")


def _places(index: Broadcast) -> Callable[[list], dict[str, list]]:
    def compute(texts: list[str | None]) -> dict[str, list]:
        rows = [words_of(t) for t in texts]
        found = [index.value.find(words) for words in rows]
        return {"n_words": [*map(len, rows)], "places": [places for places, _ in found], "item_ids": [sorted(ids) for _, ids in found]}

    return compute


def drop_leaked(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """The rows of ``documents`` in which no benchmark window occurs, with all their columns."""
    checkpoint_dir(documents.sparkSession)
    for i, block in enumerate(benchmark_blocks(benchmark, block_characters)):
        rows = documents.checkpoint() if i else documents
        index = rows.sparkSession.sparkContext.broadcast(build_index(rows, block, window_words))
        documents = keep_rows(rows, lambda texts, index=index: [not index.value.find(words_of(t))[0] for t in texts])
    return documents
