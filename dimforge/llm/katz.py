"""Scores texts with a Katz backoff model over word pairs, learned from the corpus itself.

The probability of a word after another is its Good-Turing discounted share of
what followed that word in training. What the discounts leave over goes to the
words that never followed it, in proportion to their own frequency; that backoff
weight makes the probabilities after every word sum to one.

Texts are worked on in slices. A slice sends each of its pairs once, with its
count there, to the part that holds the counts of the pair's word, and gets the
totals back. So the data sent follows the different pairs of each slice. Very
frequent words are counted first, and their pairs are spread over all parts.
Only what needs numbers from all parts, the backoff weight of the word before an
unseen pair, is joined afterwards.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.batches import arrow_schema, pack_table, slices_of, unpack_table

#: What stands before the first word of a text and after its last.
START, END = np.uint64(1), np.uint64(2)
#: Good-Turing estimates are used up to this count; higher counts keep the share that it keeps.
RELIABLE = 5
SMOOTHING = 0.1
#: Text that one part's tables hold the counts of, and that one step works on.
TEXT_BYTES_A_PART = 8_000_000
TEXT_BYTES_A_STEP = 8_000_000
#: Words that make up at least one in this many tokens are counted first. Up to twice as many can be found, and have short codes.
FREQUENT_SHARE, OTHER = 30_000, np.uint16(2**16 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_DOCUMENT, _CONTEXT, _UNSEEN, _TOTALS = range(4)
#: What slices and parts send: pairs to count, a slice's texts, counts of its pairs, contexts and totals of a part.
_MESSAGE = "to long, sender long, kind int, packed array<binary>"
_ASKED, _TEXTS, _COUNTED, _CONTEXTS, _PART_TOTALS = range(5)


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before * _MIX) ^ (word + (before >> np.uint64(29)))
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as 64-bit hashes, each text followed by END, and the row of each.

    Words are lower-cased (A to Z) and stand between spaces and the characters 9 to 13.
    """
    words = [(text or "").encode().lower().split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    coded = pa.array(itertools.chain.from_iterable(words), pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    ends = np.cumsum(sizes + 1) - 1
    found = np.full(int(sizes.sum()) + len(words), END)
    inner = np.ones(len(found), bool)
    inner[ends] = False
    found[inner] = hashes[coded.indices.to_numpy()]
    return found, np.repeat(np.arange(len(words)), sizes + 1)


def words_before(words: np.ndarray) -> np.ndarray:
    before = np.roll(words, 1)
    before[np.roll(words == END, 1)] = START
    return before


@dataclass
class Frequent:
    """Words too frequent for one part, by ascending hash, with their counts in training."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int = 0


def _look_up(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and their counts."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, counts[at]


def _find_frequent(rows: DataFrame, share: int) -> Frequent:
    """The words that make up at least one in ``share`` of all tokens, counted exactly.

    The batches in which such a word falls below half that share hold less than
    half of it. So the first pass sends only words above half the share of their
    batch, and at most ``2 * share`` can reach that bound in total.
    """
    fields = "kind int, word long, n long"
    schema = arrow_schema(fields)
    words_kind, tokens_kind = range(2)

    def table(kind: int, n: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind, np.int32)), pa.array(words.view(np.int64)), pa.array(n)], schema=schema)

    def total(kind: int, n: int) -> pa.RecordBatch:
        return table(kind, np.array([n]), np.zeros(1, np.uint64))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in itertools.chain.from_iterable(slices_of(b, TEXT_BYTES_A_STEP) for b in batches):
            words, _ = tokens(batch.column("text").to_pylist())
            found, n = np.unique(words, return_counts=True)
            often = n >= len(words) / (2 * share)
            yield table(words_kind, n[often], found[often])
            yield total(tokens_kind, len(words))

    def largest(found: DataFrame) -> list[np.ndarray]:
        totals = found.groupBy("kind", "word").agg(F.sum("n").alias("n"))
        return [c.to_numpy() for c in totals.orderBy(F.desc("n")).limit(2 * share + 2).toArrow().columns]

    kind, word, n = largest(rows.select("text").mapInArrow(candidates, fields))
    often = (kind == words_kind) & (n >= n[kind == tokens_kind].sum() / (2 * share))
    words = np.sort(word[often].view(np.uint64))
    shared = rows.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in itertools.chain.from_iterable(slices_of(b, TEXT_BYTES_A_STEP) for b in batches):
            held, _ = tokens(batch.column("text").to_pylist())
            yield total(tokens_kind, len(held))
            found, n = np.unique(held[np.isin(held, shared.value)], return_counts=True)
            yield table(words_kind, n, found)

    kind, word, n = largest(rows.where("learn").select("text").mapInArrow(count, fields))
    counted = dict(zip(word[kind == words_kind].view(np.uint64).tolist(), n[kind == words_kind].tolist(), strict=True))
    counts = np.array([counted.get(w, 0) for w in words.tolist()], np.int64)
    return Frequent(words, counts, int(n[kind == tokens_kind].sum()))


def _with_rows(documents: DataFrame, learn: Column) -> DataFrame:
    """Text, id, whether to learn from it, and a number that tells rows of the same id apart."""
    return documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text").cast("string").alias("text"),
    )


def _contexts(before: np.ndarray, pair_counts: np.ndarray, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word before seen pairs: how often pairs of each count follow it, and how often the words after it occur at all."""
    found, at = np.unique(before, return_inverse=True)
    sums = np.zeros((len(found), RELIABLE + 1))
    np.add.at(sums, (at, np.minimum(pair_counts, RELIABLE) - 1), pair_counts)
    np.add.at(sums, (at, RELIABLE), word_counts)
    return found, sums


def _counts_of_counts(pair_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """How many pairs occur once, twice and so on up to RELIABLE + 1 times, how many words occur once, and how many at all."""
    pairs = np.bincount(np.minimum(pair_counts, RELIABLE + 2), minlength=RELIABLE + 3)[1 : RELIABLE + 2]
    return np.array([*pairs, (word_counts == 1).sum(), (word_counts > 0).sum()], float)


def _small(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, after that number of bytes."""
    fitting = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return bytes([fitting.itemsize]) + fitting.tobytes()


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed[1:], f"u{packed[0]}").astype(np.int64)


def _coded(words: np.ndarray, frequent: Frequent) -> list[bytes]:
    """A short code for each word, and the hashes of those that aren't frequent."""
    known, _ = _look_up(frequent.words, frequent.counts, words)
    return [np.where(known, np.searchsorted(frequent.words, words), OTHER).astype(np.uint16).tobytes(), words[~known].tobytes()]


def _decoded(codes: bytes, others: bytes, frequent: Frequent) -> np.ndarray:
    code = np.frombuffer(codes, np.uint16)
    words = np.empty(len(code), np.uint64)
    words[code == OTHER] = np.frombuffer(others, np.uint64)
    words[code != OTHER] = frequent.words[code[code != OTHER]]
    return words


def _ask(texts: pa.RecordBatch, frequent: Frequent, parts: int) -> Iterator[tuple]:
    """Messages of one slice: its pairs for the parts that count them, and which of them each text holds."""
    word, of_text = tokens(texts.column("text").to_pylist())
    before = words_before(word)
    pairs, at, of_pair = np.unique(pair_key(before, word), return_index=True, return_inverse=True)
    n = np.bincount(of_pair, texts.column("learn").to_numpy(zero_copy_only=False)[of_text], len(pairs)).astype(np.int64)
    word, before = word[at], before[at]
    spread, _ = _look_up(frequent.words, frequent.counts, word)
    part = np.where(spread, pairs, word) % np.uint64(parts)
    order = np.lexsort((before, word, part))
    sender = texts.column("row")[0].as_py()
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(ends)).tolist():
        mine = order[ends[i] : ends[i + 1]]
        yield i, sender, _ASKED, [*_coded(word[mine], frequent), *_coded(before[mine], frequent), _small(n[mine])]
    place = np.empty(len(pairs), np.int64)
    place[order] = np.arange(len(pairs))
    # steps between sorted places are small, and their higher bytes nearly always zero
    steps = np.diff(np.sort(of_text * len(pairs) + place[of_pair]), prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4)
    held = pa.table({f"byte{i}": np.ascontiguousarray(steps[:, i]) for i in range(4)})
    yield sender % parts, sender, _TEXTS, [pack_table(held), pack_table(pa.Table.from_batches([texts.select(["row", "doc_id"])]))]


def _count_part(messages: list[tuple], frequent: Frequent, part: int, parts: int) -> Iterator[tuple]:
    """Count all pairs whose words belong to one part; tell each slice the counts of its pairs, and others the contexts."""
    asked = [(sender, packed) for sender, kind, packed in messages if kind == _ASKED]
    yield from ((sender, part, kind, packed) for sender, kind, packed in messages if kind == _TEXTS)
    if not asked:
        return
    word, before = (_decoded(*(b"".join(packed[i] for _, packed in asked) for i in at), frequent) for at in ((0, 1), (2, 3)))
    sizes = [len(packed[0]) // 2 for _, packed in asked]
    n = np.concatenate([_numbers(packed[4]) for _, packed in asked])
    pairs, first, of_pair = np.unique(pair_key(before, word), return_index=True, return_inverse=True)
    pair_counts = np.bincount(of_pair, n, len(pairs)).astype(np.int64)
    words, of_word = np.unique(word[first], return_inverse=True)
    # a frequent word's pairs are spread over parts; it is counted once, elsewhere
    spread, known = _look_up(frequent.words, frequent.counts, words)
    word_counts = np.where(spread, known, np.bincount(of_word, pair_counts, len(words)).astype(np.int64))

    end = 0
    for size, (sender, _) in zip(sizes, asked, strict=True):
        start, end = end, end + size
        mine = of_pair[start:end]
        yield sender, part, _COUNTED, [_small(pair_counts[mine]), _small(word_counts[of_word[mine]]), before[start:end][pair_counts[mine] == 0].tobytes()]

    seen = pair_counts > 0
    contexts, sums = _contexts(before[first[seen]], pair_counts[seen], word_counts[of_word[seen]])
    to = contexts % np.uint64(parts)
    order = np.argsort(to, kind="stable")
    ends = np.searchsorted(to[order], np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(ends)).tolist():
        mine = order[ends[i] : ends[i + 1]]
        yield -1 - i, part, _CONTEXTS, [*_coded(contexts[mine], frequent), *map(_small, sums[mine].T)]
    yield -1 - part, part, _PART_TOTALS, [_counts_of_counts(pair_counts[seen], word_counts[~spread]).tobytes()]


def _sum_contexts(messages: list[tuple], frequent: Frequent) -> Iterator[tuple]:
    """(kind, key, row, doc_id, numbers) of contexts, from the sums of all parts, and of each part's totals."""
    found = [packed for _, kind, packed in messages if kind == _CONTEXTS]
    if found:
        keys, at = np.unique(_decoded(*(b"".join(packed[i] for packed in found) for i in range(2)), frequent), return_inverse=True)
        columns = [np.concatenate([_numbers(packed[i]) for packed in found]) for i in range(2, RELIABLE + 3)]
        nothing = np.zeros(len(keys), np.int64)
        yield _CONTEXT, keys.view(np.int64), nothing, nothing, np.stack([np.bincount(at, c, len(keys)) for c in columns], 1)
    for _, kind, packed in messages:
        if kind == _PART_TOTALS:
            yield _TOTALS, *[np.zeros(1, np.int64)] * 3, np.frombuffer(packed[0])[None]


def _score_slice(messages: list[tuple], _: Frequent) -> Iterator[tuple]:
    """(kind, key, row, doc_id, numbers) of a slice's texts, and of the words before pairs that training lacks."""
    held, texts = next([unpack_table(p) for p in packed] for _, kind, packed in messages if kind == _TEXTS)
    row, doc_id = texts.column("row").to_numpy(), texts.column("doc_id").combine_chunks()
    # in the order in which the slice dealt its pairs to the parts
    counted = [packed for _, kind, packed in sorted(messages, key=lambda m: m[0]) if kind == _COUNTED]
    in_pair, in_word = (np.concatenate([_numbers(packed[i]) for packed in counted]) for i in range(2))
    steps = np.stack([c.to_numpy() for c in held.columns], 1).view("<u4").ravel()
    of_text, of_pair = np.divmod(np.cumsum(steps, dtype=np.int64), len(in_pair))

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(of_text, values[of_pair], len(row))

    seen, known = in_pair > 0, in_word > 0
    numbers = [
        np.bincount(of_text, minlength=len(row)), total(known), total(np.log10(in_word + SMOOTHING)),
        # a word's own count is what the word after it is a share of; that of END is what first words are a share of
        total(np.where(seen, np.log10(np.maximum(in_pair, 1)) - np.log10(np.maximum(in_word, 1)), 0)),
        *[total(np.minimum(in_pair, RELIABLE) == r) for r in range(1, RELIABLE + 1)],
        total(~seen & known), total(~seen & ~known),
    ]
    yield _DOCUMENT, np.zeros(len(row), np.int64), row, doc_id, np.stack(numbers, 1)

    before, at = np.unique(np.frombuffer(b"".join(packed[2] for packed in counted), np.int64), return_inverse=True)
    of_before = np.zeros(len(seen), np.int64)
    of_before[~seen] = at
    unseen = ~seen[of_pair]
    found, n = np.unique(of_text[unseen] * len(before) + of_before[of_pair[unseen]], return_counts=True)
    text, which = np.divmod(found, max(len(before), 1))
    yield _UNSEEN, before[which], row[text], doc_id.take(pa.array(text)), n[:, None]


def discounts(pairs_seen: np.ndarray) -> np.ndarray:
    """The share of its count that a pair keeps, for counts from 1 to RELIABLE, from how many pairs have each count.

    Where Good and Turing's estimate is no proper share, because too few pairs
    have the count or the next one, the pair loses half an occurrence.
    """
    kept = []
    for r in range(1, RELIABLE + 1):
        share = (r + 1) * pairs_seen[r] / (r * pairs_seen[r - 1]) if pairs_seen[r - 1] else 0
        kept.append(share if 0 < share < 1 else (r - 0.5) / r)
    return np.array(kept)


def _each(first: int, count: int) -> list[Column]:
    return [F.col("numbers")[i].alias(f"n{i}") for i in range(first, first + count)]


def _sums(first: int, count: int) -> list[Column]:
    return [F.sum(F.col("numbers")[i]).alias(f"n{i}") for i in range(first, first + count)]


def score_documents(documents: DataFrame, learn: Column, folder: str, bytes_a_part: int = TEXT_BYTES_A_PART) -> DataFrame:
    """The log10 probability of every text under a model of the rows where ``learn`` is true.

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (a smoothed word
    model without context) and ``score``. A null or empty text is its end alone.
    Every row gives a row, also rows with the same id. The counts of each part
    are written to ``folder``.
    """
    spark = documents.sparkSession
    rows = _with_rows(documents, learn)
    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = max(1, math.ceil(size / bytes_a_part))
    frequent = _find_frequent(rows, FREQUENT_SHARE)
    shared = spark.sparkContext.broadcast(frequent)
    message = arrow_schema(_MESSAGE)

    def sent(messages: Iterator[tuple]) -> pa.Table:
        columns = zip(*messages, strict=True)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, message, strict=True)], schema=message)

    def received(group: pa.Table) -> list[tuple]:
        return [*zip(*(group.column(c).to_pylist() for c in ("sender", "kind", "packed")), strict=True)]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in itertools.chain.from_iterable(slices_of(b, TEXT_BYTES_A_STEP) for b in batches):
            yield from sent(_ask(batch, shared.value, parts)).to_batches()

    def count(group: pa.Table) -> pa.Table:
        return sent(_count_part(received(group), shared.value, group.column("to")[0].as_py(), parts))

    result = "kind int, key long, row long, doc_id long, numbers array<double>"
    result_schema = arrow_schema(result)

    def score(group: pa.Table) -> pa.Table:
        made = []
        of_slice = group.column("to")[0].as_py() >= 0
        for kind, key, row, doc_id, numbers in (_score_slice if of_slice else _sum_contexts)(received(group), shared.value):
            lists = pa.ListArray.from_arrays(np.arange(0, numbers.size + 1, numbers.shape[1], dtype=np.int32), pa.array(numbers.astype(float).ravel()))
            made.append(pa.Table.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key), pa.array(row), doc_id if isinstance(doc_id, pa.Array) else pa.array(doc_id), lists.cast(result_schema.field("numbers").type)], schema=result_schema))
        return pa.concat_tables(made)

    counted = rows.mapInArrow(ask, _MESSAGE).groupBy("to").applyInArrow(count, _MESSAGE)
    counted.groupBy("to").applyInArrow(score, result).write.partitionBy("kind").option("compression", "zstd").parquet(folder)
    return _assemble(spark, folder, frequent)


def _assemble(spark: SparkSession, folder: str, frequent: Frequent) -> DataFrame:
    """Put the parts' sums together, with discounts and backoff weights from all of them."""
    counted = spark.read.schema("key long, row long, doc_id long, numbers array<double>, kind int").parquet(folder)
    trained = max(frequent.tokens, 1)
    found = counted.where(F.col("kind") == _TOTALS).agg(*_sums(0, RELIABLE + 3)).first()
    totals = np.array([n or 0 for n in found]) + _counts_of_counts(np.zeros(0, np.int64), frequent.counts)
    kept, distinct = discounts(totals[: RELIABLE + 1]), totals[-1]
    # Turing's estimate of how often a word is new, kept off 0 and 1
    new = (totals[-2] + 1) / (trained + 2)

    contexts = counted.where(F.col("kind") == _CONTEXT).select("key", *_each(0, RELIABLE + 1))
    follows = sum((F.col(f"n{i}") for i in range(RELIABLE)), F.lit(0.0))
    keeps = sum((F.col(f"n{i}") * float(kept[i]) for i in range(RELIABLE)), F.lit(0.0))
    left_over = (1 - keeps / follows) / (1 - F.col(f"n{RELIABLE}") * ((1 - new) / trained))
    weights = contexts.select("key", (F.log10(left_over) + F.log10(follows)).alias("weight"))

    unseen = counted.where(F.col("kind") == _UNSEEN).select("key", "row", *_each(0, 1))
    backed_off = unseen.join(weights, "key").groupBy("row").agg(F.sum(F.col("n0") * F.col("weight")).alias("backed_off"))
    total = counted.where(F.col("kind") == _DOCUMENT).select("row", "doc_id", *_each(0, RELIABLE + 6)).join(backed_off, "row", "left")
    factors = [*np.log10(kept), math.log10((1 - new) / trained), math.log10(new)]
    score = F.col("n3") + F.coalesce("backed_off", F.lit(0.0)) + sum((F.col(f"n{4 + i}") * float(f) for i, f in enumerate(factors)), F.lit(0.0))
    return total.select(
        "doc_id", F.col("n0").cast("long").alias("n_tokens"), F.col("n1").cast("long").alias("n_known"), F.lit(frequent.tokens).cast("long").alias("train_tokens"),
        (F.col("n2") - F.col("n0") * math.log10(frequent.tokens + SMOOTHING * (distinct + 1))).alias("base_score"), score.alias("score"),
    )
