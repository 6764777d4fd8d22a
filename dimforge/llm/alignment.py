"""Alignment of two tokenizers over a corpus: which tokens of one cover bytes of which tokens of the other.

A batch of documents stays in Arrow from its token ids on. Lists are flattened
with the indices of their documents, byte lengths are summed up within each
document, and a hash join on document and end offset puts both tokenizers'
boundaries into one sequence. Each stretch between two boundaries lies in one
token of either side, so it is one link. Counts of linked ids are made per
batch and merged by Spark; each batch then gets back the counts of its own ids.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.batches import arrow_schema, pack_table, slices_of, unpack_table
from dimforge.llm.packing import encoding

TEXT_BYTES_A_BATCH = 4_000_000
#: A document and a byte offset in one number; a batch holds less than a terabyte.
_OFFSET_BITS = 40
_NUMBERS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_RESULT = pa.schema([*((name, pa.int64()) for name in _NUMBERS), ("groups_sha256", pa.string())])


#: No token reaches over a space that follows something else, so text is cut there and each word is encoded once a batch.
_WORD_ENDS = re.compile(r"(?<=\S)(?= +[^ ])")


@dataclass
class Tokenizer:
    """``encode`` gives the token ids of words that start with a space; ``pieces`` the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]

    @functools.cached_property
    def lengths(self) -> pa.Array:
        return pa.array([len(p) for p in self.pieces], pa.int64())


@functools.lru_cache(maxsize=4)
def byte_pairs(ranks: bytes) -> Tokenizer:
    """The byte-level tokenizer of a rank file; the names of special tokens are plain text."""
    found = encoding(ranks)
    pieces = [found.decode_single_token_bytes(i) for i in range(found.n_vocab)]
    return Tokenizer(lambda words: [found.encode_ordinary(w) for w in words], pieces)


@functools.lru_cache(maxsize=4)
def sentence_pieces(model: bytes) -> Tokenizer:
    """The tokenizer of a sentencepiece model that puts a space before each text and has it only at the start of pieces."""
    found = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [found.id_to_piece(i) for i in range(found.get_piece_size())]
    if any("▁" in n.lstrip("▁") for n in names):
        raise ValueError("the model has pieces that reach over the end of a word")
    pieces = [bytes([int(n[3:5], 16)]) if found.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Tokenizer(lambda words: found.encode([w[1:] for w in words], num_threads=1), pieces)


def token_lists(texts: list[str | None], sides: tuple[Tokenizer, ...]) -> list[pa.ListArray]:
    """Every text's token ids by each tokenizer, with a space before it.

    There are none for a text that is null, empty or not given back byte by byte by both.
    """
    words = [_WORD_ENDS.split(" " + text) if text else [] for text in texts]
    coded = pa.array(itertools.chain.from_iterable(words), pa.string()).dictionary_encode()
    once, at = coded.dictionary.to_pylist(), coded.indices
    encoded = [side.encode(once) for side in sides]
    lossy = {w for side, ids in zip(sides, encoded, strict=True) for w, i in zip(once, ids, strict=True) if b"".join(map(side.pieces.__getitem__, i)) != w.encode()}
    if lossy:
        return token_lists([None if lossy.intersection(w) else text for text, w in zip(texts, words, strict=True)], sides)
    first = np.cumsum([0, *map(len, words)])
    found = []
    for ids in encoded:
        ids = pa.array(ids, pa.list_(pa.int64()))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).take(at).to_numpy(zero_copy_only=False))])
        found.append(pa.ListArray.from_arrays(ends[first].astype(np.int32), pc.list_flatten(ids.take(at))))
    return found


def _ends(lists: pa.ListArray, lengths: pa.Array, name: str) -> pa.Table:
    """Every token with its document and the byte offset in it at which the token ends, as one key ``at``."""
    ids, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    total = pc.cumulative_sum(pc.take(lengths, ids))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(lists.offsets.slice(0, len(lists)))
    at = pc.add(pc.shift_left(parent.cast(pa.int64()), _OFFSET_BITS), pc.subtract(total, before.take(parent)))
    return pa.table({"at": at, name: ids})


def links(a_ids: pa.ListArray, b_ids: pa.ListArray, a_lengths: pa.Array, b_lengths: pa.Array) -> pa.Table:
    """All pairs of tokens that share bytes, in text order: ``doc`` (row), ids ``a`` and ``b``.

    ``a_ends`` and ``b_ends`` tell whether a token of that side ends with the
    shared bytes; where both do, a group of tokens ends.
    """
    both = _ends(a_ids, a_lengths, "a").join(_ends(b_ids, b_lengths, "b"), "at", join_type="full outer", use_threads=False).sort_by("at").combine_chunks()
    a, b = both.column("a"), both.column("b")
    return pa.table({
        "doc": pc.shift_right(both.column("at"), _OFFSET_BITS), "a": pc.fill_null_backward(a), "b": pc.fill_null_backward(b),
        "a_ends": pc.is_valid(a), "b_ends": pc.is_valid(b),
    })


@functools.lru_cache(maxsize=4)
def _written_ids(n_a: int, n_b: int) -> pa.Array:
    """Decimal ids as they stand in a description of groups: within and at the end of either side."""
    return pa.array([f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)], pa.large_string())


def describe_groups(linked: pa.Table, documents: int, n_a: int, n_b: int) -> list[bytes]:
    """For every document its groups, such as ``a1,a2|b1;a3|b2,b3``."""
    doc, a, b, a_ends, b_ends = (c.to_numpy() for c in linked.columns)
    closes = a_ends & b_ends
    group = np.cumsum(closes) - closes
    at_a, at_b, groups = np.flatnonzero(a_ends), np.flatnonzero(b_ends), int(closes.sum())
    in_a, in_b = np.bincount(group[at_a], minlength=groups), np.bincount(group[at_b], minlength=groups)
    # a group's tokens of the first side stand before those of the second
    place_a = np.arange(len(at_a)) + (np.cumsum(in_b) - in_b)[group[at_a]]
    place_b = np.arange(len(at_b)) + np.cumsum(in_a)[group[at_b]]
    code = np.empty(len(at_a) + len(at_b), np.int64)
    code[place_a] = a[at_a] + n_a * closes_side(group[at_a])
    code[place_b] = b[at_b] + 2 * n_a + n_b * closes_side(group[at_b])
    sizes = np.bincount(doc[at_a], minlength=documents) + np.bincount(doc[at_b], minlength=documents)
    written = _written_ids(n_a, n_b).take(pa.array(code))
    # the ids of a document lie next to each other in the array's own buffers
    _, starts, text = written.buffers()
    ends = np.frombuffer(starts, np.int64)[np.concatenate([[0], np.cumsum(sizes)])] if len(written) else np.zeros(documents + 1, np.int64)
    return [bytes(text[start : end - 1]) if end > start else b"" for start, end in itertools.pairwise(ends.tolist())]


def closes_side(group: np.ndarray) -> np.ndarray:
    """Which of one side's tokens are the last of their group."""
    return np.append(group[1:] != group[:-1], True) if len(group) else np.zeros(0, bool)


def _align_batch(doc_ids: pa.Array, texts: list[str | None], a: Tokenizer, b: Tokenizer) -> tuple[pa.Table, pa.Table]:
    """The batch's documents with their linked id pairs, and in how many of its documents each pair is linked."""
    one, two = token_lists(texts, (a, b))
    linked = links(one, two, a.lengths, b.lengths)
    n, doc = len(texts), linked.column("doc").to_numpy()
    described = describe_groups(linked, n, len(a.pieces), len(b.pieces))
    pair = pc.add(pc.multiply(linked.column("a"), len(b.pieces)), linked.column("b"))
    in_document = pa.table({"doc": linked.column("doc"), "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    pairs = in_document.group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair").rename_columns(["pair", "documents"])
    in_document = in_document.append_column("at", pc.index_in(in_document.column("pair"), pairs.column("pair"))).sort_by([("doc", "ascending"), ("at", "ascending")])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(in_document.column("doc").to_numpy(), minlength=n))]).astype(np.int32)
    closes = linked.column("a_ends").to_numpy() & linked.column("b_ends").to_numpy()

    def lists(values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))

    documents = pa.table({
        "doc_id": doc_ids, "n_a": pc.list_value_length(one).cast(pa.int64()), "n_b": pc.list_value_length(two).cast(pa.int64()),
        "n_groups": np.bincount(doc[closes], minlength=n).astype(np.int64),
        "groups_sha256": [hashlib.sha256(text).hexdigest() if text else "" for text in described],
        # steps between the places of a document's pairs are small numbers, which compress well
        "step": lists(np.diff(in_document.column("at").to_numpy(), prepend=0)), "times": lists(in_document.column("count_all").to_numpy()),
    })
    return documents, pairs


def _count_links(state: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of one batch with sums over their links, from the corpus-wide counts of the batch's pairs."""
    known = known.sort_by("pair")
    counts, best = known.column("count").to_numpy(), known.column("best").to_numpy()
    parts = []
    for packed in state.column("state").to_pylist():
        documents = unpack_table(packed).combine_chunks()
        steps, times = documents.column("step").combine_chunks(), documents.column("times").combine_chunks()
        doc, at, n = pc.list_parent_indices(steps).to_numpy(), np.cumsum(pc.list_flatten(steps).to_numpy().astype(np.int64)), len(documents)
        times = pc.list_flatten(times).to_numpy().astype(np.int64)

        def total(values: np.ndarray, doc: np.ndarray = doc, n: int = n) -> np.ndarray:
            sums = np.zeros(n, np.int64)
            np.add.at(sums, doc, values)
            return sums

        sums = {"n_links": total(times), "n_best": total(times * best[at]), "count_sum": total(times * counts[at])} if len(at) else dict.fromkeys(("n_links", "n_best", "count_sum"), np.zeros(n, np.int64))
        parts.append(pa.table({f.name: sums[f.name] if f.name in sums else documents.column(f.name) for f in _RESULT}, schema=_RESULT))
    return pa.concat_tables(parts) if parts else _RESULT.empty_table()


def align(documents: DataFrame, ranks: bytes, model: bytes, folder: str) -> DataFrame:
    """Per document how the tokens of a byte-level rank file (A) and of a sentencepiece model (B) align.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between common
    ends, ``n_links`` the pairs of tokens that share bytes. A pair of ids counts
    as many documents as hold it linked; ``count_sum`` adds that up over links,
    and ``n_best`` counts the links whose pair is the most frequent of its A id,
    ties included. A text that is null, empty or not given back byte by byte has
    no tokens, zeros and an empty ``groups_sha256``. Every row gives a row.

    Batches and the counts of their pairs are written to ``folder``.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((ranks, model))
    fields = "batch long, pair long, documents long, state binary"
    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_pairs(shared.value[0]), sentence_pieces(shared.value[1])
        number = itertools.count(TaskContext.get().partitionId() << 32)
        for whole in batches:
            for part in slices_of(whole, TEXT_BYTES_A_BATCH):
                aligned, pairs = _align_batch(part.column("doc_id"), part.column("text").to_pylist(), a, b)
                batch, n = next(number), len(pairs)
                nothing = pa.nulls(1, pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([batch]), nothing, nothing, pa.array([pack_table(aligned)])], schema=schema)
                if n:
                    columns = [c.combine_chunks().cast(pa.int64()) for c in pairs.columns]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(n, batch)), *columns, pa.nulls(n, pa.binary())], schema=schema)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(run, fields).write.option("compression", "zstd").parquet(folder)
    pairs = spark.read.schema(fields).parquet(folder).where("pair is not null").select("batch", "pair", "documents")
    of_a = F.expr(f"pair div {len(sentence_pieces(model).pieces)}")
    counted = pairs.groupBy("pair").agg(F.sum("documents").alias("count"))
    known = counted.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(of_a)))
    replies = pairs.join(known, "pair").select("batch", "pair", "count", "best")
    states = spark.read.schema(fields).parquet(folder).where("state is not null").select("batch", "state")
    return states.groupBy("batch").cogroup(replies.groupBy("batch")).applyInArrow(_count_links, ", ".join([*(f"{name} long" for name in _NUMBERS), "groups_sha256 string"]))
