"""Documents as token pieces, packed into training sequences of fixed length.

Pieces are dealt to tasks, and each packs its own by best-fit decreasing. A
lower bound from dual-feasible functions certifies a task's result where it
cannot be improved. Tasks with a gap between result and bound exchange the
pieces of their unfilled sequences and pack again, as long as that saves a
sequence. Only lengths matter here, so token ids never cross the network.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.batches import arrow_schema
from dimforge.llm.bins import best_fit_decreasing, lower_bound
from dimforge.sources.tables import checkpoint_dir

SEQUENCE_TOKENS = 1024
END_ID = 2
PIECES_PER_TASK = 50_000
#: The split of text before byte pairs merge, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encodings: dict[int, tiktoken.Encoding] = {}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file; "<|endoftext|>" in a text is its own token, after all ranks."""
    key = hash(ranks)
    if key not in _encodings:
        merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        _encodings[key] = tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={"<|endoftext|>": len(merges)})
    return _encodings[key]


def tokenize(documents: DataFrame, ranks: bytes, max_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Per piece of a document: ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` in tokens, and ``ids``.

    ``ids`` are unsigned 32-bit numbers, little end first. Every document ends
    with ``end_id``, so a null or empty text is that one token. A document of
    more than ``max_tokens`` is cut so that only its first piece is shorter.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    fields = "doc_id long, piece int, start long, length long, ids binary"
    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(shared.value).encode_to_numpy
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(at, 500)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4")
                    first = len(ids) % max_tokens or max_tokens
                    cuts = [0, *range(first, len(ids) + 1, max_tokens)]
                    rows += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, fields)


def _pack_once(pieces: DataFrame, capacity: int, turn: int) -> DataFrame:
    """Best-fit decreasing in every partition; ``open`` marks pieces that another turn may place better."""
    packed = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(False).alias("open"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [*batches]
        if not held:
            return
        table = pa.Table.from_batches(held)
        sizes = table.column("length").to_numpy()
        bins, offsets, count = best_fit_decreasing(sizes, capacity)
        gap = count > lower_bound(sizes, capacity)
        unfilled = np.bincount(bins, sizes, count)[bins] < capacity
        first = (turn << 54) + (TaskContext.get().partitionId() << 30)
        for name, values in (("sequence_id", bins + first), ("offset", offsets), ("open", unfilled & gap)):
            table = table.set_column(table.column_names.index(name), table.schema.field(name), pa.array(values))
        yield from table.to_batches()

    return packed.mapInArrow(run, packed.schema)


def _sequences(packed: DataFrame) -> int:
    return packed.select("sequence_id").distinct().count()


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed, without gaps.

    ``length`` must be between 1 and ``capacity``. All other columns pass
    through. A task holds the rows of about ``pieces_per_task`` pieces.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    done = []
    rest, placed = pieces, None
    turn = 0
    while True:
        tasks = max(1, round(rest.count() / pieces_per_task))
        again = _pack_once(rest.repartition(tasks), capacity, turn).checkpoint()
        if placed is not None and _sequences(again) >= _sequences(placed):
            done.append(placed)
            break
        done.append(again.where(~F.col("open")))
        placed = again.where("open")
        if placed.isEmpty() or tasks == 1:
            done.append(placed)
            break
        rest, turn = placed.drop("sequence_id", "offset", "open"), turn + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("open")
