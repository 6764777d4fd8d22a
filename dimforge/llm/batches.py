"""Arrow-batched steps over document tables.

Every step streams through a partition batch by batch, so its memory follows
the batch and not the table, and adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(fields: str) -> pa.Schema:
    """The Arrow form of columns declared in SQL DDL."""
    return to_arrow_schema(StructType.fromDDL(fields))


def score_texts(documents: DataFrame, compute: Callable[[list], dict[str, list]], fields: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and the columns ``compute`` returns for the texts of a batch.

    ``fields`` declares those columns in SQL DDL. Only the id and the text are
    read; other columns of ``documents`` never meet the result's names.
    """
    schema = arrow_schema(f"doc_id long, {fields}")
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = compute(batch.column("text").to_pylist())
            columns = [pa.array(found[f.name], f.type) for f in [*schema][1:]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], schema=schema)

    return rows.mapInArrow(run, f"doc_id long, {fields}")


def keep_rows(documents: DataFrame, keep: Callable[[list], list[bool]], text_column: str = "text") -> DataFrame:
    """The rows whose text ``keep`` accepts, with all their columns as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.filter(pa.array(keep(batch.column(text_column).to_pylist()), pa.bool_()))
            if kept.num_rows:
                yield kept

    return documents.mapInArrow(run, documents.schema)


def gather(texts: DataFrame, summarise: Callable[[Iterator[list[tuple]]], Iterator[list[dict[str, Any]]]], fields: str) -> DataFrame:
    """What ``summarise`` yields from the rows of each partition, as a table of ``fields``."""

    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (list(zip(*(c.to_pylist() for c in b.columns), strict=True)) for b in batches)
        for part in summarise(rows):
            if part:
                yield pa.RecordBatch.from_pylist(part, schema=schema)

    return texts.mapInArrow(run, fields)


def held_out(doc_id: Column | str, parts: int, part: int) -> Column:
    """Whether a document belongs to the evaluation part that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % parts == part, F.lit(False))


def slices_of(batch: pa.RecordBatch, most_bytes: int, text_column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most_bytes`` of text, so that a step's memory doesn't follow the length of texts."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def pack_table(table: pa.Table) -> bytes:
    """A table as one compressed value, so that many small numbers travel as a single row."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_table(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()
