"""SimHash near-duplicates, linked exactly through vantage-point trees.

Fingerprints of 64 bits are linked if they differ in at most ``max_bits``
bits. Two such fingerprints differ in at most ``max_bits // 2`` bits in one of
their halves, so one vantage-point tree over each half finds every pair. A
tree splits at a Hamming distance from a vantage point; by the triangle
inequality only fingerprints within the search radius of that distance can
have partners on the other side, and only these go to both sides.

Exact copies share a fingerprint and travel as one row. Inside a shard,
members of a found cluster are not compared with each other again, so a large
group of near copies costs about its size and yields one link for each member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.batches import arrow_schema
from dimforge.operators.components import connected_components
from dimforge.sources.tables import checkpoint_dir

SEED = 42
SHARD_ROWS = 2_000
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, repeats included.

    A-Z count as a-z, and ASCII white space parts words. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 50_000):
        ones += np.unpackbits(hashes[i : i + 50_000].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``id`` and ``bits``, the fingerprint as a signed long, of every row.

    ``id`` is the ``doc_id`` with a hash of the text, which tells rows that
    share a ``doc_id`` apart.
    """
    fields = "doc_id long, copy long, bits long"
    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), pa.array(bits.view(np.int64))], schema=schema)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, fields).select(F.struct("doc_id", "copy").alias("id"), "bits")


def _vantage(nodes: np.ndarray, half: int) -> np.ndarray:
    """A fixed pseudo-random 32-bit vantage point for each tree node."""
    x = (nodes.astype(np.uint64) * np.uint64(2) + np.uint64(half + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x >> np.uint64(32)


def shards(bits: np.ndarray, half: int, levels: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the leaves they belong to; a row near a boundary is in several leaves.

    Left of a split lie distances under 16 + radius, right those from 16 on,
    so two points within the radius always share a side.
    """
    values = (bits >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
    rows, nodes = np.arange(len(bits)), np.ones(len(bits), np.int64)
    for _ in range(levels):
        distance = np.bitwise_count(values[rows] ^ _vantage(nodes, half))
        left, right = distance < 16 + radius, distance >= 16
        rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([nodes[left] * 2, nodes[right] * 2 + 1])
    return rows, nodes


def cluster(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``bits`` that are reachable in steps of at most ``max_bits``.

    Clusters grow from a seed: each new member is compared with what no
    cluster has claimed yet. In a shard of usual size, fingerprints without
    any partner are sorted out first, many at a time.
    """
    rest, links = bits, []
    if len(bits) <= 4 * SHARD_ROWS:
        blocks = (np.bitwise_count(bits[i : i + 256, None] ^ bits) <= max_bits for i in range(0, len(bits), 256))
        rest = bits[np.concatenate([b.sum(axis=1) > 1 for b in blocks])] if len(bits) else bits
    while len(rest) > 1:
        seed, rest = rest[0], rest[1:]
        front, members = np.array([seed]), []
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for member in front:
                near |= np.bitwise_count(rest ^ member) <= max_bits
            front, rest = rest[near], rest[~near]
            members.append(front)
        found = np.concatenate(members) if members else rest[:0]
        if len(found):
            links.append((np.full(len(found), seed), found))
    if not links:
        return bits[:0], bits[:0]
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def fingerprint_links(distinct: DataFrame, max_bits: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (``src``, ``dst``) between the distinct fingerprints ``bits`` that connect all within ``max_bits``."""
    radius = max_bits // 2
    # a leaf holds over half of its parent's rows, as boundary rows go both ways
    levels = max(0, math.ceil(math.log(max(1, distinct.count() / shard_rows)) / math.log(1 / (0.5 + 0.07 * radius))))
    leaves = arrow_schema("half int, leaf long, bits long")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for half in (0, 1):
                rows, nodes = shards(bits, half, levels, radius)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), half, np.int32)), pa.array(nodes), pa.array(bits[rows].view(np.int64))], schema=leaves)

    links = arrow_schema("src long, dst long")

    def connect(leaf: pa.Table) -> pa.Table:
        a, b = cluster(np.sort(leaf.column("bits").to_numpy().view(np.uint64)), max_bits)
        return pa.Table.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema=links)

    return distinct.select("bits").mapInArrow(spread, "half int, leaf long, bits long").groupBy("half", "leaf").applyInArrow(connect, "src long, dst long").distinct()


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``id``, ``bits`` and ``first``, the smallest id of its component, of every row; null ids come last."""
    checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle_words).checkpoint()
    known = F.when(F.col("id.doc_id").isNotNull(), F.col("id"))
    distinct = marked.groupBy("bits").agg(F.min(known).alias("known"), F.min("id").alias("any"))
    roots = connected_components(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(roots, distinct["bits"] == roots["node"], "left").select("bits", "known", "any", F.coalesce("component", "bits").alias("component"))
    smallest = grouped.groupBy("component").agg(F.coalesce(F.min("known"), F.min("any")).alias("first"))
    return marked.join(grouped.join(smallest, "component").select("bits", "first"), "bits")


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    The component is the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``max_bits`` bits. Null, empty and white texts share
    fingerprint 0 and are linked like any others. A row without id has its
    component's, which is null if no row in it has an id; repeated rows are kept.
    """
    return _grouped(documents, shingle_words, max_bits).select(
        "id.doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The row with the smallest ``doc_id`` of every component, with all its columns; of repeated rows, one."""
    first = _grouped(documents, shingle_words, max_bits).select("first").distinct().select(F.col("first.doc_id").alias("first_id"), F.col("first.copy").alias("first_copy"))
    rows = documents.withColumn("_copy", F.xxhash64("text"))
    kept = rows.join(first, rows["doc_id"].eqNullSafe(first["first_id"]) & (rows["_copy"] == first["first_copy"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_copy"]).drop("_copy")
