"""Approximate nearest neighbours by inner product over sharded small-world graphs.

Vectors are dealt to a few shards by hash; each shard becomes one navigable
small-world graph, kept as flat arrays. A walk hardly takes longer in a larger
graph, so shards grow with the table up to what a task can hold. The task that
builds a graph also lets all queries walk it, a block at a time, so graphs are
never stored or sent, and the findings of all shards are merged. Exact copies of
a vector are one node that knows the smallest ids of its copies, so no graph
fills up with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.batches import arrow_schema
from dimforge.llm.graph import Graph
from dimforge.sources.tables import checkpoint_dir

SHARDS = 8
#: More vectors than this in a shard would outgrow a task, so the number of shards rises.
SHARD_ROWS = 65_536
BLOCK_QUERIES = 512
BEAM = 128


def usable(embedding: str) -> Column:
    """Neither null, empty nor zero, and without null, NaN or infinite components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(embedding).isNotNull() & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _matrix(rows: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.asarray(rows.combine_chunks().flatten()).astype(kind).reshape(len(rows), -1)


def distinct_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Each different ``embedding`` once, with the ``count`` smallest ``ids`` of its copies.

    A search for one fewer than ``count`` can return no others.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    return (
        vectors.groupBy("embedding", "vec_id").agg(F.lit(1).alias("one"))
        .withColumn("place", F.row_number().over(copies)).where(F.col("place") <= count)
        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .select("embedding", "ids", F.size("embedding").alias("dims"), F.xxhash64("embedding").alias("mixed"))
    )


def search_shard(nodes: pa.Table, wanted: pa.Table, count: int, beam: int, schema: pa.Schema) -> pa.Table:
    """The ``count`` best of a shard's vectors for each row of ``wanted``, over a graph of ``nodes`` that lives only here."""
    if not nodes.num_rows or not wanted.num_rows:
        return schema.empty_table()
    nodes = nodes.sort_by("mixed")
    points, ids = _matrix(nodes.column("embedding"), np.float64), nodes.column("ids").to_pylist()
    graph = Graph(points.astype(np.float32))
    found = []
    for first in range(0, wanted.num_rows, BLOCK_QUERIES):
        block = wanted.slice(first, BLOCK_QUERIES)
        asked = _matrix(block.column("embedding"), np.float64)
        near_nodes, _ = graph.search(asked.astype(np.float32), max(beam, 2 * count), beam)
        out: tuple[list, list, list] = ([], [], [])
        for query, vector, near in zip(block.column("query_id").to_pylist(), asked, near_nodes, strict=True):
            near = near[near >= 0]
            scores = (points[near] * vector).sum(axis=1)
            best = sorted((-s, i) for s, n in zip(scores.tolist(), near.tolist(), strict=True) for i in ids[n] if i != query)[:count]
            out[0].extend([query] * len(best))
            out[1].extend(i for _, i in best)
            out[2].extend(-s for s, _ in best)
        found.append(pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema, strict=True)], schema=schema))
    return pa.concat_tables(found)


def nearest(vectors: DataFrame, is_query: Column, count: int, shards: int = SHARDS, beam: int = BEAM) -> DataFrame:
    """The ``count`` vectors found nearest to every query, best first, equal scores by smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows for
    which ``is_query`` holds, and every row but the query's own is searched.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product
    in double precision. Unusable vectors and null ids take no part; repeated
    rows count once.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable("embedding"))
    nodes = distinct_vectors(rows.select("vec_id", "embedding"), count + 1).checkpoint()
    shards = max(shards, -(-nodes.count() // SHARD_ROWS))
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").alias("dims")).distinct()
    fields = "query_id long, vec_id long, score double"
    schema = arrow_schema(fields)

    def search(nodes: pa.Table, wanted: pa.Table) -> pa.Table:
        return search_shard(nodes, wanted, count, beam, schema)

    # vectors of different lengths never share a shard; more partitions than shards, so that few tasks get two
    place = ("dims", "shard")
    dealt = nodes.withColumn("shard", F.pmod("mixed", F.lit(shards)).cast("int")).repartition(8 * shards, *place)
    every_shard = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).repartition(8 * shards, *place)
    found = dealt.groupBy(*place).cogroup(every_shard.groupBy(*place)).applyInArrow(search, fields)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
