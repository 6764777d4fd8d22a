"""Order document files: JSON arrays of documents or JSON Lines, read against the declared schema.

A JSON array file is one document per element. Large files of both kinds are
read by many tasks. Every document is validated before typing; no schema is
inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.sources.json_arrays import array_elements
from dimforge.sources.json_feed import with_validation


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their place in the file.

    A file is read in blocks. Lines of one block have consecutive ids, and the
    line counts of the blocks before it, one row each, give where it starts.
    """
    block = ["file_name", "_block"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("payload"),
    )
    blocks = lines.groupBy(*block).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    through = F.sum("_lines").over(Window.partitionBy("file_name").orderBy("_block"))
    starts = blocks.select(*block, "_first", (through - F.col("_lines")).alias("_start"))
    return lines.join(starts, block).select("file_name", (F.col("_id") - F.col("_first") + F.col("_start")).alias("_pos"), "payload")


def document_texts(spark: SparkSession, path: str, layout: str = "array") -> DataFrame:
    """One row per document text with its ``file_name`` and position ``_pos`` (from 0).

    ``layout`` is 'array' for files holding one JSON array, or 'lines' for
    JSON Lines. An array file that does not parse as an array gives one row
    with a null payload, which validation reports as malformed.
    """
    if layout == "lines":
        return _numbered_lines(spark, path)
    if layout != "array":
        raise ValueError("layout must be 'array' or 'lines'")
    return array_elements(spark, path).select("file_name", "_pos", "payload")


def read_documents(spark: SparkSession, path: str, layout: str = "array") -> tuple[DataFrame, DataFrame]:
    """(typed documents, rejected documents with their violations) of document files."""
    texts = document_texts(spark, path, layout)
    checked = with_validation(texts)
    docs = checked.where(F.size("violations") == 0).select("file_name", "doc.*")
    rejected = checked.where(F.size("violations") > 0).select(
        "file_name", (F.col("_pos") + 1).alias("position"), "payload", "violations"
    )
    return docs, rejected
