"""Ready-made runs of the text operators over a folder of corpus tables.

Every job takes (spark, tables_dir) and returns one row per document, page or
piece, with digests in place of long outputs. The folder holds ``documents``,
``labels``, ``benchmark``, ``embeddings``, ``pages`` and ``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import alignment, chat_format, decontaminate, extraction, katz, language, manifest, neighbours, packing, quality, simhash, toxicity
from dimforge.llm.batches import held_out
from dimforge.sources.tables import read_table, work_dir

#: Files of public vocabularies in TOKENIZER_DIR.
PACKING_VOCABULARY = "byte_bpe_50k.tiktoken"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

DUPLICATE_SHINGLE_WORDS = 3
DUPLICATE_BITS = 3
NEIGHBOURS = 20


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a public vocabulary file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def toxicity_model(spark: SparkSession, documents: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """Learned from all labels but those of the fifth that is held out."""
    return toxicity.fit(documents, read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 5, 0)))


def language_model(documents: DataFrame) -> language.LanguageModel:
    """Learned from all documents with a language but the quarter that is held out."""
    return language.fit(documents.where(~held_out("doc_id", 4, 2)), vocabulary_file(LANGUAGE_VOCABULARY))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read_table(spark, tables_dir, "documents")
    scored = toxicity.score_documents(documents, toxicity_model(spark, documents, tables_dir))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read_table(spark, tables_dir, "documents")
    model = quality.fit(documents, read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 4, 2)))
    return quality.score_documents(documents, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read_table(spark, tables_dir, "documents")
    return language.identify(documents, language_model(documents)).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), DUPLICATE_SHINGLE_WORDS, DUPLICATE_BITS)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, NEIGHBOURS)


def pack_documents(documents: DataFrame) -> DataFrame:
    """The place of every piece of ``documents`` in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.tokenize(documents, vocabulary_file(PACKING_VOCABULARY))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_documents(read_table(spark, tables_dir, "documents"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.extract(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def render_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat_format.render_perspectives(read_table(spark, tables_dir, "conversations"), speaker="role")


def verify_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its witness in the manifest, checked against the root after letters of a third were changed.

    Each language is a tree of documents by ``doc_id``. ``verified`` is false
    exactly where lower-casing altered the text.
    """
    documents = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = documents.select(
        "doc_id", "lang", manifest.row_digest(*fields, F.col("text")).alias("digest"),
        F.when(tampered, manifest.row_digest(*fields, manifest.lower_ascii(F.col("text")))).alias("found"),
    )
    folded = manifest.fold(F.coalesce("found", "digest"), F.col("witness"))
    return manifest.witnesses(leaves, "lang", ["doc_id"]).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", manifest.witness_digest(F.col("witness")).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level vocabulary and the piece model cut every document, and how common its links are."""
    documents = read_table(spark, tables_dir, "documents")
    return alignment.align(documents, vocabulary_file(PACKING_VOCABULARY), vocabulary_file(PIECE_MODEL), work_dir(spark, "alignment"))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to a word pair model of nine tenths of them, beside a plain word model."""
    learn = ~held_out("doc_id", 10, 0)
    scored = katz.score_documents(read_table(spark, tables_dir, "documents"), learn, work_dir(spark, "katz"))
    return scored.select("doc_id", held_out("doc_id", 10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
