"""The corpus pipeline: what each stage keeps, and that the result holds exactly that."""

import os

import corpus_pipeline
from dimforge.llm import decontaminate, simhash


def test_stages_keep_whole_rows_and_the_last_packs_them_all(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    first = docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == first.columns
        docs = docs.checkpoint()
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.7 * kept[0]
    assert docs.exceptAll(first).isEmpty()
    assert decontaminate.find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).where("n_hit > 0").isEmpty()
    groups = simhash.near_duplicates(docs, 3, 3)
    assert groups.select("component_id").distinct().count() == docs.count()
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
