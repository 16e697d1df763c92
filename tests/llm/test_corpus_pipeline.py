"""The corpus pipeline from documents to packed sequences."""

import os

import corpus_pipeline


def test_stages_keep_the_documents_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, folder)
        assert docs.columns == first.columns and docs.dtypes == first.dtypes
    assert 0 < docs.count() < first.count()


def test_run_packs_what_is_left(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.count() > 0 and "sequence_id" in packed.columns
