"""The corpus pipeline, stage by stage, over a folder of real size and over odd rows."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    whole, good, cut, single, _ = counts
    assert whole > good == cut > single > 0
    ids = corpus_pipeline.encode_documents(spark, docs, root)
    assert ids.count() == counts[-1] and ids.where("n_tokens = 0 or n_tokens is null").count() <= docs.where("text = ''").count()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
