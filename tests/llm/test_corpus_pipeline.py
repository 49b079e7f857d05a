import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_drop_what_they_should_and_keep_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, left = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, folder), "test")
        assert kept.columns == docs.columns
        left.append(kept.count())
        assert kept.select("doc_id").distinct().count() == left[-1]
    assert docs.count() > left[0] > left[1] > left[2] > left[3] > 0.5 * docs.count()
    good = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("quality = 1")
    first = corpus_pipeline.keep_good(spark, docs, folder)
    assert good.join(first, "doc_id", "left_anti").count() <= 0.02 * good.count()
    assert corpus_pipeline.encode(spark, kept, folder).count() == left[-1]


def test_stages_take_odd_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "one two three", None, "a", 13), (2, "one two  three", None, "a", 14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.keep_one_of_equal(spark, docs, folder).count() == 2
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.keep_one_of_similar(spark, docs, folder).count() == 5
