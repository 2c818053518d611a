"""The corpus pipeline: every stage works on what the one before kept."""

from spark_support import data_dir, spark

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = data_dir("sf0.01")
    documents = spark.read.parquet(folder + "/documents.parquet")
    docs, counts = documents, [documents.count()]
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(apply(spark, docs, folder).toArrow())
        assert docs.columns == documents.columns + ["mix_slot"] * (name == "source mixing")
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]
