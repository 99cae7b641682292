import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    odd = spark.createDataFrame([(None, None), (5, None), (10**6, ""), (10**6 + 1, "123 456"), (10**6 + 1, "123 456")], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    columns, kept = docs.schema, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in columns], name
        assert kept // 2 < docs.count() <= kept, name
        kept = docs.count()
    assert docs.select("doc_id").distinct().count() == kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == kept
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_run(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 100
