"""The pipeline's stages on the small tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == first.columns, name
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packed.count() >= 0.8 * first.count()
