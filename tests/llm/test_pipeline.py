from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd_documents, tmp_path):
    spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    text = odd_documents.where("doc_id < 60 and length(text) > 400").first().text
    spark.createDataFrame([(1, " ".join(text.split()[:12]))], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}
