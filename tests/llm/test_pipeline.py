"""The corpus pipeline over the small tables."""

import os

import corpus_pipeline


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
    final = corpus_pipeline.run(spark, folder)
    rows = final.collect()
    assert 0.5 * before < len(rows) < before
    assert all(r.n_tokens == len(r.tokens) for r in rows)
