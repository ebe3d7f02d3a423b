import os

import corpus_pipeline


def test_stages_take_effect(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, mid_dir)
    assert set(docs.columns) < set(out.columns)
    kept = {r.doc_id: r for r in out.select("doc_id", "token_ids", "n_chars", "text").collect()}
    assert 0.5 * docs.count() < len(kept) < docs.count()
    assert all(r.n_chars == len(r.text) and (r.token_ids or not r.text.strip()) for r in kept.values())
    items = [r.text for r in spark.read.parquet(f"{mid_dir}/benchmark.parquet").collect()]
    assert not any(item in r.text for r in kept.values() for item in items)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").collect()
    bad = [r.doc_id for r in labels if not r.quality]
    assert sum(d in kept for d in bad) < 0.2 * len(bad)


def test_stages_run_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        out = stage(spark, docs, folder)
        assert out.columns[: len(docs.columns)] == docs.columns and out.count() > 0
