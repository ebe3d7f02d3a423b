import os
import zlib

from fundscope.llm.quality import fit_quality, keep_good, quality_score, quality_scores


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality_scores(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    judged = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert sum(p == y for p, y in judged) >= 0.97 * len(judged)
    assert sum(p for p, y in judged if y) >= 0.99 * sum(y for _, y in judged)


def test_odd_rows(spark):
    # Made-up texts: plain words are good, runs of signs are bad.
    texts = {i: " ".join(("river stone %d wind" if i % 2 else "## $$ %d || !!") % (i * k) for k in range(30)) for i in range(60)}
    rows = [(i, t, "x") for i, t in texts.items()] + [(100, None, "x"), (101, "", "x"), (None, texts[1], "x"), (1, texts[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in texts] + [(None, 1), (3, None), (999, 0), (1, 1)], "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 2 and None in ids
    assert {i for i in ids if i is not None and i < 60} == {i for i in texts if i % 2}
    assert keep_good(docs.limit(0), labels).count() == 0
    prior = quality_score(fit_quality(docs, labels.limit(0)))
    assert {r[0] for r in docs.select(prior("text")).collect()} == {0.5}


def test_long_labelled_texts_teach_too(spark):
    # Made-up texts, all longer than what a fit reads of one.
    texts = {i: " ".join(("river stone %d wind" if i % 2 else "## $$ %d || !!") % ((i + 3) * k) for k in range(2500)) for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, quality int")
    assert {r.doc_id for r in keep_good(docs, labels).collect()} == {i for i in texts if i % 2}
