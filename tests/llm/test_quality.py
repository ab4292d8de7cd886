"""Quality ranking: accuracy on held-out documents, and odd rows."""

import os

from pyspark.sql import functions as F

from ratingcast.llm.quality import document_quality, learn_quality, score_quality


def test_accuracy_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = document_quality(spark, folder).where("held_out")
    truth = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    right = F.avg((F.col("quality") == F.col("predicted")).cast("int"))
    by_label = dict(found.join(truth, "doc_id").groupBy("quality").agg(right).collect())
    assert by_label[0] > 0.95 and by_label[1] > 0.98


def test_odd_rows(spark):
    schema = "doc_id long, text string, quality int, score string"
    good = ["The quick fox runs. It sees a dog, and stops.", "Once there was a king; he had three sons."]
    bad = ["QUICK!! FOX!! RUNS!!", "qu## ick%% fo&& ru##"]
    rows = [(i, t * (1 + i % 3), q, "") for i, (t, q) in enumerate([*((g, 1) for g in good), *((b, 0) for b in bad)] * 10)]
    rows += [(90, None, 1, ""), (91, "", None, ""), (92, "x", 7, "")]
    documents = spark.createDataFrame(rows, schema)
    scored = score_quality(documents, learn_quality(documents, documents)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
    assert all(r.predicted == rows[r.doc_id][2] for r in scored if r.doc_id < 40)
    for quality in (0, 1):
        only = learn_quality(documents, documents.where(F.col("quality") == quality))
        assert {r.predicted for r in score_quality(documents, only).collect()} == {quality}
    nothing = documents.limit(0)
    assert {r.predicted for r in score_quality(documents, learn_quality(nothing, documents)).collect()} == {1}
    assert score_quality(nothing, learn_quality(documents, documents)).count() == 0


def test_every_labelled_document_counts(spark):
    # The few documents with digits are the only ones that tell about digits.
    rows = [(i, "Some plain words here." if i % 2 else "SOME ## LOUD ## WORDS", i % 2) for i in range(24_000)]
    rows += [(i, "123 456 789 " * 3, 0) for i in (30013, 30018, 30028)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    with_all, without = (learn_quality(documents, documents.where(f"doc_id < {end}")) for end in (40_000, 30_000))
    assert abs(with_all.weights - without.weights).max() > 1e-4
