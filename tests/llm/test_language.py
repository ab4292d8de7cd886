"""Language filters: accuracy on held-out documents, and odd rows."""

import os

from pyspark.sql import functions as F

from ratingcast.llm.language import document_languages, identify_languages, keep_known_languages, learn_languages


def test_accuracy_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder).where("held_out")
    truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    learned = [(i, t * 3, k, "") for i, (t, k) in enumerate([("the cat and the dog ", "en"), ("der hund und die katze ", "de")] * 5)]
    filters = learn_languages(spark.createDataFrame(learned + [(90, None, "xx", ""), (91, "x", None, "")], schema))
    assert set(filters.languages) == {"en", "de"}
    rows = [(1, None), (2, ""), (3, "12 ½ ² 34 !!"), (4, "der hund"), (4, "der hund"), (None, "the dog and"), (5, "a")]
    documents = spark.createDataFrame([(*r, None, "") for r in rows], schema)
    got = [(r.doc_id, r.lang_pred) for r in identify_languages(documents, filters).collect()]
    assert sorted(got[:5]) == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de")]
    assert got[5] == (None, "en") and got[6][1] in filters.languages
    nothing = learn_languages(documents.limit(0))
    assert {r.lang_pred for r in identify_languages(documents, nothing).collect()} == {"und"}
    assert identify_languages(documents.limit(0), filters).count() == 0


def test_short_texts_with_letters_are_kept(spark):
    schema = "doc_id long, text string, lang string"
    learned = spark.createDataFrame([(i, "the cat and the dog " * 3, "en") for i in range(5)], schema)
    texts = ["Re.", "A.", "Zoë Quix", "the dog and the cat and", "zvqx jkwp " * 9, "12.", "", None]
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], schema)
    kept = keep_known_languages(documents, learn_languages(learned), 0.3).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2, 3]


def test_more_languages_than_bits_in_a_word(spark):
    rows = [(i, chr(0x4E00 + i % 70) * 30, f"l{i % 70:02}") for i in range(140)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(documents, learn_languages(documents)).join(documents, "doc_id")
    assert found.where("lang <> lang_pred").count() == 0
