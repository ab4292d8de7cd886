"""The corpus pipeline over a small table with odd rows; copies and secrets are made up."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    stored = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    first = stored.where("length(text) > 400").orderBy("doc_id").first()
    odd = [
        (9001, None, None, None, None), (9002, "", "en", "src1", 0), (9003, "12 34", "en", "src1", 5),
        (9004, first.text, first.lang, "src1", 1), (None, "some words of text", "en", None, 1),
        (9005, f'{first.text[:390]} token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"', "en", "src2", 1),
    ]
    docs = stored.unionByName(spark.createDataFrame(odd, stored.schema))
    docs = docs.withColumns({name: F.lit("other") for name in ("size", "row", "own", "_row", "secret_row")})
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        if name != "source_mixing":
            assert result.schema.names == docs.schema.names
        docs = result.checkpoint()
        sizes.append(docs.count())
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert not ids & {9001, 9002, 9003}
        if name == "near_dedup":
            assert 9004 not in ids and first.doc_id in ids
        if name == "secret_scan":
            assert docs.where("text like '%24be64439e3e%'").count() == 0 and 9005 in ids
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] >= sizes[5] > 100
    empty = spark.createDataFrame([], stored.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_run(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).where("taken <= 2 * size").count() > 50
