"""A corpus pipeline: from raw documents to a clean mix for training.

Each stage gets all documents that the one before kept, as (spark, docs, sf_dir), and
returns them as the next one should see them. A caller writes each result and reads it
again; ``run`` does so in the shared folder. Null ids and texts, repeated rows, empty tables
and further columns pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.llm import decontamination, language, mixing, near_documents, secret_scan
from ratingcast.llm.joins import broadcast_if_small
from ratingcast.sources.storage import fresh_work_dir, materialize, remove, scratch_tables
from ratingcast.sources.tables import read_table

#: Texts with a smaller share of known n-grams are in no language that the corpus knows.
LEAST_LANGUAGE_SCORE = 0.3


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or in a language that no labelled document has."""
    return language.keep_known_languages(docs, language.learn_languages(docs), LEAST_LANGUAGE_SCORE)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the lowest id of each group of near copies. Rows that share an
    id are one document; those without an id stay."""
    copies = near_documents.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(broadcast_if_small(materialize(copies)), "doc_id", "left_anti").select(*docs.columns)


def _by_row(docs: DataFrame) -> DataFrame:
    """Documents by the hash that decisions on them carry. Their columns travel in one, as
    they might have names that a stage uses."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct(*docs.columns).alias("own"))


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to a twentieth or more."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    found = materialize(found.where("contaminated").select("row").distinct())
    return _by_row(docs).join(broadcast_if_small(found), "row", "left_anti").select("own.*")


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts and keeps all documents."""
    clean = secret_scan.remove_secrets(docs, secret_scan.train(secret_scan.template_findings(docs)))
    if "n_chars" in docs.columns:
        mended = F.col("text").contains(secret_scan.REMOVED)
        clean = clean.withColumn("n_chars", F.when(mended, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with size, source_size, target, copies (how often to
    read each) and taken (its words times copies). Equal rows are taken equally often."""
    made = ["size", "source_size", "target", "copies", "taken"]
    mixed = mixing.mix_sources(docs).where("copies > 0").select("row", *made).dropDuplicates(["row"])
    return _by_row(docs.drop(*made)).join(mixed, "row").select("own.*", *made)


STAGES = [
    ("language_id", known_languages),
    ("near_dedup", one_of_each),
    ("decontamination", no_benchmarks),
    ("secret_scan", no_secrets),
    ("source_mixing", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each result written before the next begins. Only
    the last result stays."""
    folder, docs, before = fresh_work_dir(spark, "corpus_pipeline"), read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        written = os.path.join(folder, name)
        with scratch_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(written)
        if before:
            remove(spark, before)
        docs, before = spark.read.parquet(written), written
    return docs
