"""Language identification with language-bitmask n-gram filters.

A bit-sliced Bloom filter holds for each slot one bit for each language. The slots of an
n-gram, combined by AND, say at once which languages have it. A text counts, for each
language, the share of its n-grams that the language has, corrected for the share that the
filter would claim of unknown n-grams; the highest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.llm import textarrays as ta
from ratingcast.sources.tables import read_table

UNKNOWN = "und"
NGRAM_BYTES = 4
SLOTS = 1 << 20
PROBES = 3
#: About so many labelled texts of each language are learned from, chosen by hash.
TEXTS_PER_LANGUAGE = 3000
#: A language has an n-gram if it uses it at least this often, compared with the language
#: that uses it most. Foreign passages and names in its texts stay below.
LEAST_SHARE = 0.1
LEAST_COUNT = 3
#: Bits in a word of the filter; more languages take more words.
WORD_BITS = 63
#: Fewer n-grams say little: a name or a rare word may hold them all.
LEAST_NGRAMS = 20


@dataclass(frozen=True)
class LanguageFilters:
    languages: tuple[str, ...]  # the most frequent first
    masks: np.ndarray  # for each word of the filter, its slots
    false_positives: np.ndarray  # for each language


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all byte n-grams of each text and their bounds."""
    data, bounds = ta.text_bytes(texts)
    inside = ta.window_starts(bounds, NGRAM_BYTES)
    grams = ta.Spans(ta.BYTE_VALUES[ta.lower_ascii(data)]).grams(NGRAM_BYTES)[inside]
    return grams, np.concatenate([[0], np.cumsum(inside)])[bounds]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams >> np.uint64(20 * i)) % np.uint64(SLOTS)).astype(np.int32) for i in range(PROBES)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.pieces(batches):
        grams, bounds = _ngrams(batch["text"])
        language = np.repeat(np.array(batch["language"]), np.diff(bounds))
        for number in np.unique(language):
            found, count = np.unique(grams[language == number], return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {"language": pa.array([number] * len(found), pa.int32()), "gram": found.view(np.int64), "n": count}
            )


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = _slots(np.array(batch["gram"]).view(np.uint64))
        for slot in slots:
            yield pa.RecordBatch.from_pydict({"language": batch["language"], "slot": slot})


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageFilters:
    """Filters from texts with a known lang; rows without either are left out.

    Only the languages with their counts and the finished filter, a table of fixed size,
    come to the driver.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = sorted(labelled.groupBy("lang").count().collect(), key=lambda r: (-r["count"], r["lang"]))
    languages = tuple(r["lang"] for r in counts)
    words = len(languages) // WORD_BITS + 1
    masks = np.zeros((words, SLOTS), np.int64)
    if languages:
        spark = labelled.sparkSession
        rates = [(r["lang"], i, min(1.0, texts_per_language / r["count"])) for i, r in enumerate(counts)]
        rates = F.broadcast(spark.createDataFrame(rates, "lang string, language int, rate double"))
        chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
        sample = labelled.join(rates, "lang").where(chance < F.col("rate")).select("language", "text")
        used = sample.mapInArrow(_count, "language int, gram long, n long").groupBy("gram", "language")
        used = used.agg(F.sum("n").alias("n"))
        sizes = used.groupBy("language").agg(F.sum("n").alias("total"))
        used = used.join(F.broadcast(sizes), "language").withColumn("share", F.col("n") / F.col("total"))
        most = used.groupBy("gram").agg(F.max("share").alias("most"))
        used = used.join(most, "gram").where(
            (F.col("share") >= LEAST_SHARE * F.col("most")) & (F.col("n") >= LEAST_COUNT)
        )
        probed = used.select("language", "gram").mapInArrow(_probe, "language int, slot int")
        bit = F.expr(f"shiftleft(1L, language % {WORD_BITS})")
        word = F.expr(f"language div {WORD_BITS}").cast("int").alias("word")
        table = probed.groupBy(word, "slot").agg(F.bit_or(bit).alias("mask")).toArrow()
        masks[np.array(table["word"]), np.array(table["slot"])] = np.array(table["mask"])
    filled = [((masks[i // WORD_BITS] >> (i % WORD_BITS)) & 1).mean() for i in range(len(languages))]
    return LanguageFilters(languages, masks, np.array(filled) ** PROBES)


def classify(filters: LanguageFilters, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    grams, bounds = _ngrams(texts)
    slots = _slots(grams)
    known = np.zeros((len(filters.languages), len(texts)))
    for word, masks in enumerate(filters.masks):
        having = masks[slots[0]] & masks[slots[1]] & masks[slots[2]]
        for bit in range(min(WORD_BITS, len(known) - word * WORD_BITS)):
            total = np.concatenate([[0], np.cumsum((having >> bit) & 1)])
            known[word * WORD_BITS + bit] = np.diff(total[bounds])
    chance = filters.false_positives[:, None]
    share = known / np.maximum(np.diff(bounds), 1)
    share = np.clip((share - chance) / np.maximum(1 - chance, 1e-9), 0, 1)
    written = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool) & (len(known) > 0)
    best = share.argmax(0) if len(known) else np.zeros(len(texts), int)
    names = [filters.languages[k] if ok else UNKNOWN for k, ok in zip(best, written)]
    return names, np.where(written, share.max(0, initial=0), 0.0)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The language of each text, from the text alone.

    Returns doc_id, lang_pred (``und`` for null texts and those without letters) and score
    (the corrected share of known n-grams, 0 to 1). Texts shorter than an n-gram get the most
    frequent language with score 0, ties the more frequent one. Without learned languages all
    are ``und``. Repeated rows stay; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.pieces(batches):
            names, score = classify(shared.value, batch["text"])
            columns = {"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": score}
            yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, lang_pred string, score double")


def keep_known_languages(documents: DataFrame, filters: LanguageFilters, least_score: float) -> DataFrame:
    """The rows of ``documents``, unchanged, whose text is in a learned language with a score
    of ``least_score`` or more. Texts with letters but under ``LEAST_NGRAMS`` n-grams are too
    short to judge and stay."""
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.pieces(batches):
            names, score = classify(shared.value, batch["text"])
            short = np.diff(ta.text_bytes(batch["text"])[1]) < LEAST_NGRAMS + NGRAM_BYTES - 1
            yield batch.filter(pa.array((np.array(names) != UNKNOWN) & (short | (score >= least_score))))

    return documents.mapInArrow(scan, documents.schema)


def held_out() -> Column:
    """A fixed quarter of the documents, kept from learning to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each stored document, learned from those not held out."""
    documents = read_table(spark, data_dir, "documents")
    found = identify_languages(documents, learn_languages(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
