"""Finding benchmark passages in training documents by winnowing.

Of every 13 neighbouring words, the five-word gram with the lowest hash is a fingerprint.
Equal passages have equal fingerprints, so each benchmark window inside a document shares
one with it. A join on fingerprints names the items that a document may hold; their windows
are then searched in the document's words, which extends the hits to whole passages and
drops chance ones. Items of fewer than 13 words are looked up whole: a bit table of bounded
size holds their hashes, and only runs of words that it knows become fingerprints too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.llm import textarrays as ta
from ratingcast.llm.joins import broadcast_if_small
from ratingcast.sources.storage import materialize
from ratingcast.sources.tables import read_table

WINDOW_WORDS = 13
GRAM_WORDS = 5
#: A document counts as contaminated from one benchmark word in so many.
WORDS_PER_HIT = 20
#: Bits that say which hashes short items have; 2**22 bits are half a megabyte. More short
#: items let more runs of words pass, which the join on fingerprints then drops.
TABLE_BITS = 22
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(texts: pa.Array) -> tuple[ta.Spans, np.ndarray]:
    data, bytes_at = ta.text_bytes(texts)
    data = ta.lower_ascii(data)
    starts, ends, bounds = ta.split_words(data, bytes_at, ta.ALPHANUMERIC)
    return ta.Spans(ta.word_values(data, starts, ends)), bounds


def _whole_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.pieces(batches):
        spans, bounds = _words(batch["text"])
        prints = spans(bounds[:-1], bounds[1:]).view(np.int64)
        yield pa.RecordBatch.from_pydict({"row": batch["row"], "print": prints})


def _known_hashes(short_prints: DataFrame) -> np.ndarray:
    """The bit table of the hashes; at most 2**16 numbers reach the driver."""
    bit = F.shiftrightunsigned("print", 64 - TABLE_BITS)
    numbers = short_prints.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for at, bits in numbers.collect():
        table[at] = bits
    return table.view(np.uint64)


def _fingerprints(window: int, short_lengths: list[int], known: np.ndarray | None):
    """Fingerprints of each text, once each: sampled grams, and runs of ``short_lengths``
    words whose hashes may be ``known``."""
    gram = min(GRAM_WORDS, window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.pieces(batches):
            spans, bounds = _words(batch["text"])
            grams = spans.grams(gram)
            values = ta.order_values(grams)
            at = ta.sampled(values, ta.window_minima(values, bounds, window, gram), window - gram + 1)
            places, prints = [at], [grams[at]]
            for length in short_lengths:
                runs = spans.grams(length)
                bit = runs >> np.uint64(64 - TABLE_BITS)
                is_known = (known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1)
                at = np.flatnonzero(is_known.astype(bool) & ta.window_starts(bounds, length))
                places.append(at)
                prints.append(runs[at])
            prints, owner = np.concatenate(prints), np.searchsorted(bounds, np.concatenate(places), side="right") - 1
            order = np.lexsort((prints, owner))
            prints, owner = prints[order], owner[order]
            is_new = np.ones(len(prints), bool)
            is_new[1:] = (prints[1:] != prints[:-1]) | (owner[1:] != owner[:-1])
            cuts = np.searchsorted(owner[is_new], np.arange(len(bounds)))
            prints = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(prints[is_new].view(np.int64)))
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "prints": prints})

    return scan


def _measure(window: int):
    def windows(spans: ta.Spans, start: int, end: int, length: int) -> np.ndarray:
        at = np.arange(start, end - length + 1)
        return spans(at, at + length)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, np.ndarray]] = {}
        for batch in ta.pieces(batches):
            spans, bounds = _words(batch["text"])
            hits, items = [], []
            if len(known) > 10_000:
                known.clear()
            for row, candidates in enumerate(batch["items"].to_pylist()):
                start, end = bounds[row], bounds[row + 1]
                hit, names = np.zeros(end - start, bool), set()
                of_length: dict[int, np.ndarray] = {}
                for item in candidates or ():
                    if item["text"] not in known:
                        own, edges = _words(pa.array([item["text"]]))
                        length = min(window, int(edges[1]))
                        known[item["text"]] = length, windows(own, 0, edges[1], length)
                    length, wanted = known[item["text"]]
                    if length not in of_length:
                        of_length[length] = windows(spans, start, end, length)
                    found = np.flatnonzero(np.isin(of_length[length], wanted))
                    if len(found):
                        hit |= ta.covered(found, length, end - start)
                        names.add("" if item["item_id"] is None else item["item_id"])
                hits.append(int(hit.sum()))
                items.append(sorted(names))
            n_words, n_hit = np.diff(bounds), np.array(hits, np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "n_hit": n_hit,
                    "n_items": pa.array([len(x) for x in items], pa.int64()),
                    "items": pa.array(items, pa.list_(pa.string())),
                    "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items],
                    "contaminated": (n_hit > 0) & (WORDS_PER_HIT * n_hit >= n_words),
                    "row": batch["row"],
                }
            )

    return scan


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """How much of each document consists of benchmark passages.

    A passage is a run of ``window`` words of a benchmark item, or the whole item if it has
    fewer; words are runs of letters and digits, the case of A-Z doesn't count. Returns one
    row for each document: doc_id, n_words, n_hit (words inside passages), n_items, items
    (ids of items with passages, sorted as strings), items_sha256, contaminated (at least
    one hit word in 20) and row (a hash of id and text, to join the result to its document).
    Null and empty texts have no words; items without words are in no document; items with
    equal ids count as one, and those without an id as one with an empty id. Repeated rows
    stay; other columns are ignored.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    documents = documents.select("doc_id", "text", row)
    item_words = F.regexp_count(F.lower("text"), F.lit(WORD))
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), "text", item_words.alias("words")
    ).where("words > 0").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    items = materialize(items)
    schema, print_of = "row long, prints array<long>", F.explode("prints").alias("print")
    by_row = items.select(F.col("item").alias("row"), "text", "words")
    short = materialize(by_row.where(F.col("words") < window).select("row", "text").mapInArrow(_whole_items, "row long, print long"))
    # At most one length for each number of words below the window.
    short_lengths = sorted(r[0] for r in items.where(F.col("words") < window).select("words").distinct().collect())
    known = _known_hashes(short) if short_lengths else None
    wanted = by_row.where(F.col("words") >= window).select("row", "text").mapInArrow(_fingerprints(window, [], None), schema)
    wanted = materialize(wanted.select("row", print_of).union(short).select(F.col("row").alias("item"), "print").distinct())
    scan = _fingerprints(window, short_lengths, known)
    prints = documents.select("row", "text").mapInArrow(scan, schema).select("row", print_of)
    met = prints.join(broadcast_if_small(wanted), "print").select("row", "item").distinct()
    texts = items.select("item", F.struct("item_id", "text").alias("found"))
    candidates = met.join(texts, "item").groupBy("row").agg(F.collect_list("found").alias("items"))
    return documents.join(candidates, "row", "left").mapInArrow(
        _measure(window),
        "doc_id long, n_words long, n_hit long, n_items long, items array<string>, "
        "items_sha256 string, contaminated boolean, row long",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each stored document."""
    documents, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return find_benchmark_passages(documents, benchmark).drop("items", "row")
