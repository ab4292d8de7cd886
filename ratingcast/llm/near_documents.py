"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch takes the two lowest of a document's hashed five-word shingles, repeated ones told
apart by their number, and keeps them in the order of the text. So equal sketches are likely
for texts that need few edits to become equal, not just for texts of the same words. Texts
that share one of ``SKETCHES`` sketches with a typical document of that sketch are aligned
with it; runs of matching words must hold 80 % of the shingles of both. Then texts of
different classes that share a sketch meet. In groups too large for each text to meet all
others, texts first meet drawn ones. Where such a group still holds several classes, its texts
meet by their rarest shingles, of which alike texts always share one.

Equal texts are folded first and classes are components of links, so a large group costs
one alignment or a few for each different text, never one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.llm import textarrays as ta
from ratingcast.llm.components import component_ids
from ratingcast.llm.joins import broadcast_if_small
from ratingcast.sources.storage import materialize, scratch_tables
from ratingcast.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
#: So many others of its group a text is compared with before rare shingles decide who meets.
MEETINGS = 16
#: Bits of the outline that tells clearly different texts apart without their words.
OUTLINE_BITS = 256
#: Slots of the table that tells rare shingles from common ones.
COUNT_SLOTS = 1 << 20


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bytes_at = ta.text_bytes(texts)
    data = ta.lower_ascii(data)
    starts, ends, bounds = ta.split_words(data, bytes_at, ta.SPACE_SEPARATED)
    return ta.word_values(data, starts, ends), bounds


def outline(shingles: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Shingles are dealt into ``OUTLINE_BITS`` bins. Returns, as 64-bit values, one bit of the
    lowest shingle in each bin, then one for each bin that tells whether it is filled. The
    first tell long texts apart, the others short ones."""
    drawn = ta.mix(shingles + ta.BASE)
    lowest = np.full(texts * OUTLINE_BITS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(lowest, text * OUTLINE_BITS + (drawn % np.uint64(OUTLINE_BITS)).astype(np.int64), drawn)
    filled = lowest != np.iinfo(np.uint64).max
    drawn_bit = filled & ((lowest >> np.uint64(32)) & np.uint64(1)).astype(bool)
    return np.column_stack([np.packbits(x).view(np.int64).reshape(texts, -1) for x in (drawn_bit, filled)])


def _may_be_alike(one: str, two: str, least: float) -> Column:
    """Whether the outlines of two texts, each with the number of distinct shingles at its
    end, allow a similarity of ``least``. Such texts differ in a known number of shingles at
    most, and in no more bins; longer ones differ in more than ``chance`` drawn bits once in
    ten million pairs."""
    values = OUTLINE_BITS // 64
    differ = [F.col(one)[i].bitwiseXOR(F.col(two)[i]) for i in range(2 * values)]
    drawn, filled = differ[:values], differ[values:]
    bins = sum(F.bit_count(x.bitwiseOR(y)) for x, y in zip(drawn, filled))
    shingles = F.col(one)[2 * values] + F.col(two)[2 * values]
    share = (1 - least) / 2
    chance = OUTLINE_BITS * share + 5.5 * (OUTLINE_BITS * share * (1 - share)) ** 0.5
    few_bins = bins <= shingles * ((1 - least) / (1 + least)) + 1e-6
    return few_bins & (sum(F.bit_count(x) for x in drawn) <= chance)


def sketch(words: np.ndarray, bounds: np.ndarray, sketches: int) -> tuple[np.ndarray, np.ndarray]:
    """A row of Order MinHash values and an outline for each text that has words."""
    texts = np.flatnonzero(np.diff(bounds))
    spans = ta.Spans(words)
    # Texts shorter than a shingle count as one.
    count = np.maximum(np.diff(bounds)[texts] - SHINGLE_WORDS + 1, 1)
    begin = np.cumsum(count) - count
    text = np.repeat(np.arange(len(texts)), count)
    at = np.arange(count.sum()) - begin[text] + bounds[texts][text]
    shingles = spans(at, np.minimum(at + SHINGLE_WORDS, bounds[texts + 1][text]))
    outlines = outline(shingles, text, len(texts))
    # Number the repeats of a shingle within its text.
    labelled = ta.mix(shingles + ta.mix(text.astype(np.uint64) + ta.BASE))
    order = np.argsort(labelled, kind="stable")
    new = np.concatenate([[True], labelled[order][1:] != labelled[order][:-1]])[: len(order)]
    distinct = np.bincount(text[order[new]], minlength=len(texts))
    outlines = np.column_stack([outlines, distinct])
    repeat = np.empty(len(order), np.uint64)
    repeat[order] = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    shingles = ta.mix(shingles + repeat * ta.BASE)
    result = np.empty((len(texts), sketches), np.uint64)
    for number in range(sketches):
        drawn = ta.mix(shingles ^ ta.BYTE_VALUES[number])
        lowest = []
        for _ in range(2):
            least = np.minimum.reduceat(drawn, begin) if len(begin) else drawn
            found = np.flatnonzero(drawn == least[text])
            found = found[np.searchsorted(text[found], np.arange(len(texts)))]
            lowest.append(found)
            drawn[found] = np.iinfo(np.uint64).max
        first, second = np.minimum(*lowest), np.maximum(*lowest)
        result[:, number] = ta.mix(shingles[first] * ta.BASE + shingles[second])
    return result.view(np.int64), outlines


def _sketch_batches(sketches: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.pieces(batches):
            words, bounds = _words(batch["text"])
            has_words = np.diff(bounds) > 0
            spans = ta.Spans(words)
            low, high = spans(bounds[:-1], bounds[1:]), ta.Spans(ta.mix(words))(bounds[:-1], bounds[1:])
            values, outlines = (iter(x.tolist()) for x in sketch(words, bounds, sketches))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "words_key": pa.array(
                        [f"{a:016x}{b:016x}" if ok else None for a, b, ok in zip(low, high, has_words)], pa.string()
                    ),
                    "sketches": pa.array([next(values) if ok else [] for ok in has_words], pa.list_(pa.int64())),
                    "outline": pa.array([next(outlines) if ok else [] for ok in has_words], pa.list_(pa.int64())),
                }
            )

    return scan


def _slide(mismatches: dict, a: np.ndarray, b: np.ndarray, diagonal: int, i: int) -> int:
    """How far words match from ``a[i]`` along a diagonal."""
    if diagonal not in mismatches:
        low, high = max(0, -diagonal), min(len(a), len(b) - diagonal)
        off = np.flatnonzero(a[low:high] != b[low + diagonal : high + diagonal]) + low
        mismatches[diagonal] = np.append(off, max(low, high))
    off = mismatches[diagonal]
    return max(i, int(off[min(np.searchsorted(off, i), len(off) - 1)]))


def matching_words(a: np.ndarray, b: np.ndarray, most_edits: int) -> np.ndarray | None:
    """Which words of ``a`` stay in place in a shortest alignment with ``b``; None if that
    needs more than ``most_edits`` changed, missing or added words. Only diagonals as far
    from the main one as there are edits are looked at."""
    mismatches: dict = {}
    rounds = [{0: _slide(mismatches, a, b, 0, 0)}]
    goal = len(b) - len(a)
    while rounds[-1].get(goal, -1) < len(a):
        if len(rounds) > most_edits:
            return None
        last, reached = rounds[-1], {}
        for k in range(-len(rounds), len(rounds) + 1):
            i = max(last.get(k, -2) + 1, last.get(k - 1, -2), last.get(k + 1, -2) + 1)
            i = min(i, len(a), len(b) - k)
            if i >= 0 and i + k >= 0:
                reached[k] = _slide(mismatches, a, b, k, i)
        rounds.append(reached)
    matched, k, end = np.zeros(len(a), bool), goal, len(a)
    for edits in range(len(rounds) - 1, 0, -1):
        last = rounds[edits - 1]
        steps = ((last.get(k, -2) + 1, k), (last.get(k - 1, -2), k - 1), (last.get(k + 1, -2) + 1, k + 1))
        start, before = max(steps, key=lambda s: s[0])
        matched[min(start, end) : end] = True
        end = min(end, last[before])
        k = before
    matched[:end] = True
    return matched


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of five-word shingles that an alignment of two texts keeps, of all shingles of
    both; 0 where it is certainly below ``least``."""
    if min(len(a), len(b)) < SHINGLE_WORDS:
        return float(np.array_equal(a, b))
    one, two = (ta.Spans(x).grams(SHINGLE_WORDS)[: len(x) - SHINGLE_WORDS + 1] for x in (a, b))
    sets = np.unique(one), np.unique(two)
    common, total = len(np.intersect1d(*sets, assume_unique=True)), len(sets[0]) + len(sets[1])
    if common < least * (total - common):
        return 0.0
    # Each edit breaks a shingle at least.
    matched = matching_words(a, b, len(one) + len(two) - 2 * common + SHINGLE_WORDS)
    if matched is None:
        return 0.0
    whole = np.convolve(matched, np.ones(SHINGLE_WORDS, int), "valid") == SHINGLE_WORDS
    kept = len(np.unique(one[whole]))
    return kept / (total - kept)


def _verify(least: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["words_a"].to_pylist(), batch["words_b"].to_pylist())
            alike = [similarity(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), least) for a, b in pairs]
            yield pa.RecordBatch.from_pydict(
                {"a": batch["a"], "b": batch["b"], "similarity": pa.array(alike, pa.float64())}
            )

    return scan


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.pieces(batches):
        words, bounds = _words(batch["text"])
        packed = [words[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_pydict({"id": batch["doc_id"], "words": pa.array(packed, pa.binary())})


def _links(pairs: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """The pairs of ids whose texts are alike."""
    side = lambda name: words.select(F.col("id").alias(name), F.col("words").alias(f"words_{name}"))
    compared = pairs.join(side("a"), "a").join(side("b"), "b")
    compared = compared.mapInArrow(_verify(least), "a long, b long, similarity double")
    return compared.where(F.col("similarity") >= least).select("a", "b")


def _across_classes(groups: DataFrame) -> DataFrame:
    """The rows whose key several classes share, with n, the number of rows of that key."""
    ends = groups.groupBy("key").agg(
        F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.count("*").alias("n")
    )
    mixed = materialize(ends.where("low < high").select("key", "n"))
    return materialize(groups.join(broadcast_if_small(mixed), "key"))


def _meetings(groups: DataFrame, least: float) -> DataFrame:
    """Pairs of each text with up to ``MEETINGS`` others of each of its groups: all others, or
    drawn ones in a larger group. Pairs of one class or with too different outlines are left out."""
    draw = F.xxhash64("id", "key")
    place = F.when(F.col("n") <= MEETINGS, F.col("id")).otherwise(F.pmod(draw, F.lit(MEETINGS)))
    text = F.struct("id", "component_id", "outline")
    drawn = groups.groupBy("key", place.alias("place")).agg(F.min_by(text, draw).alias("other"))
    pairs = groups.join(drawn, "key").where("component_id <> other.component_id")
    pairs = pairs.where(_may_be_alike("outline", "other.outline", least))
    return pairs.select(F.greatest("id", "other.id").alias("a"), F.least("id", "other.id").alias("b")).distinct()


def _distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Id, distinct shingles and their slots for each text; those shorter than a shingle are
    alike only if equal and left out."""
    for batch in batches:
        for number, packed in zip(batch["id"].to_pylist(), batch["words"].to_pylist()):
            words = np.frombuffer(packed, np.uint64)
            if len(words) >= SHINGLE_WORDS:
                found = np.unique(ta.Spans(words).grams(SHINGLE_WORDS)[: len(words) - SHINGLE_WORDS + 1])
                yield number, found, (ta.mix(found) % np.uint64(COUNT_SLOTS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNT_SLOTS, np.int64)
    for _, _, slots in _distinct_shingles(batches):
        np.add.at(counts, slots, 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"slot": used, "n": counts[used]})


def _rarest(counts, least: float):
    """The rarest shingles of each text, as many as it can lack in a longer or shorter alike
    text and one more, with their place in the order from rare to common."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, found, slots in _distinct_shingles(batches):
            size = len(found)
            order = np.lexsort((found, counts.value[slots]))[: size - int(np.ceil(least * size - 1e-6)) + 1]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": np.full(len(order), number),
                    "key": found[order].view(np.int64),
                    "place": np.arange(len(order)),
                    "size": np.full(len(order), size),
                }
            )

    return scan


def _meetings_by_rare_shingles(words: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """All pairs of texts of different classes that can share enough shingles to be alike.

    With the shingles of all texts in one order, two alike texts share one among the first of
    both, and from the first that they share on, enough are left in both."""
    slots = words.mapInArrow(_count_shingles, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_SLOTS, np.int64)
    counts[np.array(slots["slot"])] = np.array(slots["n"])
    shared = words.sparkSession.sparkContext.broadcast(counts)
    rare = materialize(words.mapInArrow(_rarest(shared, least), "id long, key long, place long, size long"))
    rare = _across_classes(rare.join(classes, "id")).drop("n")
    side = lambda name: rare.select("key", *(F.col(c).alias(f"{c}_{name}") for c in rare.columns if c != "key"))
    both = least / (1 + least) * (F.col("size_a") + F.col("size_b")) - 1e-6
    # The shorter text of an alike pair lacks fewer shingles of the other.
    short = side("a").where(F.col("size_a") - F.col("place_a") >= 2 * least / (1 + least) * F.col("size_a") - 1e-6)
    pairs = short.join(side("b"), "key").where(
        (F.struct("size_a", "id_a") < F.struct("size_b", "id_b"))
        & (F.col("component_id_a") != F.col("component_id_b"))
        & (F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) >= both)
    )
    return pairs.select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b")).distinct()


def _merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (id, component_id) after further links between ids."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("component_id").alias(f"class_{name}"))
    between = links.join(side("a"), "a").join(side("b"), "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    merged = component_ids(between).select(F.col("id").alias("component_id"), F.col("component_id").alias("lower"))
    merged = classes.join(broadcast_if_small(materialize(merged)), "component_id", "left")
    return materialize(merged.select("id", F.coalesce("lower", "component_id").alias("component_id")))


def _linked_classes(documents: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """(id, component_id) of each of the different texts that shares a sketch with another."""
    found = texts.select("id", F.posexplode("sketches").alias("number", "value"))
    shared = found.groupBy("number", "value").agg(F.count("*").alias("n")).where("n > 1")
    found = materialize(found.join(shared, ["number", "value"]))
    # The most typical text of a sketch shares its sketches with most others.
    typical = found.groupBy("id").agg(F.sum("n").alias("weight"))
    found = found.join(typical, "id")
    centre = F.max(F.struct("weight", -F.col("id"))).alias("centre")
    centres = found.groupBy("number", "value").agg(centre)
    b = -F.col("centre.col2")
    pairs = found.join(centres, ["number", "value"]).select(F.col("id").alias("a"), b.alias("b"))
    pairs = materialize(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    words = documents.select("doc_id", "text").join(involved, "doc_id", "left_semi")
    words = materialize(words.mapInArrow(_word_batches, "id long, words binary"))
    met = texts.select("id", "outline").join(words.select("id").distinct(), "id", "left_semi")
    met = materialize(met)
    side = lambda name: met.select(F.col("id").alias(name), F.col("outline").alias(f"outline_{name}"))
    screen = lambda pairs: (
        pairs.join(side("a"), "a").join(side("b"), "b").where(_may_be_alike("outline_a", "outline_b", least)).select("a", "b")
    )
    classes = component_ids(materialize(_links(screen(pairs), words, least)))
    # Links that the typical texts miss.
    classes = met.select("id").join(classes, "id", "left")
    classes = materialize(classes.select("id", F.coalesce("component_id", "id").alias("component_id")))
    groups = found.select("id", F.xxhash64("number", "value").alias("key")).join(met.select("id", "outline"), "id")
    groups = _across_classes(groups.join(classes, "id"))
    more = materialize(_links(_meetings(groups, least), words, least))
    if not more.isEmpty():
        classes = _merge_classes(classes, more)
    # Drawn texts may have missed a link in a large group.
    large = groups.where(F.col("n") > MEETINGS).select("id", "key")
    apart = materialize(_across_classes(large.join(classes, "id")).select("id").distinct())
    if not apart.isEmpty():
        pairs = _meetings_by_rare_shingles(words.join(apart, "id", "left_semi"), classes, least)
        more = materialize(_links(screen(pairs), words, least))
        if not more.isEmpty():
            classes = _merge_classes(classes, more)
    return classes


def near_duplicates(
    documents: DataFrame, least: float = SIMILARITY, sketches: int = SKETCHES
) -> DataFrame:
    """Classes of near-duplicate documents.

    ``documents`` has unique ids in doc_id, and text. Returns one row for each: doc_id,
    component_id (lowest doc_id of its class) and kept (whether it is that one). Words are
    separated by ASCII white space; the case of A-Z doesn't count. Null, empty and blank
    texts and rows without an id are classes of their own; rows that share an id are one
    document; other columns are ignored.
    """
    sketched = materialize(
        documents.select("doc_id", "text").mapInArrow(
            _sketch_batches(sketches), "doc_id long, words_key string, sketches array<long>, outline array<long>"
        )
    )
    usable = sketched.where("doc_id is not null and words_key is not null")
    texts = usable.groupBy("words_key").agg(
        F.min("doc_id").alias("id"), F.first("sketches").alias("sketches"), F.first("outline").alias("outline")
    )
    with scratch_tables(documents.sparkSession) as keep:
        classes = keep(_linked_classes(documents, texts, least))
    texts = texts.select("words_key", "id").join(classes, "id", "left")
    texts = texts.select("words_key", F.coalesce("component_id", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (
        sketched.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("words_key")).alias("words_key"))
        .join(texts, "words_key", "left")
        .select("doc_id", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of each stored document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
