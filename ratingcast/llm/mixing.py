"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source gets the same expected number of copies: the source's target
over its size. The whole part is taken as it is, the fraction is a probability. The flight
moves these probabilities through the null space of two constraints, so that the expected
numbers of documents and of words stay exactly as they are while more and more of the
probabilities become 0 or 1. Documents are dealt into groups of bounded size; each leaves a
few undecided documents, which meet in the next, smaller round. The landing decides the last
handful of a source together, by a choice that comes near the target.
"""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingcast.llm.joins import broadcast_if_small
from ratingcast.sources.storage import materialize
from ratingcast.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2.0
#: Documents that one task decides together, and those it leaves to the next round.
GROUP_ROWS = 500
LANDING_ROWS = 12
#: How far the words of a source may be from its target, as a share of it, to respect the
#: probabilities of the last documents. Without such a choice the nearest one is taken.
SLACK = 0.005
_NEAR = 1e-9


def source_targets(
    totals: DataFrame, weights: tuple[float, ...], budget_share: float, max_repeats: float
) -> DataFrame:
    """Adds the target words of each source to one row for each source.

    Sources by code point, null last, take ``weights`` in turn and share ``budget_share`` of
    all words by weight. Those that would pass ``max_repeats`` times their size stop there,
    and the others share the rest by weight. In order of size over weight the stopping
    sources come first, so running totals find them without repeated rounds.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    most = F.col("source_size") * float(max_repeats)
    budget = F.sum("source_size").over(everything) * float(budget_share)
    left = budget - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    # The first source below its limit sets the words for a weight of 1; later ones would count
    # sources of the same fill as stopped.
    place = F.row_number().over(order).alias("place")
    level = F.struct(place, (left / F.sum("weight").over(onwards)).alias("words"))
    shared = F.min(F.when(F.col("level.words") * F.col("weight") < most, F.col("level"))).over(everything)
    return (
        totals.withColumn("weight", weight)
        .withColumn("fill", F.col("source_size") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("target", F.coalesce(F.least(most, shared["words"] * F.col("weight")), most))
        .select(*totals.columns, "target")
    )


def fly(chance: np.ndarray, words: np.ndarray, leave: int, draw: np.random.Generator) -> np.ndarray:
    """Decide probabilities until at most ``leave`` are neither 0 nor 1.

    Each step moves the first undecided document, and all others just as far as it takes to
    keep the sum of the probabilities and the expected words, until one is decided. The sense
    is drawn so that the longer way is taken more rarely; each document thus keeps its
    probability on average. Rows come largest first, so that small documents are left to make
    up for the large ones.
    """
    chance = chance.copy()
    held = np.ones((2, len(words)))
    held[1] = words / max(words.max(initial=0), 1)
    is_open = lambda rows: rows[(chance[rows] > _NEAR) & (chance[rows] < 1 - _NEAR)]
    rows = is_open(np.arange(len(chance)))
    while len(rows) > max(leave, 2):
        x, a = chance[rows], held[:, rows]
        # Documents that are almost decided give way less.
        gives = a * (x * (1 - x))
        (n, w), (_, ww) = gives @ a.T
        spread = n * ww - w * w
        if spread > 1e-12 * n * ww:
            share = np.array([ww - w * a[1, 0], n * a[1, 0] - w]) / spread
        else:
            share = np.array([1 / n, 0.0])  # all of one size
        step = -share @ gives
        step[0] += 1
        moved = np.flatnonzero(np.abs(step) > 1e-9)
        if not len(moved):
            # Nothing can make up for this document.
            chance[rows[0]] = float(draw.random() < x[0])
        else:
            to_one, to_zero = (1 - x[moved]) / np.abs(step[moved]), x[moved] / np.abs(step[moved])
            rises = step[moved] > 0
            up, down = np.where(rises, to_one, to_zero).min(), np.where(rises, to_zero, to_one).min()
            chance[rows] = np.clip(x + (up if draw.random() * (up + down) < down else -down) * step, 0, 1)
        rows = is_open(rows)
    decided = (chance <= _NEAR) | (chance >= 1 - _NEAR)
    return np.where(decided, np.round(chance), chance)


def land(chance: np.ndarray, words: np.ndarray, slack: float, draw: np.random.Generator) -> np.ndarray:
    """Decide the last few probabilities together. Of all choices whose words come within
    ``slack`` of the expected ones (the nearest, if none does) one is drawn, as likely as the
    probabilities make it."""
    chance = chance.copy()
    last = np.flatnonzero((chance > _NEAR) & (chance < 1 - _NEAR))
    if len(last):
        choices, x = np.array(list(itertools.product((0, 1), repeat=len(last)))), chance[last]
        off = np.abs(choices @ words[last] - x @ words[last])
        likely = np.where(choices, x, 1 - x).prod(1) * (off <= max(slack, off.min() + 1e-6))
        chance[last] = choices[draw.choice(len(choices), p=likely / likely.sum())]
    return chance


def _decide(leave: int, finish: bool):
    def decide(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("luck", "ascending"), ("row", "ascending")])
        chance, words = (np.array(rows[c], float) for c in ("chance", "size"))
        # The rows of the group alone decide what is drawn, so reruns agree.
        draw = np.random.default_rng(int(np.array(rows["row"]).view(np.uint64).sum()))
        chance = fly(chance, words, leave, draw)
        if finish:
            chance = land(chance, words, SLACK * rows["target"][0].as_py(), draw)
        return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chance))

    return decide


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_repeats: float = MAX_REPEATS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """How often to take each document so that sources meet their target words.

    ``documents`` has doc_id, text and source. Returns one row for each: doc_id, source, row
    (a hash of id and text, to join the decision to its document), size (words), source_size
    and target (words the source has and should give), copies (whole copies to take) and
    taken (copies times size). A null source is a source of its own. Null and empty texts
    have no words and are drawn like the others of their source; a source without words
    isn't taken. The same rows give the same mix in any order; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row = F.xxhash64("doc_id", "text")
    units = materialize(documents.select("doc_id", "source", row.alias("row"), size.alias("size")))
    totals = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = materialize(source_targets(totals, weights, budget_share, max_repeats))
    same_source = F.col("u.source").eqNullSafe(F.col("t.source"))
    luck = F.pmod(F.xxhash64(F.lit("luck"), "row"), F.lit(1 << 30)) / float(1 << 30)
    units = (
        units.alias("u")
        .join(broadcast_if_small(targets).alias("t"), same_source)
        .select("u.*", "source_size", "target", "rows", luck.alias("luck"))
        .withColumn("rate", F.coalesce(F.try_divide("target", F.col("source_size")), F.lit(0.0)))
        .withColumn("chance", F.col("rate") - F.floor("rate"))
    )

    decided, undecided = [], units
    largest = targets.agg(F.max("rows")).first()[0] or 0
    while largest:
        # Groups of a source hold about group_rows rows; the last round has one group each.
        groups = F.ceil(F.col("rows") / group_rows)
        finish = largest <= group_rows
        part = F.pmod(F.xxhash64(F.lit(largest), "row"), groups)
        flown = (
            undecided.withColumn("part", part)
            .groupBy("source", "part")
            .applyInArrow(_decide(LANDING_ROWS, finish), undecided.withColumn("part", part).schema)
            .drop("part")
        )
        if finish:
            decided.append(flown)
            break
        flown = materialize(flown)
        is_open = F.col("chance").between(_NEAR, 1 - _NEAR)
        decided.append(flown.where(~is_open))
        undecided = flown.where(is_open).withColumn("rows", groups * LANDING_ROWS)
        largest = -(-largest // group_rows) * LANDING_ROWS
    mixed = reduce(DataFrame.unionByName, decided) if decided else units
    copies = (F.floor("rate") + F.round("chance")).cast("long")
    return mixed.select(
        "doc_id", "source", "row", "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the default mix takes of each stored document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
