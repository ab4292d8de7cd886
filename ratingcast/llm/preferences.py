"""Preference pairs for training: one prompt, a chosen and a rejected completion.

Both conversations of a pair begin with the same turns. Their longest common prefix is
rendered once as the prompt; what follows on each side becomes its completion, in segments
that say whether they are trained on (what the assistant says) or masked (the rest).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHOSEN, REJECTED = "chosen", "rejected"
TRAINED_ROLE = "assistant"
#: Turns that are gathered before a whole conversation is, so that a very long one is put
#: together from parts that different tasks made.
PART_TURNS = 64


def render(turn: Column) -> Column:
    """A turn as text, with its role and an end mark. Null roles and texts are empty."""
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def _completion(turns: Column, common: Column) -> Column:
    after = F.slice(turns, common + 1, F.greatest(F.size(turns), F.lit(1)))
    return F.transform(
        after,
        lambda t: F.struct(
            render(t).alias("text"), t["role"].eqNullSafe(F.lit(TRAINED_ROLE)).alias("trained")
        ),
    )


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row for each pair: pair_id, prompt_turns, prompt, chosen and rejected.

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and text. A prompt
    is text, a completion an array of segments (text, trained). Turns are in the order of
    their number, null first; of several with one number on one side, the first by role and
    text counts. Equal conversations have empty completions; a missing side makes an empty
    prompt and completion on that side. Rows without a pair_id or of another side are left
    out; other columns are ignored.
    """
    rows = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin(CHOSEN, REJECTED))
    turn = F.struct("turn", "role", "text")
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).alias("part")
    sides = {side: F.when(F.col("side") == side, turn) for side in (CHOSEN, REJECTED)}
    parts = rows.groupBy("pair_id", part).agg(*(F.collect_set(c).alias(s) for s, c in sides.items()))
    whole = parts.groupBy("pair_id").agg(*(F.flatten(F.collect_list(s)).alias(s) for s in sides))

    def in_order(side: str) -> Column:
        sorted_turns = F.array_sort(side)
        first = lambda t, i: (i == 0) | ~t["turn"].eqNullSafe(F.get(sorted_turns, i - 1)["turn"])
        return F.filter(sorted_turns, first).alias(side)

    whole = whole.select("pair_id", *map(in_order, sides))
    same = F.zip_with(
        CHOSEN, REJECTED, lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull()
    )
    first_other = F.array_position(same, F.lit(False)).cast("int")
    common = F.when(first_other > 0, first_other - 1).otherwise(F.size(CHOSEN)).alias("prompt_turns")
    common = whole.select("*", common)
    prompt = F.transform(F.slice(CHOSEN, F.lit(1), F.col("prompt_turns")), render)
    return common.select(
        "pair_id",
        "prompt_turns",
        F.concat_ws("", prompt).alias("prompt"),
        _completion(F.col(CHOSEN), F.col("prompt_turns")).alias(CHOSEN),
        _completion(F.col(REJECTED), F.col("prompt_turns")).alias(REJECTED),
    )
