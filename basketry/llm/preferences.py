"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both share from the start are the prompt, rendered once.  What
follows on each side is its completion; only text that the assistant wrote in a
completion is to be learned, and masks say where that is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import let

LEARNED_ROLE = "assistant"


def format_pairs(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per ``key`` found on both sides, from turns (key, turn, role, text).

    Returns ``prompt``, ``prompt_turns``, and for each side ``<side>`` (the
    rendered completion) and ``<side>_mask``: [start, end) pairs of characters
    in it to learn from.  Turns go by number; repeated rows count once, and of
    different rows with one number the smallest role and text stays.  A null
    role is ``user``, a null text empty, and rows with a null key or turn are
    dropped.  ``<|`` inside a text becomes ``< |``, so no text can pass for a
    turn mark.  Equal conversations have two empty completions.
    """
    pairs = _conversations(chosen, key, "chosen").join(_conversations(rejected, key, "rejected"), key)
    differs = F.filter(F.transform("chosen", lambda turn, i: F.when(
        ~turn.eqNullSafe(F.get("rejected", i)), i)), lambda i: i.isNotNull())
    shared = F.coalesce(F.get(differs, F.lit(0)), F.size("chosen"))
    pairs = pairs.withColumn("prompt_turns", shared)
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))
    return pairs.select(
        key, "prompt_turns", _rendered(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        _rendered(rest("chosen")).alias("chosen"), _mask(rest("chosen")).alias("chosen_mask"),
        _rendered(rest("rejected")).alias("rejected"), _mask(rest("rejected")).alias("rejected_mask"))


def _conversations(turns: DataFrame, key: str, side: str) -> DataFrame:
    """(key, side): the turns of each conversation in order."""
    turn = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    one = turns.where(F.col(key).isNotNull() & F.col("turn").isNotNull()).groupBy(key, "turn").agg(F.min(turn).alias("said"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "said")))
    return one.groupBy(key).agg(F.transform(ordered, lambda t: t["said"]).alias(side))


def _turn(said: Column) -> Column:
    return F.concat(F.lit("<|"), said["role"], F.lit("|>\n"), said["text"], F.lit("\n<|end|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _turn), "")


def _mask(turns: Column) -> Column:
    """Where the assistant's texts, each with its end mark, lie in the rendered turns."""
    head = lambda said: F.length(said["role"]) + len("<|") + len("|>\n")

    def spans(t: Column) -> Column:
        ends = F.transform(t, lambda said, i: F.aggregate(
            F.slice(t, 1, i + 1), F.lit(0), lambda n, x: n + F.length(_turn(x))))
        return let(ends, lambda e: F.filter(F.transform(t, lambda said, i: F.when(
            said["role"] == LEARNED_ROLE,
            F.array(F.coalesce(F.get(e, i - 1), F.lit(0)) + head(said), F.get(e, i) - 1))), lambda s: s.isNotNull()))
    return let(turns, spans)
