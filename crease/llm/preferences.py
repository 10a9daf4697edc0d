"""Training examples from preferences: two conversations, one chosen and one rejected.

The turns that both conversations begin with are found and rendered once, as the prompt. What
follows is rendered as two completions, each with the spans that are trained on: the assistant's
turns, end marks included. Everything is built from native array expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), turn["role"], F.lit(MIDDLE))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(END))), "")


def _trained_spans(turns: Column) -> Column:
    """[start, end) in characters of every assistant turn within the rendered ``turns``."""
    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(turn["text"]) + len(END)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add)["spans"]


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One example for each conv_id that both tables (conv_id, turn, role, text) hold.

    Returns conv_id, shared_turns, prompt, chosen, rejected and the trained spans of both completions.
    Turns go by number, equal ones by role and text; a null role is the user's and a null text empty.
    Conversations that do not differ have two empty completions. Rows without conv_id are passed over.
    """
    pairs = _turns(chosen, "yes").join(_turns(rejected, "no"), "conv_id")
    same = F.zip_with("yes", "no", lambda a, b: F.coalesce(a == b, F.lit(False)))
    differ = F.array_position(same, False)
    shared = F.when(differ > 0, differ - 1).otherwise(F.size("yes")).cast("int")
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0)))
    pairs = pairs.withColumn("shared_turns", shared)
    return pairs.select(
        "conv_id", "shared_turns", _rendered(F.slice("yes", 1, F.col("shared_turns"))).alias("prompt"),
        _rendered(rest("yes")).alias("chosen"), _rendered(rest("no")).alias("rejected"),
        _trained_spans(rest("yes")).alias("chosen_spans"), _trained_spans(rest("no")).alias("rejected_spans"))
