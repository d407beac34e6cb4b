"""Preference pairs rendered as one prompt and two masked completions, with column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text around a turn: before the role, between role and content, after the content.
CHATML = ("<|im_start|>", "\n", "<|im_end|>\n")


def conversation_turns(turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn") -> DataFrame:
    """Gather a table of turns into one row per conversation: the id and ``turns``, an array of (role, text).

    Turns are in their order; those of equal order follow by role and text, and exact
    repeats of a turn row count once.  Turns without an order come first.  Rows
    without a conversation id are left out.
    """
    turn = F.struct(F.col(order_column).alias("at"), F.col("role"), F.col("text"))
    gathered = turns.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _segments(turns: Column, learn_role: str, marks: tuple[str, str, str]) -> Column:
    before, between, after = (F.lit(m) for m in marks)

    def parts(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        head = F.struct(F.concat(before, role, between).alias("text"), F.lit(False).alias("learn"))
        return F.array(head, F.struct(F.concat(text, after).alias("text"), (role == learn_role).alias("learn")))

    return F.flatten(F.transform(turns, parts))


def preference_samples(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected", learn_role: str = "assistant", marks: tuple[str, str, str] = CHATML) -> DataFrame:
    """Split each pair of conversations into its shared prompt and two completions.

    ``chosen`` and ``rejected`` are arrays of (role, text) turns.  The longest run of
    leading turns equal in both is rendered once, as ``prompt``.  What follows becomes
    ``chosen_completion`` and ``rejected_completion``: arrays of (text, learn) segments whose
    texts join to the completion; ``learn`` marks what a loss may count, the
    content and end mark of ``learn_role`` turns.  ``prompt_turns`` counts the shared turns.
    All other columns of ``pairs`` stay.

    A null conversation is an empty one; null roles and texts render as empty strings
    and equal each other.  Equal conversations give a prompt and two empty completions.
    Repeated rows give repeated samples, and no rows give no rows.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.withColumns({"__chosen": F.coalesce(chosen, none), "__rejected": F.coalesce(rejected, none)})
    same = F.zip_with("__chosen", "__rejected", lambda a, b: a.eqNullSafe(b))
    shortest = F.least(F.size("__chosen"), F.size("__rejected"))
    differs = F.array_position(same, F.lit(False)).cast("int")
    split = sides.withColumn("prompt_turns", F.when(differs > 0, F.least(differs - 1, shortest)).otherwise(shortest))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.size(side) - F.col("prompt_turns"))

    return split.withColumns(
        {
            "prompt": F.array_join(F.transform(_segments(F.slice("__chosen", F.lit(1), F.col("prompt_turns")), learn_role, marks), lambda s: s["text"]), ""),
            "chosen_completion": _segments(rest("__chosen"), learn_role, marks),
            "rejected_completion": _segments(rest("__rejected"), learn_role, marks),
        }
    ).drop("__chosen", "__rejected", chosen, rejected)
