"""Preference data for training: a shared prompt and two masked completions.

A pair holds a chosen and a rejected conversation. The turns that both begin with
are rendered once, as the prompt; where they part, each side goes on with its own
completion, in which only the assistant's words are trained on.

The result has one row per rendered turn, not one per pair, so that the longest
conversation never has to fit into one row: a trainer streams a pair's rows in
order. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLE_START, ROLE_END, TURN_END = "<|", "|>\n", "\n"


def preference_turns(turns: DataFrame, pair_col: str = "pair_id", side_col: str = "side", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """Rendered turns of conversation pairs; ``side_col`` is ``chosen`` or ``rejected``.

    Returns ``pair_col``, ``part`` (``prompt``, ``chosen`` or ``rejected``), ``turn_col``,
    ``role``, ``text`` as rendered, and ``masked_chars``: how many leading characters
    are not trained on (all of them in the prompt and in other roles' turns).

    The prompt ends before the first turn that differs in role or text or that
    one side lacks. Equal conversations are all prompt; a pair with one side only
    has no prompt. Null roles and texts are rendered as empty, and equal only to
    each other. Rows that repeat a turn count once, the first by role and text.
    Rows with a null pair or turn, or another side, are left out.
    """
    turn = F.struct(F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    rows = turns.select(F.col(pair_col).alias("pair"), F.col(turn_col).alias("turn"), F.col(side_col).alias("side"), turn.alias("said"))
    rows = rows.where("pair is not null and turn is not null and side in ('chosen', 'rejected')")
    both = rows.groupBy("pair", "turn").agg(*(F.min(F.when(F.col("side") == s, F.col("said"))).alias(s) for s in ("chosen", "rejected")))
    parted = both.groupBy("pair").agg(F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("parted"))
    part = lambda name, said: F.struct(F.lit(name).alias("part"), F.col(said).alias("said"))
    shared = F.col("parted").isNull() | (F.col("turn") < F.col("parted"))
    laid = both.join(parted, "pair").select("pair", "turn", F.explode(
        F.when(shared, F.array(part("prompt", "chosen"))).otherwise(F.array(part("chosen", "chosen"), part("rejected", "rejected")))).alias("p"))
    head = F.concat(F.lit(ROLE_START), F.coalesce("p.said.role", F.lit("")), F.lit(ROLE_END))
    whole = F.concat(head, F.coalesce("p.said.text", F.lit("")), F.lit(TURN_END))
    trained = (F.col("p.part") != "prompt") & F.col("p.said.role").eqNullSafe(F.lit(trained_role))
    return laid.where("p.said is not null").select(
        F.col("pair").alias(pair_col), "p.part", F.col("turn").alias(turn_col), "p.said.role", whole.alias("text"),
        F.length(F.when(trained, head).otherwise(whole)).cast("long").alias("masked_chars"))
