"""Chat formatting of logged conversations, after logs that only repeat the start of a longer one are dropped.

Chat front ends log the whole conversation after every turn. Rolling hashes of the turns so far identify
each log with the longer ones that begin with it; only maximal conversations are rendered. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX = ["_turns", "_hash_a", "_hash_b"]


def turn_prefixes(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their position from 1 and two 64-bit hashes of everything up to them.

    Each turn's hash covers its position, so the running exclusive-or depends on the order of turns.
    """
    so_far = Window.partitionBy("conv_id").orderBy("_turns").rowsBetween(Window.unboundedPreceding, 0)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rolling = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "_turns", "role", "text", F.col("text").isNull())).over(so_far)
    return (
        turns.where(F.col(conversation).isNotNull())
        .select(
            F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
        )
        .dropDuplicates(["conv_id", "turn", "role", "text"])
        .withColumn("_turns", F.row_number().over(order))
        .withColumn("_hash_a", rolling(1))
        .withColumn("_hash_b", rolling(2))
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """One conversation for each log that no longer log begins with: ``conv_id``, ``n_turns``, ``copies``.

    Of equal conversations the smallest id stays, and ``copies`` counts them. Both sides of the
    anti-join hold each prefix once, so a first turn that many conversations share stays one row.
    """
    last = Window.partitionBy("conv_id").orderBy(F.desc("_turns"))
    ends = prefixes.select("conv_id", *PREFIX).withColumn("_from_end", F.row_number().over(last))
    whole = ends.where("_from_end = 1").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    begun = ends.where("_from_end > 1").select(*PREFIX).distinct()
    return whole.join(begun, PREFIX, "left_anti").select("conv_id", F.col("_turns").alias("n_turns"), "copies")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between control marks; marks inside the role or text are broken up, so no text can forge a turn."""
    plain = lambda c, default: F.regexp_replace(F.coalesce(c, F.lit(default)), r"<\|", "< |")
    return F.concat(F.lit("<|im_start|>"), plain(role, "user"), F.lit("\n"), plain(text, ""), F.lit("<|im_end|>\n"))


def format_chats(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Render every maximal conversation as one training text: ``conv_id``, ``n_turns``, ``copies``, ``chat``.

    Turns follow their number, then role and text where numbers tie; a null number comes first. Turns
    repeated in every field count once, and turns without a conversation id are left out. A null role
    is rendered as ``user`` and a null text as an empty one. Other columns of ``turns`` are ignored.
    """
    prefixes = turn_prefixes(turns, conversation, turn, role, text)
    kept = maximal_conversations(prefixes)
    return (
        prefixes.select("conv_id", "_turns", rendered_turn(F.col("role"), F.col("text")).alias("_turn"))
        .join(kept, "conv_id")
        .groupBy("conv_id", "n_turns", "copies")
        .agg(F.sort_array(F.collect_list(F.struct("_turns", "_turn"))).alias("_all"))
        .select("conv_id", "n_turns", "copies", F.concat_ws("", F.transform("_all", lambda t: t["_turn"])).alias("chat"))
    )
