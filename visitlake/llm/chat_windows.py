"""Format conversations as training samples that fit a token budget.

Running sums of turn tokens choose the samples. The system turn opens every
sample and takes its room from the budget. A sample takes the turns that start
within one stride, half of the room left, so turns are never cut; a turn that
reaches too far beyond its stride gets a sample of its own. The last turns
before a sample are repeated as far as they still fit, and only assistant turns
that are new in a sample lie under its loss mask, so each is learned once.

Running sums are made within blocks of turns and then over the block totals,
so one endless conversation is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.llm.columns import settle

#: What marks a turn in the output.
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
#: Strings with a meaning to this or another common template begin at these places; a backslash is put there.
CONTROL = r"(?<=<)(?=[|]|/?s>)|(?<=\[)(?=/?INST\])"
#: Turns counted together in the first step of the running sums.
BLOCK = 256


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` restores it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def count_tokens(text: Column) -> Column:
    """Words and single punctuation marks, a stand-in for a tokenizer's count that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"))


def number_turns(chats: DataFrame, budget: int, tokens=count_tokens) -> DataFrame:
    """The turns with ``rank`` in their conversation, ``start`` (tokens before them), ``size``, ``window``, and the ``room``
    that the conversation's system turn leaves.
    Turns are ordered by turn, null first, then role and text; null roles and texts are empty."""
    text = lambda c: F.coalesce(c, F.lit(""))
    turns = chats.select("conv_id", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1 << 40)).alias("block"), "turn",
                         text("role").alias("role"), text("text").alias("text"))
    turns = turns.withColumns({"piece": F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TEXT), escape(F.col("text")), F.lit(END)),
                               "size": tokens(F.col("text")) + 6})
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    system = F.coalesce(F.max(F.when(F.col("role") == "system", F.col("size"))), F.lit(0))
    blocks = (turns.groupBy("conv_id", "block").agg(F.sum("size").alias("_size"), F.count("*").alias("_n"), system.alias("_system"))
              .select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"), so_far("_size", earlier).alias("_start"),
                      so_far("_n", earlier).alias("_rank"), F.first("_system").over(Window.partitionBy("conv_id").orderBy("block")).alias("_system")))
    placed = turns.withColumns({"start": so_far("size", inside), "rank": so_far(F.lit(1), inside)})
    return (placed.join(blocks, placed["conv_id"].eqNullSafe(blocks["_conv"]) & (placed["block"] == blocks["_block"]))
            .withColumns({"start": F.col("start") + F.col("_start"), "rank": F.col("rank") + F.col("_rank"), "room": F.greatest(budget - F.col("_system"), F.lit(4))})
            .withColumn("window", own_window(F.col("start"), F.col("start") + F.col("size"), F.col("room")))
            .select("conv_id", "rank", "start", "size", "room", "window", "role", "piece"))


def own_window(start: Column, end: Column, room: Column) -> Column:
    """The sample of a turn: an even number for each stride, the odd one after it for a turn over a quarter of the room beyond it."""
    stride = F.floor(room / 2)
    number = F.floor(start / stride)
    return 2 * number + (end - (number + 1) * stride > F.floor(room / 4)).cast("long")


def format_chats(chats: DataFrame, budget: int = 1024, history_turns: int = 2, tokens=count_tokens) -> DataFrame:
    """One row per sample: ``conv_id``, ``window``, ``formatted``, ``context_turns`` (leading turns that an earlier
    sample has already shown) and ``loss`` (``start`` and ``length`` in code points of each text to learn).

    A sample exceeds the budget only if a single turn doesn't fit in beside the
    system turn. Repeated rows are turns of their own. An empty table gives none.
    """
    turns = settle(number_turns(chats, budget, tokens))
    windows = turns.groupBy("conv_id", "window").agg(F.min("rank").alias("first"), F.min("start").alias("begin"),
                                                     (F.max("room") - F.sum("size")).alias("left"))
    windows = windows.where("first > 0").select(F.col("conv_id").alias("_conv"), F.col("window").alias("_window"), "first", "begin", "left")
    wanted = windows.withColumn("_rank", F.explode(F.array_distinct(F.concat(
        F.array(F.lit(0).cast("long")), F.sequence(F.greatest(F.col("first") - history_turns, F.lit(0)), F.col("first") - 1)))))
    near = (F.col("begin") - F.col("start") <= F.least("left", F.lit(budget // 4))) & (F.col("rank") >= F.col("first") - history_turns)
    repeated = (turns.join(wanted, turns["conv_id"].eqNullSafe(wanted["_conv"]) & (turns["rank"] == wanted["_rank"]))
                .where(near | ((F.col("rank") == 0) & (F.col("role") == "system"))))
    parts = (turns.select("conv_id", "window", "rank", F.lit(False).alias("old"), "role", "piece")
             .unionAll(repeated.select("conv_id", F.col("_window"), "rank", F.lit(True), "role", "piece")))
    samples = parts.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(F.struct("rank", "old", "role", "piece"))).alias("parts"))
    span = lambda s, p: F.struct(
        (s["end"] + F.length(p["piece"])).alias("end"),
        F.when(~p["old"] & (p["role"] == "assistant"), F.concat(s["loss"], F.array(F.struct(
            (s["end"] + len(ROLE + "assistant" + TEXT)).alias("start"),
            (F.length(p["piece"]) - len(ROLE + "assistant" + TEXT + END)).alias("length"))))).otherwise(s["loss"]).alias("loss"))
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return samples.select("conv_id", "window", F.array_join("parts.piece", "").alias("formatted"),
                          F.size(F.filter("parts", lambda p: p["old"])).alias("context_turns"),
                          F.aggregate("parts", nothing, span)["loss"].alias("loss"))


def read_chats(samples: DataFrame) -> DataFrame:
    """What a trainer reads back from each sample: its new ``turns`` (``role``, ``text``) and the ``learned`` texts."""
    pieces = F.split("formatted", r"<\|end\|>")
    new = F.slice(pieces, F.col("context_turns") + 1, F.size(pieces) - 1 - F.col("context_turns"))
    turn = lambda p: F.struct(unescape(F.substring_index(F.substr(p, F.lit(len(ROLE) + 1)), TEXT, 1)).alias("role"),
                              unescape(F.substring_index(p, TEXT, -1)).alias("text"))
    learned = F.transform("loss", lambda x: unescape(F.substr("formatted", x["start"] + 1, x["length"])))
    return samples.select("conv_id", "window", F.length("formatted").cast("long").alias("formatted_chars"),
                          F.transform(new, turn).alias("turns"), learned.alias("learned"))
