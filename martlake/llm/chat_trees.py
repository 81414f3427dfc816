"""Conversations for chat training, from messages that reply to one another.

Iterative self-joins that double their reach enumerate every path from a
conversation's first message to a last reply. Paths are ranked by score, and
each chosen one is formatted as one conversation. Everything runs as native
column expressions, and only message keys take part in the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.common import stored

TURN_START, TURN_END = "<|turn|>", "<|end|>\n"
# Control strings of this and other common chat templates.
CONTROL = r"\|[A-Za-z_]+\|>|/?s>|/?INST\]|</?SYS>>"


def escaped(text: Column) -> Column:
    """The text with a backslash inside each control string; those that have backslashes there get one more."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _as_given(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("\\\\"), F.lit("\x01")), F.lit("\\n"), F.lit("\n")),
                     F.lit("\x01"), F.lit("\\"))


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations, each replying to the one before it.

    Rows are ordered by ``turn``, then role and text; nulls come first. Every
    row is a message, also one that repeats another.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    return numbered.select(F.col("conv_id").alias("tree_id"), "message_id",
                           F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role", "text",
                           F.lit(0.0).alias("score"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """``tree_id``, ``leaf_id``, ``message_id`` and ``hops`` (from the leaf up) of all messages on each path.

    A message whose parent is missing starts a conversation. Messages that
    reply to themselves over any number of steps are an error.
    """
    links = messages.select("tree_id", "message_id", "parent_id")
    parents = links.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    paths = stored(links.join(parents, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("hops")))
    ups = stored(links.filter("parent_id is not null").select("tree_id", "message_id", F.col("parent_id").alias("up")))
    reach, count = 1, ups.count()
    while not ups.isEmpty():
        if reach > count:
            raise ValueError("some messages reply to themselves")
        further = paths.join(ups, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), F.col("hops") + reach)
        paths = stored(paths.union(further))
        above = ups.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("above"))
        ups = stored(ups.join(above, ["tree_id", "up"]).select("tree_id", "message_id", F.col("above").alias("up")))
        reach *= 2
    return paths


def format_branches(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One formatted conversation for each path, or for the ``branches`` best ones of each tree.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree),
    ``parent_id``, ``role``, ``text`` and ``score``. A branch scores the mean of
    its messages; ties go to the smaller last message. Null roles and texts
    count as empty, null scores as 0. ``segments`` are the parts of
    ``formatted`` in order, with whether they count for the training loss,
    which only the texts of assistants do.
    """
    paths = reply_paths(messages)
    told = messages.select("tree_id", "message_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), "score")
    if branches is not None:
        scored = paths.join(told.select("tree_id", "message_id", "score"), ["tree_id", "message_id"]).groupBy(
            "tree_id", "leaf_id").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
        rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean"), "leaf_id"))
        best = scored.withColumn("rank", rank).filter(F.col("rank") <= branches).select("tree_id", "leaf_id")
        paths = paths.join(best, ["tree_id", "leaf_id"], "left_semi")
    turns = (paths.join(told, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("hops")).alias("at"), "role", "text"))).alias("turns")))

    def parts(turn: Column) -> Column:
        head = F.concat(F.lit(TURN_START), escaped(_one_line(turn["role"])), F.lit("\n"))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss")),
                       F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))

    segments = turns.select("tree_id", "leaf_id", F.flatten(F.transform("turns", parts)).alias("segments"))
    return segments.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|end\|>\n")

    def turn(piece: Column) -> Column:
        body = F.substr(piece, F.lit(len(TURN_START) + 1))
        cut = F.instr(body, "\n")
        return F.struct(_as_given(unescaped(F.substr(body, F.lit(1), cut - 1))).alias("role"),
                        unescaped(F.substr(body, cut + 1)).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and digest what can be read back from the result.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_sha256`` and ``loss_chars`` the texts under the loss mask.
    """
    turns = read_turns(F.col("formatted"))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    read = format_branches(linear_replies(conversations)).select(
        F.col("tree_id").alias("conv_id"), turns.alias("turns"), learnt.alias("learnt"), "formatted")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
