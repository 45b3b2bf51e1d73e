"""Conversations from reply trees, formatted with a reversible template.

Replies point at the message they answer.  Self-joins that double their reach
each time (parents, grandparents, ...) list the messages on the way from every
leaf to its root, so a tree of depth ``d`` takes about ``log2(d)`` joins.  Branches
are ranked by the mean score of their messages and the chosen ones become one
text each, with the spans a model should learn from.

Each turn is written as ``<|start|>role<|says|>text<|end|>``.  Inside roles and texts
a backslash is put between ``<`` and a following ``|`` or backslash, so no text can
imitate a control string, and taking that backslash out restores it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.session import saved

START, SAYS, END = "<|start|>", "<|says|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a control string."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(?=[|\\])", "<")


def root_to_leaf(messages: DataFrame) -> DataFrame:
    """The messages of every path of the trees in ``conv_id, node, parent``.

    Returns ``conv_id``, ``leaf``, ``node`` and ``up``, the number of steps from the
    leaf.  A message whose parent is unknown is a root.  Messages in a cycle of
    replies are an error.
    """
    ids = messages.select("conv_id", "node")
    known = ids.withColumnRenamed("node", "parent")
    jump = saved(messages.select("conv_id", "node", "parent").join(known, ["conv_id", "parent"], "left_semi"), "parents")
    leaves = ids.join(jump.select("conv_id", F.col("parent").alias("node")), ["conv_id", "node"], "left_anti")
    paths = leaves.select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    count = ids.count()
    for step in range(math.ceil(math.log2(count + 1)) + 1):
        if jump.isEmpty():
            return paths
        further = paths.join(jump, ["conv_id", "node"]).select(
            "conv_id", "leaf", F.col("parent").alias("node"), (F.col("up") + 2**step).alias("up"))
        paths = saved(paths.unionByName(further), "paths")
        second = jump.select("conv_id", F.col("node").alias("parent"), F.col("parent").alias("top"))
        jump = saved(jump.join(second, ["conv_id", "parent"]).select("conv_id", "node", F.col("top").alias("parent")), "parents")
    raise ValueError("replies form a cycle")


def format_conversations(messages: DataFrame, branches: int = 1, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format the best branches of each reply tree.

    ``messages`` has ``conv_id``, ``node`` (unique in its conversation), ``parent``,
    ``role``, ``text`` and ``score``.  Null roles and texts are empty, null scores
    zero; rows without ``conv_id`` or ``node`` are left out.  Returns, per
    conversation and chosen branch, ``conv_id``, ``leaf``, ``rank`` (1 is the highest
    mean score, ties go to the earlier leaf), ``conversation`` and ``learn``, the
    character spans (``begin``, ``length``) of the texts of the roles in ``learn``.
    """
    messages = messages.where("conv_id is not null and node is not null").select(
        "conv_id", "node", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = root_to_leaf(messages)
    branch = (paths.join(messages.select("conv_id", "node", "score"), ["conv_id", "node"])
              .groupBy("conv_id", "leaf").agg(F.avg("score").alias("mean")))
    order = Window.partitionBy("conv_id").orderBy(F.desc("mean"), "leaf")
    chosen = branch.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches).drop("mean")
    text = escape(F.col("text"))
    turns = (paths.join(chosen, ["conv_id", "leaf"]).join(messages, ["conv_id", "node"])
             .withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(SAYS)))
             .withColumn("turn", F.concat("head", text, F.lit(END))))
    path = Window.partitionBy("conv_id", "leaf", "rank").orderBy(F.desc("up"))
    before = F.sum(F.length("turn")).over(path) - F.length("turn")
    span = F.struct((before + F.length("head")).alias("begin"), F.length(text).cast("long").alias("length"))
    placed = turns.select("conv_id", "leaf", "rank", "turn", (-F.col("up")).alias("at"),
                          F.when(F.col("role").isin(*learn), span).alias("span"))
    return (placed.groupBy("conv_id", "leaf", "rank").agg(F.array_sort(F.collect_list(F.struct("at", "turn", "span"))).alias("turns"))
            .select("conv_id", "leaf", "rank", F.array_join("turns.turn", "").alias("conversation"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("learn")))


def as_chain(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations ``conv_id, turn, role, text``: each answers the one before it.

    Rows that share a turn are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.where("conv_id is not null").withColumn("node", F.row_number().over(order).cast("long"))
            .select("conv_id", "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(None).cast("double").alias("score")))


def parse_turns(conversation: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation."""
    turns = F.filter(F.split(conversation, r"<\|start\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, SAYS, -1), END, 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and describe what can be read back from the result.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (roles and texts, each ended by a
    line feed), ``loss_chars`` and ``loss_sha256`` (the text inside the learnable spans)
    and ``formatted_chars``.
    """
    made = format_conversations(as_chain(turns)).withColumn("turns", parse_turns(F.col("conversation")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("learn", lambda s: unescape(F.substring(
        F.col("conversation"), (s["begin"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (made.withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars")))
