"""Conversations for training, taken from trees of replies.

Every message names the one it answers.  Repeated self-joins, each spanning
twice as many replies as the last, walk from the leaves to the root of each
tree.  They first add up the scores on the way, one row per leaf, so that the
branches of a tree can be ranked by the mean score of their messages.  Only the
chosen branches are then written out, as one formatted conversation each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.spans import let, starts

#: Control strings around the role and the text of a turn.
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings: each run of bars after a ``<`` gets one more."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _jumps(nodes: DataFrame) -> list[DataFrame]:
    """For each power of two, the message that many replies above each message.

    Each table has tree_id, node, up and total, the scores of the messages
    passed from node on.  Messages whose replies go round in a circle never
    reach a root; the last table holds them once it spans more messages than exist.
    """
    parents = nodes.select("tree_id", F.col("node").alias("up"))
    step = nodes.where("parent is not null").selectExpr("tree_id", "node", "parent as up", "score as total")
    step = step.join(parents, ["tree_id", "up"]).checkpoint()
    steps, most = [], nodes.count()
    while not step.isEmpty():
        steps.append(step)
        if 1 << (len(steps) - 1) > most:
            break
        further = step.selectExpr("tree_id", "node as up", "up as top", "total as more")
        step = (
            step.join(further, ["tree_id", "up"])
            .selectExpr("tree_id", "node", "top as up", "total + more as total")
            .checkpoint()
        )
    return steps


def _ranked_leaves(leaves: DataFrame, steps: list[DataFrame], nodes: DataFrame, branches: int) -> DataFrame:
    """The leaves of the best ``branches`` paths of each tree, with their rank.

    Each leaf takes the widest jumps first and so lands on its root.  Leaves
    below messages that answer each other in a circle have none and drop out.
    """
    found = leaves.selectExpr("tree_id", "node as leaf_id", "node as at", "0L as height", "double(0) as below")
    for i, step in reversed(list(enumerate(steps))):
        found = found.join(step.withColumnRenamed("node", "at"), ["tree_id", "at"], "left").selectExpr(
            "tree_id",
            "leaf_id",
            "coalesce(up, at) as at",
            f"height + if(up is null, 0L, {1 << i}L) as height",
            "below + coalesce(total, 0) as below",
        )
    parents = nodes.select("tree_id", F.col("node").alias("parent"))
    roots = nodes.join(parents, ["tree_id", "parent"], "left_anti")
    mean = (F.col("below") + F.col("score")) / (F.col("height") + 1)
    best = Window.partitionBy("tree_id").orderBy(F.desc("mean"), F.desc("height"), "leaf_id")
    return (
        found.join(roots.select("tree_id", F.col("node").alias("at"), "score"), ["tree_id", "at"])
        .withColumn("mean", mean)
        .withColumn("branch", F.row_number().over(best))
        .where(F.col("branch") <= branches)
        .select("tree_id", "leaf_id", "branch")
    )


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best ``branches`` root-to-leaf paths of each tree.

    Takes tree_id, message_id, parent_id and score.  Returns tree_id, leaf_id,
    branch (1 for the best), message_id and height (replies below it on the
    path).  A null score counts 0.  A message whose parent is null or missing
    is a root.  Equal scores go to the longer path, then the smaller leaf_id.
    Rows without tree_id or message_id, and messages that answer themselves by
    way of others, are on no path.
    """
    nodes = (
        messages.where("tree_id is not null and message_id is not null")
        .groupBy("tree_id", F.col("message_id").alias("node"))
        .agg(F.min("parent_id").alias("parent"), F.max(F.coalesce("score", F.lit(0.0))).alias("score"))
        .checkpoint()
    )
    steps = _jumps(nodes)
    leaves = nodes.join(
        nodes.select("tree_id", F.col("parent").alias("node")), ["tree_id", "node"], "left_anti"
    )
    chosen = _ranked_leaves(leaves, steps, nodes, branches)
    reached = chosen.selectExpr("tree_id", "leaf_id", "branch", "leaf_id as message_id", "0L as height").checkpoint()
    for i, step in enumerate(steps):
        higher = step.selectExpr("tree_id", "node as message_id", "up")
        moved = reached.join(higher, ["tree_id", "message_id"]).selectExpr(
            "tree_id", "leaf_id", "branch", "up as message_id", f"height + {1 << i}L as height"
        )
        reached = reached.unionByName(moved).checkpoint()
    return reached


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best paths of each reply tree as conversations.

    Takes tree_id, message_id, parent_id, role, text and score; other columns
    are ignored.  Returns tree_id, leaf_id, branch, n_turns, formatted, and
    trained, the spans (code points, end exclusive) of the assistant's texts,
    which a loss mask covers.  Null roles and texts are empty.  Of rows that
    repeat a message_id within a tree, the last by role and text counts.
    Control strings inside roles and texts are escaped; ``unescape`` restores them.
    """
    said = F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    texts = messages.groupBy("tree_id", "message_id").agg(F.max(said).alias("said"))
    turn = F.struct(-F.col("height"), F.col("said.role").alias("role"), escape(F.col("said.text")).alias("text"))
    turns = (
        reply_paths(messages, branches)
        .join(texts, ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id", "branch")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    )
    pieces = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT)), t["text"], F.lit(END)),
        )
    )

    def spans(at: Column) -> Column:
        every = F.transform(
            "turns",
            lambda t, i: F.struct(
                t["role"].alias("role"),
                F.get(at, 3 * i + 1).alias("start"),
                (F.get(at, 3 * i + 1) + F.length(t["text"])).alias("end"),
            ),
        )
        trained = F.filter(every, lambda s: s["role"] == TRAINED_ROLE)
        return F.transform(trained, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    lengths = F.transform(pieces, lambda p: F.length(p).cast("long"))
    return turns.select(
        "tree_id",
        "leaf_id",
        "branch",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(pieces, "").alias("formatted"),
        let(starts(lengths), spans).alias("trained"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array<struct<role, text>>, unescaped."""
    turns = F.split(formatted, r"<\|end\|>", -1)
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)
    return F.transform(
        turns,
        lambda t: let(
            F.split(t, r"<\|start\|>|<\|text\|>", -1),
            lambda part: F.struct(
                unescape(F.get(part, F.lit(1))).alias("role"), unescape(F.get(part, F.lit(2))).alias("text")
            ),
        ),
    )


def conversation_trees(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as reply trees without side branches.

    Each row answers the one before it by turn; rows of the same turn follow
    each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("message_id"), "role", "text"
    )
    return rows.withColumn("parent_id", F.nullif(F.col("message_id") - 1, F.lit(0))).withColumn(
        "score", F.lit(None).cast("double")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and digest what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 over the parsed turns, loss_chars and
    loss_sha256 over the text under the loss mask, and formatted_chars.
    """
    formatted = format_conversations(conversation_trees(conversations)).withColumn(
        "turns", parse_turns(F.col("formatted"))
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.array_join(
        F.transform(
            "trained",
            lambda s: unescape(
                F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
            ),
        ),
        "",
    )
    return formatted.withColumn("masked", masked).select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
