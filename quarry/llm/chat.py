"""Turn trees of replies into training conversations, one per path from a root to a leaf.

Everything here is DataFrame operations. Ancestors are found by self-joins
that double the distance each time, so a thread of a thousand turns takes ten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|`` (and one more into ``<\\|`` and so on), so that no marker is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def ancestors(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Ancestors at doubling distances, and the whole path above each node.

    Table k of the list has (tree, id, up), with the ancestor 2**k steps up,
    for the nodes that have one. The other table has (tree, id, up, steps,
    total), where ``total`` sums the scores of the ``steps`` nodes from the
    node to its root. A node whose path is complete takes no further part in
    the doubling, so one long thread doesn't make work for all others. Nodes
    on or below a cycle never end and are not in that table.
    """
    step = nodes.select("tree", "id", F.col("parent").alias("up"), F.lit(1).cast("bigint").alias("steps"),
                        F.col("score").alias("total")).checkpoint()
    levels, ended, n = [], step.filter("up is null"), step.count()
    while 1 << len(levels) <= n and (going := step.filter("up is not null")).head(1):
        levels.append(going.select("tree", "id", "up"))
        above = going.union(ended).select("tree", F.col("id").alias("up"), F.col("up").alias("up2"),
                                          F.col("steps").alias("steps2"), F.col("total").alias("total2"))
        step = going.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("up2").alias("up"), (F.col("steps") + F.col("steps2")).alias("steps"),
            (F.col("total") + F.col("total2")).alias("total")).checkpoint()
        ended = ended.union(step.filter("up is null"))
    # Written as one table, since Spark would repeat a later anti join for each part of the union.
    return levels, ended.checkpoint()


def reply_paths(nodes: DataFrame, branches: int | None) -> DataFrame:
    """(tree, leaf, branch, id, above) for the nodes of the best paths of each tree, ``above`` counted from the leaf."""
    levels, ended = ancestors(nodes)
    leaves = ended.join(nodes.select("tree", F.col("parent").alias("id")).distinct(), ["tree", "id"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "id")
    leaves = leaves.withColumn("branch", F.row_number().over(best))
    if branches is not None:
        leaves = leaves.filter(F.col("branch") <= branches)
    paths = leaves.select("tree", F.col("id").alias("leaf"), "branch", "id", F.lit(0).cast("bigint").alias("above"))
    for k, level in enumerate(levels):
        further = paths.join(level, ["tree", "id"]).select(
            "tree", "leaf", "branch", F.col("up").alias("id"), F.col("above") + (1 << k))
        paths = paths.union(further).checkpoint()
    return paths


def format_reply_trees(messages: DataFrame, branches: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """One conversation per path from a root to a leaf: tree, leaf, branch, formatted and learn.

    ``messages`` has tree, id, parent, role, text and score, with (tree, id)
    unique. Paths of a tree are ranked by their mean score (ties: by the leaf's
    id), and the first ``branches`` are kept, or all. ``learn`` lists the
    spans (start, length) of ``formatted``, in characters, that hold the texts
    with role ``learn_from``.

    A message whose parent is missing starts a path. Null roles and texts
    count as empty, a null score as 0. Messages on or below a cycle of replies
    are on no path and give nothing. Other columns are not read.
    """
    shared_dir(messages.sparkSession)
    ids = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("there"))
    nodes = messages.join(ids, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("there"), F.col("parent")).alias("parent"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turns = messages.select("tree", "id", F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body"),
                            F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("wanted"))
    path = Window.partitionBy("tree", "leaf", "branch").orderBy(F.desc("above"))
    turn = F.concat("head", "body", F.lit(END))
    start = F.sum(F.length(turn)).over(path) - F.length(turn) + F.length("head")
    parts = (reply_paths(nodes, branches).join(turns, ["tree", "id"])
             .select("tree", "leaf", "branch", "above", turn.alias("turn"),
                     F.when(F.col("wanted"), F.struct(start.alias("start"), F.length("body").alias("length"))).alias("span")))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("place"), "turn", "span")))
    return (parts.groupBy("tree", "leaf", "branch").agg(ordered.alias("parts"))
            .select("tree", "leaf", "branch", F.array_join(F.col("parts.turn"), "").alias("formatted"),
                    F.filter("parts.span", lambda x: x.isNotNull()).alias("learn")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as array<struct<role, text>>."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(
        unescape(F.split(x, r"<\|text\|>")[0]).alias("role"),
        unescape(F.split(F.split(x, r"<\|text\|>")[1], r"<\|end\|>")[0]).alias("text")))


def read_learned(formatted: Column, learn: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(learn, lambda x: unescape(
        F.substring(formatted, (x["start"] + 1).cast("int"), x["length"]))), "")


def threads(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations (conv_id, turn, role, text): each turn replies to the one before.

    Rows with the same or no turn are all kept, in the order of role and text,
    those without a turn last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    place = F.row_number().over(order).cast("bigint")
    return turns.select(F.col("conv_id").alias("tree"), place.alias("id"), (place - 1).alias("parent"), "role", "text",
                        F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and describe what can be read back from each.

    Returns conv_id, n_turns, a hash of all turns (role, line break, text, line
    break), length and hash of the text to learn from, and the formatted length.
    """
    done = format_reply_trees(threads(turns)).select(
        F.col("tree").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("learn")).alias("learned"))
    listed = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
