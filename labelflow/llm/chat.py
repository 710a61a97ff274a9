"""Reply trees of chat messages, formatted as training conversations.

Messages that answer the same message form branches.  Self-joins over ancestors
1, 2, 4, ... steps away give every message its depth and the score of its path,
so a tree of depth d takes about log2(d) joins.  The leaves of each tree are
ranked by the mean score of their path, and each chosen path becomes one text::

    <|im_start|>user
    How are you?<|im_end|>
    <|im_start|>assistant
    Fine.<|im_end|>

Control strings inside messages are broken up by an escape that can be undone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.session import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates use as control tokens, by what follows their first character.
_CONTROL = r"([<\[])(?=\|im_(?:start|end)\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    r"""A backslash becomes ``\b``, and ``\-`` follows a control string's first character."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\b")), _CONTROL, r"$1\\-")


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\-"), F.lit("")), F.lit("\\b"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("\\n"), F.lit("\n")))


def best_paths(spark: SparkSession, messages: DataFrame, paths: int = 1) -> DataFrame:
    """The messages on the ``paths`` best root-to-leaf paths of each tree.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent`` and
    ``score``.  A message without a parent in its tree is a root; a null score
    counts as 0.  Returns ``tree``, ``leaf``, ``rank`` from 1, ``id`` and
    ``depth`` from 1.  Equal means rank by the leaf's id.  Messages that answer
    each other in a circle have no leaf and are left out.
    """
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("tree", F.col("id").alias("parent"))
    known = nodes.join(parents.withColumn("known", F.lit(True)), ["tree", "parent"], "left")
    first = materialize(spark, known.select(
        "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).alias("depth"),
        F.col("score").cast("double").alias("total")), "replies")
    whole, steps = first.where("up is null"), [first.where("up is not null")]
    left = steps[0].count()
    while left:
        above = steps[-1].unionByName(whole).select(
            "tree", F.col("id").alias("up"), F.col("up").alias("next"),
            F.col("depth").alias("more"), F.col("total").alias("plus"))
        joined = materialize(spark, steps[-1].join(above, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("plus")).alias("total")), "replies")
        whole = whole.unionByName(joined.where("up is null"))
        steps.append(joined.where("up is not null"))
        before, left = left, steps[-1].count()
        if left == before:  # only circles are left
            break
    leaves = whole.join(steps[0].select("tree", F.col("up").alias("id")), ["tree", "id"],
                        "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "id")
    on_path = (leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= paths)
               .select("tree", F.col("id").alias("leaf"), "rank", "id"))
    for step in steps[:-1]:
        on_path = on_path.unionByName(on_path.join(step, ["tree", "id"]).select(
            "tree", "leaf", "rank", F.col("up").alias("id")))
        on_path = materialize(spark, on_path, "paths")
    return on_path.join(whole.select("tree", "id", "depth"), ["tree", "id"])


def format_trees(spark: SparkSession, messages: DataFrame, paths: int = 1) -> DataFrame:
    """One formatted conversation per chosen path: ``tree``, ``rank``, ``formatted``, ``loss``.

    ``messages`` also has ``role`` and ``text``; nulls there count as empty.
    ``loss`` lists the parts to learn from, the texts of ``assistant`` messages,
    each with its first character (from 0) and length in ``formatted``.
    """
    texts = messages.select("tree", "id", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    turns = best_paths(spark, messages, paths).join(texts, ["tree", "id"]).select(
        "tree", "rank", "depth", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    order = (Window.partitionBy("tree", "rank").orderBy("depth")
             .rowsBetween(Window.unboundedPreceding, -1))
    size = F.length("head") + F.length("body") + len(END)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(order), F.lit(0))
                             + F.length("head"))
    parts = F.array_sort(F.collect_list(F.struct("depth", "head", "body", "role", "start")))
    learnt = F.filter("parts", lambda p: p["role"] == "assistant")
    return (turns.groupBy("tree", "rank").agg(parts.alias("parts")).select(
        "tree", "rank", F.array_join(F.transform(
            "parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.transform(learnt, lambda p: F.struct(
            p["start"].cast("int").alias("start"), F.length(p["body"]).alias("length"))).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: structs of ``role`` and ``text``."""
    turns = F.split(formatted, r"\Q<|im_end|>\E\n")
    turns = F.slice(turns, 1, F.size(turns) - 1)
    return F.transform(turns, lambda t: F.struct(
        _unescape_role(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text")))


def as_replies(conversations: DataFrame) -> DataFrame:
    """Rows of linear conversations as messages that each answer the one before.

    Rows follow each other by ``turn``, nulls first, then by role and text.  Rows
    with a null ``conv_id`` form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select(F.struct("conv_id").alias("tree"), "role", "text",
                                F.row_number().over(order).alias("id"))
    return rows.withColumn("parent", F.col("id") - 1).withColumn("score", F.lit(0.0))


def conversation_digests(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and hashes."""
    formatted = format_trees(spark, materialize(spark, as_replies(conversations), "messages"))
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss", lambda p: unescape(
        F.substr("formatted", p["start"] + 1, p["length"]))), "")
    return (formatted.withColumn("turns", turns).withColumn("learnt", learnt).select(
        "tree.conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars")))
