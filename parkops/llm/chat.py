"""Turn reply trees into single conversations and write each as one training text."""

from __future__ import annotations

import hashlib
import re
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.window import Window

from parkops.session import shared_dir

#: What may follow "<" or "[" in the control strings of common chat templates, this one's first.
_CONTROL = r"\||/?s>|/?INST\]|/?SYS>>"
_PLAIN = re.compile(rf"([<\[]\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\({_CONTROL})")
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

_FORMATTED = pa.struct([("text", pa.string()), ("loss", pa.list_(pa.struct([("first", pa.int64()), ("beyond", pa.int64())])))])


def escape(text: str) -> str:
    """Break up control strings with a backslash after their first character; one more if there are some already."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def write_turns(turns: list[tuple[str, str]], learned: tuple[str, ...] = ("assistant",)) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the character ranges that a model learns to write."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{quote(role, safe=' ')}|>\n", escape(text)
        if role in learned:
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "<|end|>\n"]
        at += len(head) + len(body) + len("<|end|>\n")
    return "".join(parts), loss


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a text that ``write_turns`` made."""
    return [(unquote(role), unescape(body)) for role, body in _TURN.findall(text)]


def replies_of(conversations: DataFrame) -> DataFrame:
    """Linear ``conversations`` (conv_id, turn, role, text) as messages that each answer the one before.

    Repeated turns stay, ordered by role and text; turns without a number come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("tree_id"), at.alias("message_id"), F.nullif(at - 1, F.lit(0)).alias("parent_id"),
                                "role", "text", F.lit(0.0).alias("score"))


def choose_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The best root-to-leaf paths of reply trees: tree_id, branch, depth, role and text of every message on them.

    ``messages``: tree_id, message_id, parent_id (null for a root), role, text,
    score.  Self-joins that double their reach each time collect the ancestors
    of every leaf, so a thread of n messages takes log2(n) of them.  Branches
    rank by mean score, missing scores as 0, then by the leaf's id; ``keep``
    of each tree stay.

    An answer to a message that isn't there starts a path of its own.  Replies
    that only lead round in a circle have no root and are left out.  Of rows
    with the same tree and message id the first by content counts.
    """
    shared_dir(messages.sparkSession)
    key = lambda message: F.struct(F.col("tree_id").alias("tree"), F.col(message).cast("string").alias("message"))
    unique = (messages.groupBy("tree_id", "message_id").agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("m"))
              .select("tree_id", "message_id", "m.*"))
    rows = unique.select(key("message_id").alias("id"), F.when(F.col("parent_id").isNotNull(), key("parent_id")).alias("up"), "message_id",
                         "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    there = rows.select(F.col("id").alias("up"), F.lit(True).alias("there"))
    rows = rows.join(there, "up", "left").withColumn("up", F.when(F.col("there"), F.col("up"))).drop("there").checkpoint()

    jumps = rows.where("up IS NOT NULL").select("id", "up")
    paths = rows.join(jumps.select(F.col("up").alias("id")), "id", "left_anti").select(F.col("id").alias("leaf"), "id", F.lit(0).alias("depth"))
    most = rows.groupBy("id.tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < most and not jumps.isEmpty():
        further = paths.join(jumps, "id").select("leaf", F.col("up").alias("id"), (F.col("depth") + reach).alias("depth"))
        paths = paths.unionByName(further).checkpoint()
        jumps = jumps.join(jumps.select(F.col("id").alias("up"), F.col("up").alias("top")), "up").select("id", F.col("top").alias("up")).checkpoint()
        reach *= 2

    members = paths.join(rows, "id")
    branches = members.groupBy("leaf").agg(F.avg("score").alias("mean"), F.bool_or(F.isnull("up")).alias("rooted"),
                                           F.min_by("message_id", "depth").alias("last")).where("rooted")
    best = Window.partitionBy("leaf.tree").orderBy(F.desc("mean"), "last")
    chosen = branches.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= keep).select("leaf", "branch")
    return members.join(chosen, "leaf").select(F.col("leaf.tree").alias("tree_id"), "branch", "depth", "role", "text")


def format_conversations(messages: DataFrame, keep: int = 1) -> DataFrame:
    """One training text for each chosen path of the reply trees ``messages``; see ``choose_paths``.

    Returns tree_id, branch, text and loss, the character ranges of the
    assistant's texts.  Turns are marked, and control strings inside texts are
    escaped so that ``read_turns`` gives back every turn.  Null texts and
    roles count as empty; an empty table gives no rows.
    """
    def write(batch: pa.Array) -> pa.Array:
        out = []
        for turns in batch:
            text, loss = write_turns([(t["role"], t["text"]) for t in turns.as_py()])
            out.append({"text": text, "loss": [{"first": a, "beyond": b} for a, b in loss]})
        return pa.array(out, _FORMATTED)

    turn = F.struct((-F.col("depth")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = choose_paths(messages, keep).groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    formatted = F.arrow_udf(write, from_arrow_type(_FORMATTED))(F.col("turns"))
    return turns.select("tree_id", "branch", formatted.alias("f")).select("tree_id", "branch", "f.text", "f.loss")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted texts: turns, and the text that a model learns from."""
    kind = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())])

    def read(texts: pa.Array, losses: pa.Array) -> pa.Array:
        out = []
        for text, loss in zip(texts.to_pylist(), losses.to_pylist()):
            turns, learned = read_turns(text), "".join(unescape(text[x["first"]:x["beyond"]]) for x in loss)
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            out.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                        "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest()})
        return pa.array(out, kind)

    return (formatted.withColumn("d", F.arrow_udf(read, from_arrow_type(kind))("text", "loss"))
            .select(F.col("tree_id").alias("conv_id"), "d.*", F.length("text").cast("long").alias("formatted_chars")))
