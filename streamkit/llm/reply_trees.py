"""Conversations for training, from trees of replies.

Every message names the one it answers.  Self-joins that double their reach
find each leaf's path to the root; paths are ranked by the sum of their
messages' scores, and each chosen one is formatted as one conversation.

A turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed.  A text that itself holds ``<|`` gets a backslash in between, which
`read_conversation` takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamkit.llm.common import saved

START, STOP = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role ends at the line feed, so one inside it is written as ``\\n``."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_conversation(turns: list[tuple[str, str]], learnt: str = "assistant") -> tuple[str, list[list[int]]]:
    """The formatted text of (role, text) ``turns``, and where the texts of role ``learnt`` begin and end in it."""
    parts, mask, length = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == learnt:
            mask.append([length + len(head), length + len(head) + len(body)])
        parts += [head, body, f"{STOP}\n"]
        length += sum(map(len, parts[-3:]))
    return "".join(parts), mask


def read_conversation(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    return [(unescape_role(m[1]), unescape(m[2])) for m in TURN.finditer(text)]


def best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of each tree: ``leaf``, ``branch`` (from 1), ``message_id``, ``depth``."""
    reach = messages.select("tree_id", "message_id", F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("weight"), F.lit(1).alias("depth"))
    known = messages.select(F.col("message_id").alias("known"))
    reach = saved(reach.join(known, F.col("up") == F.col("known"), "left").select(
        "tree_id", "message_id", F.col("known").alias("up"), "weight", "depth"), "reach")
    # jumps[k] leads 2^k messages up; weight and depth add up on the way to the root, where a message is done
    jumps, done = [], reach.where("up is null")
    while not (open_ := reach.where("up is not null")).isEmpty():
        jumps.append(open_.select(F.col("message_id").alias("from"), F.col("up").alias("to")))
        above = done.union(open_).select(F.col("message_id").alias("via"), F.col("up").alias("next"), F.col("weight").alias("more"), F.col("depth").alias("further"))
        reach = saved(open_.join(above, F.col("up") == F.col("via")).select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("weight") + F.col("more")).alias("weight"), (F.col("depth") + F.col("further")).alias("depth")), "reach")
        done = done.union(reach.where("up is null"))
        if len(jumps) > 40:
            raise ValueError("messages answer each other in a circle")
    answered = messages.select(F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    leaves = done.join(answered, "message_id", "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("weight"), "message_id"))
    path = saved(leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select(F.col("message_id").alias("leaf"), "branch", "message_id"), "path")
    for jump in reversed(jumps):  # all sums of jumps reach every message above the leaf once
        further = path.join(jump, F.col("message_id") == F.col("from")).select("leaf", "branch", F.col("to").alias("message_id"))
        path = path.union(saved(further, "path"))
    return path.join(done.select("message_id", "depth"), "message_id")


def conversations_of(messages: DataFrame, branches: int = 1, learnt: str = "assistant") -> DataFrame:
    """Format the best ``branches`` paths of every reply tree, each as one conversation.

    ``messages`` has ``tree_id``, ``message_id`` (unique), ``parent_id`` (null
    for a root), ``role``, ``text`` and ``score``; other columns are ignored.
    Returns ``tree_id``, ``branch`` (1 is best), ``formatted`` and ``mask``, the
    begin and end of each text by role ``learnt`` in code points.

    Null roles and texts are empty and a null score is 0.  A message whose
    parent is missing is a root.  Equal scores go by the smaller leaf id.  A
    circle of replies raises an error.
    """
    path = best_paths(messages, branches)
    turn = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = path.join(messages.select("tree_id", "message_id", "role", "text"), "message_id").groupBy("tree_id", "leaf", "branch").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [format_conversation([(t["role"], t["text"]) for t in turns], learnt) for turns in batch["turns"]]
            yield pd.DataFrame({"tree_id": batch["tree_id"], "branch": batch["branch"], "formatted": [x[0] for x in done], "mask": [x[1] for x in done]})

    tree = dict(messages.dtypes)["tree_id"]
    return whole.select("tree_id", "branch", "turns").mapInPandas(run, f"tree_id {tree}, branch int, formatted string, mask array<array<long>>")


def as_replies(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees in which each turn answers the one before.

    Rows with equal turns go by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    placed = turns.select("conv_id", "role", "text", place.alias("place"), F.col("conv_id").isNull().alias("unnamed"))
    return placed.select(
        F.col("conv_id").alias("tree_id"), F.xxhash64("conv_id", "unnamed", "place").alias("message_id"),
        F.when(F.col("place") > 1, F.xxhash64("conv_id", "unnamed", F.col("place") - 1)).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Count and digest what formatted conversations say, read from their text and mask alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, a line feed after each), ``loss_chars`` and ``loss_sha256`` (the texts
    under the mask) and ``formatted_chars``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [read_conversation(x) for x in batch["formatted"]]
            yield pd.DataFrame({
                "conv_id": batch["tree_id"],
                "n_turns": [len(t) for t in turns],
                "said": ["".join(f"{role}\n{text}\n" for role, text in t) for t in turns],
                "learnt": ["".join(unescape(x[a:b]) for a, b in mask) for x, mask in zip(batch["formatted"], batch["mask"], strict=True)],
                "formatted_chars": [len(x) for x in batch["formatted"]],
            })

    read = formatted.select("tree_id", "formatted", "mask").mapInPandas(run, "conv_id long, n_turns long, said string, learnt string, formatted_chars long")
    return read.select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
                       F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
