"""Chat formatting of reply trees.

Messages form trees by their parent.  Every path from a root to a leaf is one
possible conversation.  Paths are enumerated by self-joins that double their
reach each time, so a thread of n messages takes log2(n) joins; the paths of a
tree are ranked by the sum of their scores and the best are formatted.

A turn is written as ``<s>role``, a line break, the text and ``</s>``.  Control
strings inside roles and texts are written as entities and read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palletline.llm.tables import saved

OPEN, CLOSE = "<s>", "</s>"
# Characters that start a control string of this or a common other template.
_CONTROL = [(r"<(?=/?s>|/?<?SYS>>|\|)", "<", "&lt;"), (r"\[(?=/?INST\])", "[", "&lsqb;")]


def escape(text: Column) -> Column:
    text = F.regexp_replace(text, r"&(?=(?:amp|lt|lsqb|nl);)", "&amp;")
    for pattern, _, entity in _CONTROL:
        text = F.regexp_replace(text, pattern, entity)
    return text


def unescape(text: Column) -> Column:
    for _, plain, entity in _CONTROL:
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return F.replace(F.replace(text, F.lit("&nl;"), F.lit("\n")), F.lit("&amp;"), F.lit("&"))


def linear_threads(turns: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns, as reply trees: each row answers
    the one before it.  Equal turn numbers follow by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    return turns.select(
        F.col("conv_id").alias("tree"), F.struct("conv_id", at.alias("at")).alias("message"),
        F.when(at > 1, F.struct("conv_id", (at - 1).alias("at"))).alias("parent"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.lit(0.0).alias("score"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message on each root-to-leaf path: (``leaf``, ``message``, ``up``),
    with ``up`` the steps from the leaf.  A reply whose parent is missing starts
    a tree of its own; messages that hang on a circle of replies have no root
    and give no path."""
    nodes = messages.select("message")
    jumps = saved(messages.where("parent is not null").select("message", "parent")
                  .join(nodes.select(F.col("message").alias("parent")), "parent", "left_semi")
                  .select("message", F.col("parent").alias("target")), "jumps")
    leaves = nodes.join(jumps.select(F.col("target").alias("message")).distinct(), "message", "left_anti")
    paths = leaves.select(F.col("message").alias("leaf"), "message", F.lit(0).cast("bigint").alias("up"))
    reach, total = 1, jumps.count()
    while reach <= total and not jumps.isEmpty():
        further = paths.join(jumps, "message").select("leaf", F.col("target").alias("message"),
                                                      (F.col("up") + reach).alias("up"))
        paths = saved(paths.unionByName(further), "paths")
        onward = jumps.select(F.col("message").alias("target"), F.col("target").alias("next"))
        jumps = saved(jumps.join(onward, "target").select("message", F.col("next").alias("target")), "jumps")
        reach *= 2
    endless = paths.join(jumps.select("message"), "message", "left_semi").select("leaf").distinct()
    return paths.join(endless, "leaf", "left_anti")


def format_threads(messages: DataFrame, best: int = 1) -> DataFrame:
    """Format the ``best`` highest-scoring paths of each tree.

    ``messages``: ``tree``, ``message``, ``parent``, ``role``, ``text``, ``score``.
    Returns ``tree``, ``branch`` (1 is the best), ``formatted`` and
    ``loss_spans`` (``start`` and ``chars`` of each assistant text in it).
    Equal scores rank the longer path first, then the smaller leaf.
    """
    messages = saved(messages, "messages")
    paths = reply_paths(messages)
    placed = paths.join(messages.select("tree", "message", "score"), "message")
    scored = placed.groupBy("tree", "leaf").agg(F.sum("score").alias("total"), F.count("*").alias("turns"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), F.desc("turns"), "leaf"))
    chosen = scored.withColumn("branch", rank).where(F.col("branch") <= best).select("leaf", "branch", "turns")

    body = escape(F.col("text"))
    head = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("&nl;")), F.lit("\n"))
    turns = (paths.join(chosen, "leaf").join(messages.select("tree", "message", "role", "text"), "message")
             .select("tree", "branch", (F.col("turns") - F.col("up")).alias("at"), head.alias("head"),
                     body.alias("body"), (F.col("role") == "assistant").alias("loss")))
    path = Window.partitionBy("tree", "branch").orderBy("at")
    size = F.char_length("head") + F.char_length("body") + len(CLOSE)
    start = F.sum(size).over(path) - F.char_length("body") - len(CLOSE)
    turns = turns.withColumn("start", start).groupBy("tree", "branch").agg(F.sort_array(F.collect_list(F.struct(
        "at", F.concat("head", "body", F.lit(CLOSE)).alias("turn"), "start",
        F.char_length("body").cast("bigint").alias("chars"), "loss"))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["loss"]),
                        lambda t: F.struct(t["start"].alias("start"), t["chars"].alias("chars")))
    return turns.select("tree", "branch", F.array_join(F.col("turns.turn"), "").alias("formatted"),
                        spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into (``role``, ``text``) turns."""
    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        return F.struct(unescape(F.substring(part, F.lit(len(OPEN) + 1), line - len(OPEN) - 1)).alias("role"),
                        unescape(F.substring(part, line + 1, F.char_length(part))).alias("text"))
    return F.transform(F.filter(F.split(formatted, CLOSE), lambda part: part != ""), turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as the assistant said it."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["chars"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from them."""
    out = format_threads(linear_threads(turns)).withColumn("turns", read_turns(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (out.withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
            .select(F.col("tree").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("bigint").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("bigint").alias("formatted_chars"), "formatted", "loss_spans"))
