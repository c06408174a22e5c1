"""Conversations from messages that quote each other.

Lines that start with `>` are quoted, once per `>`.  Runs of lines of one level are
passages; a passage is known by a hash of its words, so a quote that was wrapped anew still
matches.  So are its sentences and lines, for quotes that were trimmed or have answers between
their lines.  A message answers the latest message whose own words it quotes at the first level.
Following those links gives each message its conversation and its depth in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palate.llm.store import stored

_MARKS = r"^[ \t>]*>[ \t]?"
# The line that mail programs put above a quote, in English, French, German and Spanish.
_INTRODUCTION = r"^(?:On .+ wrote|Le .+ a écrit|Am .+ schrieb.*|El .+ escribió) ?:[ \t\r]*$"
_MESSAGE = ["mailbox", "position"]
LEAST_WORDS = 3  # shorter sentences and lines, such as greetings, do not identify a longer quote


def passages(messages: DataFrame) -> DataFrame:
    """`mailbox, position, first_line, level, words, text`: runs of lines of one quote level.
    Blank lines end a run."""
    lines = messages.select(*_MESSAGE, F.posexplode(F.split("text", "\n", -1)).alias("line", "raw"))
    marks = F.regexp_extract("raw", _MARKS, 0)
    lines = lines.select(
        *_MESSAGE, "line", F.regexp_count(marks, F.lit(">")).alias("level"), F.regexp_replace("raw", _MARKS, "").alias("content"))
    lines = lines.withColumn("blank", F.trim(F.regexp_replace("content", r"\s+", " ")) == "")
    in_order = Window.partitionBy(*_MESSAGE).orderBy("line")
    before = F.lag(F.struct("level", "blank")).over(in_order)
    starts = before.isNull() | (before["level"] != F.col("level")) | (before["blank"] != F.col("blank"))
    runs = lines.withColumn("run", F.sum(F.when(starts, 1).otherwise(0)).over(in_order))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "content"))), lambda x: x["content"]), "\n")
    return (runs.groupBy(*_MESSAGE, "run", "level").agg(F.min("line").alias("first_line"), text.alias("text"))
            .withColumn("words", F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))))


def _units(parts: DataFrame) -> DataFrame:
    """`mailbox, position, first_line, level, whole, n_words, key`: each passage as a whole, and
    its different sentences and lines."""
    one_space = lambda text: F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    pieces = F.array_distinct(F.concat(F.split("words", r"(?<=[.!?…]) "), F.transform(F.split("text", "\n"), one_space)))
    pieces = F.filter(pieces, lambda piece: (piece != "") & (piece != F.col("words")))
    unit = lambda piece, whole: F.struct(F.lit(whole).alias("whole"), F.size(F.split(piece, " ")).alias("n_words"),
                                         F.struct(F.xxhash64(piece), F.hash(piece)).alias("key"))
    units = F.concat(F.array(unit(F.col("words"), True)), F.transform(pieces, lambda piece: unit(piece, False)))
    return parts.where("words <> ''").select(*_MESSAGE, "first_line", "level", F.inline(units))


def _threads(links: DataFrame) -> DataFrame:
    """`mailbox, position, root, depth` from `mailbox, position, parent`; each round doubles
    the distance that every message sees towards its root."""
    state = stored(links.select(*_MESSAGE, F.coalesce("parent", "position").alias("root"),
                                F.col("parent").isNotNull().cast("long").alias("depth")), "threads")
    while True:
        above = state.select("mailbox", F.col("position").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        step = stored(state.join(above, ["mailbox", "root"]).select(
            *_MESSAGE, F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "more"), "threads")
        state = step.drop("more")
        if step.where("more > 0").isEmpty():
            return state


def link_quotes(messages: DataFrame, mailbox_col: str, position_col: str, text_col: str) -> DataFrame:
    """One row per message: `mailbox, position, parent, root, depth, n_quotes, n_linked, text`.

    `mailbox` names messages that can quote each other, `position` orders them.  `parent` is
    the position of the message answered (null if none), `root` that of the conversation's
    first message; root, depth and position put a conversation in reply order.  `text` is
    the message without quotes and their introductions.  `n_quotes` counts quoted passages
    of any level, and `n_linked` those found in an earlier message, whole or in part; a passage
    belongs to the first message that wrote it, and else to the last one that first wrote one of
    its sentences or lines.  Rows without mailbox or position are left out; of rows
    with the same two, the one with the smallest text stays.  A null text is an empty one.
    """
    unique = (messages.select(F.col(mailbox_col).alias("mailbox"), F.col(position_col).alias("position"),
                              F.coalesce(F.col(text_col), F.lit("")).alias("text"))
              .where("mailbox is not null and position is not null").groupBy(*_MESSAGE).agg(F.min("text").alias("text")))
    parts = stored(passages(unique), "passages")
    units = _units(parts)
    written = units.where("level = 0").groupBy("mailbox", "key").agg(
        F.min("position").alias("any_origin"), F.min(F.when(F.col("whole"), F.col("position"))).alias("whole_origin"))
    quotes = units.where("level > 0").where(F.col("whole") | (F.col("n_words") >= LEAST_WORDS))
    earlier = lambda origin: F.when(F.col(origin) < F.col("position"), F.col(origin))
    linked = (quotes.join(written, ["mailbox", "key"], "left").groupBy(*_MESSAGE, "first_line", "level")
              .agg(F.max(F.when(F.col("whole"), earlier("whole_origin"))).alias("whole_origin"), F.max(earlier("any_origin")).alias("any_origin"))
              .withColumn("origin", F.coalesce("whole_origin", "any_origin"))
              .groupBy(*_MESSAGE).agg(F.max(F.when(F.col("level") == 1, F.col("origin"))).alias("parent"),
                                      F.count(F.lit(1)).alias("n_quotes"), F.count("origin").alias("n_linked")))
    own = F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("level") == 0, F.struct("first_line", "text")))),
                                   lambda x: x["text"]), "\n")
    bare = parts.groupBy(*_MESSAGE).agg(own.alias("text"))
    bare = bare.withColumn("text", F.trim(F.regexp_replace("text", f"(?m){_INTRODUCTION}", "")))
    replies = stored(bare.join(linked, _MESSAGE, "left"), "replies")
    return (replies.join(_threads(replies), _MESSAGE)
            .select(*_MESSAGE, "parent", "root", "depth", F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"),
                    F.coalesce("n_linked", F.lit(0)).alias("n_linked"), "text"))
