"""Conversations from messages that quote each other, as in mail and forums.

A message's lines begin with as many ``>`` as their quote level. Its own lines are
the body; each run of lines quoted at one level is a passage, however deep. Passages
and bodies are compared as a whole, by paragraph and by line, so a reply may quote
only parts. Their words are compared by digest (case and white space don't count),
and a message replies to the one it quotes at the lowest level it can be linked at:
best to one whose body and own quotation it repeats, else to one that holds a whole
passage, else to the one with the most text in common over all parts. The original of
a part is the earliest message, by id, whose body, paragraph or line it is. A short
part that several messages hold, such as "Thanks!", links only if it is the whole
passage. Replies then form trees, and each message gets its tree and its depth there.

NULL and empty messages are kept, with NULL or empty bodies, and link with nothing.
Rows that repeat an id share the links of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

MARKS = "^(?:> ?+)++"
SHORT_WORDS = 5


def _passages(text: str) -> Column:
    """Runs of lines quoted at one level: the level, and the lines without quote marks."""

    def numbered(line: Column) -> Column:
        level = F.length(F.replace(F.regexp_extract(line, MARKS, 0), F.lit(" "), F.lit("")))
        return F.concat(level.cast("string"), F.lit(":"), F.regexp_replace(line, MARKS, ""), F.lit("\n"))

    lines = F.array_join(F.transform(F.split(text, "\n"), numbered), "")
    runs = F.regexp_extract_all(lines, F.lit(r"(\d++):[^\n]*+\n(?:\1:[^\n]*+\n)*+"), F.lit(0))
    level = lambda run: F.substring_index(run, ":", 1).cast("int")
    passages = F.transform(runs, lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, r"(?dm)^\d++:", "").alias("lines")))
    return F.filter(passages, lambda x: x["level"] > 0)


def _words(passage: Column) -> Column:
    """A passage's words without quote marks, in lower case, with single spaces."""
    plain = F.regexp_replace(passage, "(?m)^(?:> ?)++", "")
    return F.trim(F.lower(F.regexp_replace(plain, r"\s++", " ")))


def _parts(passage: Column) -> Column:
    """The words of a passage as a whole, of its paragraphs and of its lines."""
    parts = F.concat(F.array(passage), F.split(passage, r"\n\s*\n"), F.split(passage, "\n"))
    return F.array_distinct(F.filter(F.transform(parts, _words), lambda x: x != ""))


def without_quotes(text: str) -> Column:
    """A message's own lines."""
    return F.regexp_replace(F.regexp_replace(text, r"(?m)^>[^\n]*+\n?+", ""), r"^\n++|\n++$", "")


def link_replies(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """(id, parent): the message that each reply quotes; only replies whose original is found."""
    given = messages.select(F.col(key).alias("id"), F.regexp_replace(text, "\r\n?", "\n").alias("text")).where("id is not null and text is not null")
    given = given.withColumns({"body": without_quotes("text"), "passages": _passages("text")})
    nested = [F.array_join(F.transform(F.filter("passages", lambda x: x["level"] == k), lambda x: _words(x["lines"])), "\n") for k in (1, 2)]

    def digest(*parts: Column) -> Column:
        return F.unhex(F.md5(F.concat_ws("\x01", *parts)))

    own = F.transform(_parts(F.col("body")), lambda x: digest(x))
    whole = F.when(_words(F.col("body")) != "", F.array(digest(_words(F.col("body")), nested[0])))
    originals = given.select("id", F.explode(F.concat(own, F.coalesce(whole, F.array().cast("array<binary>")))).alias("digest"))
    originals = originals.groupBy("digest").agg(F.min("id").alias("parent"), (F.min("id") < F.max("id")).alias("shared"))

    def part(level: Column, whole: Column, words: Column, key: Column) -> Column:
        short = F.size(F.split(words, " ")) < SHORT_WORDS
        return F.struct(level.alias("level"), whole.alias("whole"), short.alias("short"), F.length(words).alias("size"), key.alias("digest"))

    def quoted(passage: Column) -> Column:
        return F.transform(_parts(passage["lines"]), lambda x: part(-passage["level"], x == _words(passage["lines"]), x, digest(x)))

    found = F.flatten(F.transform("passages", quoted))
    context = F.when(nested[0] != "", F.array(part(F.lit(0), F.lit(True), nested[0], digest(nested[0], nested[1]))))
    quotes = given.where(F.col("text").rlike("(?m)^>")).select("id", F.inline(F.concat(F.coalesce(context, F.filter(found, lambda x: F.lit(False))), found)))
    linked = quotes.join(originals, "digest").where("parent < id and (whole or not short or not shared)")
    common = linked.groupBy("id", "parent", "level").agg(F.max("whole").alias("whole"), F.sum("size").alias("size"))
    return common.groupBy("id").agg(F.max_by("parent", F.struct("level", "whole", "size", "parent")).alias("parent"))


def reply_trees(links: DataFrame) -> DataFrame:
    """(id, conversation, depth) of every linked reply: its tree's first message and the replies in between.

    Each round doubles how far up a message sees, so long threads take few rounds.
    """
    seen = materialize(links.select("id", F.col("parent").alias("top"), F.lit(1).cast("long").alias("depth")))
    while True:
        above = seen.select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        further = seen.join(above, "top", "left")
        further = materialize(further.select("id", F.coalesce("higher", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved")))
        if further.where("moved").isEmpty():
            return further.select("id", F.col("top").alias("conversation"), "depth")
        seen = further.drop("moved")


def quoted_conversations(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """Every message without its quotes: id, conversation_id, depth, parent_id and text.

    Sorted by conversation_id, depth and id, the rows are the conversations in reply order.
    """
    links = materialize(link_replies(messages, key, text))
    placed = links.join(reply_trees(links), "id")
    own = messages.select(F.col(key).alias("id"), without_quotes(text).alias("text")).join(placed, "id", "left")
    return own.select(
        F.col("id").alias(key),
        F.coalesce("conversation", "id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("parent").alias("parent_id"),
        "text",
    )
