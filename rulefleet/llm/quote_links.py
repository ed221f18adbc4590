"""Reply-ordered conversations from messages that quote each other.

Quoted lines start with one or more ``>``, one for each level.  Lines of one
level in a row are a passage, hashed without marks, case and white space, so
that wrapping doesn't matter.  A quoted passage belongs to the last message
before the quoting one that wrote it as a whole.  If none did, its lines and
sentences are looked up in the same way, and it belongs to the message that
holds all of it or else most.  A message replies to the message that wrote most
of its least deeply quoted text.  Following these links gives each message its
thread, and threads are put in order with replies after what they answer and all
quotes taken out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefleet.llm.text import let, stored
from rulefleet.operators.ranking import row_positions

_MARKS = r"^[ \t]*>[> \t]*"
_SENTENCE_END = r"(?<=[.!?]) |(?<=[。！？]) ?"
_PASSAGE = ["conversation", "turn", "level", "passage", "size"]


def quote_level(line: Column) -> Column:
    """How many quotation marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_substr(line, F.lit(_MARKS)), "[^>]", ""))


def plain_words(line: Column) -> Column:
    """A line's words in lower case with single spaces, without quotation marks."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))


def joined(lines: Column) -> Column:
    """Lines as one text without white space, the same however it was wrapped."""
    return F.replace(F.array_join(lines, ""), F.lit(" "), F.lit(""))


def _passages(lines: Column) -> Column:
    """Lines of one level in a row, as ``level`` and the words of each line."""
    starts = F.filter(F.transform(lines, lambda x, i: F.when(
        ~x.level.eqNullSafe(F.get(lines, i - 1).level), i)), lambda i: i.isNotNull())
    return let(starts, lambda all_starts: F.transform(all_starts, lambda at, n: F.struct(
        F.get(lines, at).level.alias("level"),
        F.slice(lines, at + 1, F.coalesce(F.get(all_starts, n + 1), F.size(lines)) - at)
        .words.alias("lines"))))


def parsed_quotes(text: Column) -> Column:
    """A message as its ``own`` text and its ``passages``, quoted ones and those of level 0."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.struct(
        x.alias("line"), F.coalesce(quote_level(x), F.lit(0)).alias("level"),
        plain_words(x).alias("words")))
    return let(lines, lambda all_lines: F.struct(
        F.trim(F.array_join(F.filter(all_lines, lambda x: x.level == 0).line, "\n")).alias("own"),
        let(F.filter(all_lines, lambda x: x.words != ""), _passages).alias("passages")))


def _with_writer(parts: DataFrame) -> DataFrame:
    """Quoted parts with ``writer``, the last earlier message that wrote the same; null for none."""
    so_far = Window.partitionBy("conversation", "part") \
        .orderBy("turn", F.col("wrote").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.withColumn("wrote", F.when(F.col("level") == 0, F.col("turn"))) \
        .withColumn("writer", F.last("wrote", ignorenulls=True).over(so_far)) \
        .filter("level > 0").drop("wrote")


def _partly_quoted(passages: DataFrame, unknown: DataFrame) -> DataFrame:
    """Passages that no message wrote as a whole, with the message that holds all or most of each."""
    known = passages.filter("level = 0").join(unknown.select("conversation").distinct(),
                                              "conversation", "left_semi")
    quotes = passages.join(unknown, _PASSAGE, "left_semi")
    pieces = F.array_distinct(F.concat("lines", F.split(F.array_join("lines", " "), _SENTENCE_END)))
    parts = known.union(quotes).select(*_PASSAGE, F.explode(pieces).alias("piece")).select(
        *_PASSAGE, F.length("piece").alias("length"),
        F.xxhash64(F.replace("piece", F.lit(" "), F.lit(""))).alias("part"))
    shares = _with_writer(parts).filter("writer is not null") \
        .groupBy(*_PASSAGE, "writer").agg(F.sum("length").alias("share"))
    written = known.select(
        "conversation", F.col("turn").alias("writer"), joined(F.col("lines")).alias("own")) \
        .groupBy("conversation", "writer").agg(F.collect_list("own").alias("own"))
    texts = quotes.select(*_PASSAGE, joined(F.col("lines")).alias("text")).dropDuplicates(_PASSAGE)
    whole = F.exists("own", lambda x: F.contains(x, F.col("text")))
    return shares.join(texts, _PASSAGE).join(written, ["conversation", "writer"]) \
        .groupBy(*_PASSAGE).agg(
            F.max(F.struct(whole.alias("whole"), "share", "writer")).writer.alias("writer"))


def reply_links(parsed: DataFrame) -> DataFrame:
    """``conversation``, ``turn`` and ``reply_to`` for each message that quotes an earlier one."""
    text = joined(F.col("p.lines"))
    passages = parsed.filter("conversation is not null and turn is not null") \
        .select("conversation", "turn", F.explode("parts.passages").alias("p")) \
        .select("conversation", "turn", "p.level", F.xxhash64(text).alias("passage"),
                F.length(text).alias("size"), "p.lines")
    whole = stored(_with_writer(passages.select(*_PASSAGE, F.col("passage").alias("part")).distinct())
                   .select(*_PASSAGE, "writer"), "passages")
    unknown = whole.filter("writer is null").select(*_PASSAGE)
    found = whole.filter("writer is not null")
    if unknown.limit(1).count():
        found = found.union(_partly_quoted(passages, unknown))
    return found.groupBy("conversation", "turn", "level", "writer").agg(F.sum("size").alias("size")) \
        .groupBy("conversation", "turn").agg(
            F.max(F.struct(-F.col("level"), "size", "writer")).writer.alias("reply_to"))


def threads(links: DataFrame) -> DataFrame:
    """Give each linked message its ``thread``, the first message it goes back to, and ``depth``.

    Each round joins messages to what their current target points to, which
    doubles the distance covered.  Those that have reached their thread's first
    message take no part in later rounds.
    """
    moving = links.select("conversation", "turn", F.col("reply_to").alias("thread"),
                          F.lit(1).alias("depth"))
    settled = moving.limit(0)
    while moving.limit(1).count():
        onward = settled.union(moving).select(
            "conversation", F.col("turn").alias("thread"), F.col("thread").alias("next"),
            F.col("depth").alias("more"))
        joined = stored(moving.join(onward, ["conversation", "thread"], "left"), "threads")
        settled = settled.union(joined.filter("next is null").select(*moving.columns))
        moving = joined.filter("next is not null").select(
            "conversation", "turn", F.col("next").alias("thread"),
            (F.col("depth") + F.col("more")).alias("depth"))
    return settled


def unquoted_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                           role: str = "role", text: str = "text") -> DataFrame:
    """Conversations in reply order, one row per message, without quoted text.

    Gives the conversation, ``position`` in it from 1, the turn, ``reply_to``
    (null for a message that answers none), ``thread`` (the turn that the thread
    began with), ``depth`` in the thread, the role and the message's own text.
    Null texts become empty.  Messages without a conversation or turn reply to
    none.  Repeated rows all stay and get equal links; an empty table gives no rows.
    """
    parsed = stored(messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.col(role).alias("role"), parsed_quotes(F.col(text)).alias("parts")), "messages")
    links = stored(reply_links(parsed), "replies")
    linked = links.join(threads(links), ["conversation", "turn"])
    placed = parsed.join(linked, ["conversation", "turn"], "left").select(
        "conversation", "turn", "reply_to", F.coalesce("thread", "turn").alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "role", F.col("parts.own").alias("text"))
    order = [F.col("thread"), F.col("turn"), F.col("role"), F.col("text")]
    return row_positions(placed, order, "position", by=["conversation"]).select(
        F.col("conversation").alias(conversation), "position", F.col("turn").alias(turn), "reply_to",
        "thread", "depth", F.col("role").alias(role), F.col("text").alias(text))
