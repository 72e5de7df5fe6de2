"""Conversations rebuilt from messages that quote one another.

Lines that begin with ``>`` are quotes, one level per mark. A reply answers the
message whose own words it quotes at the first level: every quoted passage is
hashed and looked up among the passages that messages of the thread wrote
themselves, and line by line if only part of one was quoted. Replies then get
their place in the conversation, without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlass.llm.stored import stored

#: Marks with white space between them: one character class, so that long lines need no deep stack.
_MARKS = r"^([\s>]*>)\s?"


def _normalised(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def quoted_lines(messages: DataFrame) -> DataFrame:
    """Every line with content: thread, message_id, line (position), level, content."""
    lines = messages.select("thread", "message_id", F.posexplode(F.split("text", "\r?\n")).alias("line", "raw"))
    marks = F.regexp_extract("raw", _MARKS, 1)
    return lines.select(
        "thread", "message_id", "line",
        F.length(F.regexp_replace(marks, r"[^>]", "")).alias("level"),
        F.regexp_replace("raw", _MARKS, "").alias("content"),
    ).where(F.trim("content") != "")


def _latest_authors(rows: DataFrame) -> DataFrame:
    """The quotes among ``rows`` with the latest earlier message that wrote their hash, and how many did."""
    before = (
        Window.partitionBy("thread", "hash").orderBy("message_id", F.desc("level"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    author = F.when(F.col("level") == 0, F.col("message_id"))
    return rows.select(
        "*", F.max(author).over(before).alias("parent_id"), F.count(author).over(before).alias("authors")
    ).where("level = 1 and parent_id is not null")


def reply_links(lines: DataFrame) -> DataFrame:
    """(thread, message_id, parent_id) of each message that quotes an earlier one.

    Lines in a row at one level are a passage. A quoted passage comes from the
    latest earlier message that wrote all of it. If none did, it comes from the
    one that wrote its rarest line, so that greetings and signatures, which many
    messages share, do not decide. The parent wrote the most of the quoted lines.
    """
    in_message = Window.partitionBy("thread", "message_id").orderBy("line")
    starts = F.col("level") != F.lag("level", 1, -1).over(in_message)
    hashed = stored(
        lines.withColumn("starts", starts.cast("int")).select(
            "thread", "message_id", "line", "level", F.sum("starts").over(in_message).alias("passage"),
            F.xxhash64(_normalised(F.col("content"))).alias("hash"),
        ).where("level < 2"),
        "quotes",
    )
    quote = F.when(F.col("level") == 1, F.col("passage")).alias("passage")
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("line", "hash"))), lambda x: x["hash"])
    passages = hashed.groupBy("thread", "message_id", "level", "passage").agg(
        F.xxhash64(in_order).alias("hash"), F.count("*").alias("votes")
    )
    whole = stored(
        _latest_authors(passages.select("thread", "message_id", "level", quote, "hash", "votes").distinct()), "quotes"
    ).select("thread", "message_id", "passage", "parent_id", "authors", "votes")

    place = ["thread", "message_id", "passage"]
    rest = hashed.where("level = 1").join(whole.select(place), place, "left_anti")
    known = hashed.where("level = 0").join(rest.select("thread", "hash").distinct(), ["thread", "hash"], "left_semi")
    by_line = rest.unionByName(known).select("thread", "message_id", "level", quote, "hash").distinct()
    part = (
        _latest_authors(by_line).groupBy(*place, "parent_id")
        .agg(F.min("authors").alias("authors"), F.count("*").alias("votes"))
        .groupBy(place).agg(F.max(F.struct((-F.col("authors")).alias("rare"), "votes", "parent_id", "authors")).alias("best"))
        .select(*place, "best.parent_id", "best.authors", "best.votes")
    )
    return (
        whole.unionByName(part).groupBy("thread", "message_id", "parent_id")
        .agg(F.sum("votes").alias("votes"), F.min("authors").alias("authors"))
        .groupBy("thread", "message_id")
        .agg(F.max(F.struct("votes", (-F.col("authors")).alias("rare"), "parent_id")).alias("best"))
        .select("thread", "message_id", "best.parent_id")
    )


def conversations(messages: DataFrame) -> DataFrame:
    """Give every message its conversation and place, with quotes taken out.

    Takes thread, message_id (ascending in time, unique), author and text.
    Returns thread, conversation_id (the first message), depth (replies since
    then), message_id, parent_id, author and text; ordered by depth and
    message_id a conversation reads from its start. A message that quotes no
    known one starts a conversation. A null text is empty; a null thread is a
    thread of its own; rows without a message_id are dropped, as nothing can
    refer to them, and of rows with equal ids the first by author and text counts.
    """
    messages = stored(
        messages.where("message_id is not null").groupBy(F.coalesce(F.col("thread").cast("string"), F.lit("")).alias("thread"), "message_id")
        .agg(F.min(F.struct(F.coalesce("author", F.lit("")).alias("author"), F.coalesce("text", F.lit("")).alias("text"))).alias("m"))
        .select("thread", "message_id", "m.author", "m.text"),
        "quotes",
    )
    lines = quoted_lines(messages)
    own = lines.where("level = 0").groupBy("message_id", "thread").agg(
        F.sort_array(F.collect_list(F.struct("line", "content"))).alias("own")
    ).select("thread", "message_id", F.array_join("own.content", "\n").alias("own_text"))
    rows = stored(
        messages.select("thread", "message_id", "author")
        .join(own, ["thread", "message_id"], "left").join(reply_links(lines), ["thread", "message_id"], "left"),
        "quotes",
    )
    # Each round doubles how far up a message sees; those that see their first message are done.
    seen = stored(
        rows.select(
            "thread", "message_id", F.coalesce("parent_id", "message_id").alias("top"),
            F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"), F.col("parent_id").isNull().alias("done"),
        ),
        "quotes",
    )
    done, climbing = seen.where("done"), seen.where("not done")
    while not climbing.isEmpty():
        above = done.unionByName(climbing).select(
            "thread", F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), "done"
        )
        further = stored(
            climbing.drop("done").join(above, ["thread", "top"]).select(
                "thread", "message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "done"
            ),
            "quotes",
        )
        done, climbing = done.unionByName(further.where("done")), further.where("not done")
    return rows.join(done, ["thread", "message_id"]).select(
        "thread", F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "author",
        F.coalesce("own_text", F.lit("")).alias("text"),
    )
