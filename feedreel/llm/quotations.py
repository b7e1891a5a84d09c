"""Conversations rebuilt from messages that quote each other.

Nested quote levels are parsed from the lines of each message. Every quoted
passage, normalised and hashed, is joined to the messages of the same conversation
that hold it one level less deep; the one with most of them is the parent. The result
is in reply order and free of quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedreel.llm.columns import written

QUOTE = r"^[ \t]*((?:>[ \t]?)+)"
ATTRIBUTION = r"^[ \t]*(?:On .{1,200} wrote:|-{2,} ?Original Message ?-{2,})[ \t]*$"


def lines(text: Column) -> Column:
    """The lines of a message: structs of quote level, text without the marks, and whether it introduces a quote."""
    each = F.split(F.coalesce(text, F.lit("")), r"\r?\n")
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), r"[^>]", ""))
    return F.transform(each, lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, QUOTE, "").alias("text"), F.regexp_like(x, F.lit(ATTRIBUTION)).alias("introduces")))


def normal(text: Column) -> Column:
    """A line as it is compared: lower case, letters and digits only."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def passages(parsed: DataFrame, conversation: str, turn: str) -> DataFrame:
    """Rows (c, t, level, passage): hashes of the lines of each message, of all its lines at a level, and of all at two levels.

    The long passages tell a message quoted in full from others with the same lines.
    """
    hashed = F.transform("__lines", lambda x: F.struct(x["level"].alias("level"), F.xxhash64(F.trim(normal(x["text"]))).alias("passage")))
    rows = parsed.select(F.col(conversation).alias("c"), F.col(turn).alias("t"), F.filter(hashed, lambda x: x["passage"] != F.xxhash64(F.lit(""))).alias("each"))

    def whole(level: int, levels: int) -> Column:
        own = F.filter("each", lambda x: x["level"].between(level, level + levels - 1))
        lines_of = F.transform(own, lambda x: F.struct(x["level"] - level, x["passage"]))
        return F.when(F.size(own) > 0, F.struct(F.lit(level).alias("level"), F.xxhash64(F.lit(levels), lines_of).alias("passage")))

    wholes = F.array_compact(F.array(*(whole(level, levels) for level in (0, 1) for levels in (1, 2))))
    return rows.where("c is not null and t is not null").select("c", "t", F.inline(F.concat("each", wholes)))


def parents(parsed: DataFrame, conversation: str, turn: str) -> DataFrame:
    """Rows (c, t, reply_to) of the messages that quote an earlier one.

    First the latest holders of the quoted passages are compared. If the best of them
    lacks some of the passages, a message that holds more must hold one of the rarest
    so many; only the holders of those are looked at too. So a common line doesn't pair
    all its writers with all its quoters, and no better holder is missed.
    """
    level = F.col("level")
    # A passage is held at its own level, quoted from one level up, and, if its quoter is missing, from whoever wrote it.
    uses = F.array(*(F.struct(depth.cast("int").alias("depth"), F.lit(use).alias("use")) for depth, use in ((level, "holds"), (level - 1, "quotes"), (F.when(level > 1, 0), "repeats"))))
    used = passages(parsed, conversation, turn).select("c", "t", "passage", F.inline(F.filter(uses, lambda x: x["depth"] >= 0)))
    each = used.groupBy("c", F.xxhash64("depth", "passage").alias("passage"), "t").agg(*(F.bool_or(F.col("use") == use).alias(use) for use in ("holds", "quotes", "repeats")))
    earlier = Window.partitionBy("c", "passage").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    # Written before use: a table of numbers, so that nothing reads the texts again for it.
    latest = F.max(F.when(F.col("holds"), F.col("t"))).over(earlier)
    each = written(each.withColumns({"source": latest, "holders": F.count_if("holds").over(earlier)}), "passages")
    holds = each.where("holds").select("c", "passage", "t")
    direct = F.bool_or("quotes").over(Window.partitionBy("c", "t"))
    found = each.where("source is not null and (quotes or repeats)").withColumn("direct", direct).where("quotes or not direct")
    asked = written(found.select("c", F.col("t").alias("asks"), "passage", "source", "holders"), "quoted")

    def most(options: DataFrame) -> DataFrame:
        """Of the options (c, asks, t), the one with most of the passages asked for, the latest of equal ones."""
        votes = asked.select("c", "asks", "passage").join(options, ["c", "asks"]).join(holds, ["c", "passage", "t"]).groupBy("c", "asks", "t").count()
        return votes.groupBy("c", "asks").agg(F.max(F.struct("count", "t")).alias("best")).select("c", "asks", "best.*")

    sizes = asked.groupBy("c", "asks").agg(F.count("*").alias("size"), F.min("source").alias("t"), F.max("source").alias("other"))
    split = sizes.where("t != other").select("c", "asks", "size")
    first = written(most(asked.select("c", "asks", F.col("source").alias("t")).distinct().join(split, ["c", "asks"], "left_semi")).join(split, ["c", "asks"]), "holders")
    rarest = F.row_number().over(Window.partitionBy("c", "asks").orderBy("holders", "passage"))
    lacking = first.where("count < size").select("c", "asks", (F.col("size") - F.col("count")).alias("lacks"))
    rare = asked.join(lacking, ["c", "asks"]).withColumn("rank", rarest).where("rank <= lacks").select("c", "asks", "passage")
    second = most(rare.join(holds, ["c", "passage"]).where("t < asks").select("c", "asks", "t").distinct())
    # Of equal ones a latest holder stays, so the first comparison counts as slightly more.
    either = first.select("c", "asks", "count", F.lit(1).alias("first"), "t").unionByName(second.withColumn("first", F.lit(0)))
    chosen = either.groupBy("c", "asks").agg(F.max(F.struct("count", "first", "t"))["t"].alias("reply_to"))
    return sizes.where("t = other").select("c", "asks", F.col("t").alias("reply_to")).unionByName(chosen).withColumnRenamed("asks", "t")


def link_quotations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """`messages` with `own_text`, their text without quotes, `quote_depth`, and `reply_to`, the turn that they answer.

    A message answers the earlier turn that holds most of the passages it quotes. Of
    equal ones it is a turn that was the last to hold one of them, then the latest. If
    only deeper quotes are left and no earlier turn quotes them, it answers the turn
    that wrote them. Without a known passage, `reply_to` is NULL. Rows with NULL
    conversation or turn are never linked; of repeated turns each row is linked alike.
    A NULL text reads as ''.
    """
    messages = messages.drop("own_text", "quote_depth", "reply_to")
    parsed = messages.withColumn("__lines", lines(F.col(text)))
    own = F.filter("__lines", lambda x: (x["level"] == 0) & ~x["introduces"])
    parsed = parsed.withColumn("own_text", F.regexp_replace(F.array_join(F.transform(own, lambda x: x["text"]), "\n"), r"^\s+|\s+\z", "")).withColumn("quote_depth", F.coalesce(F.array_max(F.transform("__lines", lambda x: x["level"])), F.lit(0)))
    links = written(parents(parsed, conversation, turn), "replies")
    joined = parsed.join(links, (F.col(conversation) == F.col("c")) & (F.col(turn) == F.col("t")), "left")
    return joined.select(*messages.columns, "own_text", "quote_depth", "reply_to")


def reply_order(linked: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """`linked` with `thread`, the turn that began the thread of each message, and `depth`, the answers from there.

    Sorted by thread and turn, every message stands behind the one it answers.
    Each pass doubles the distance looked up, so long threads take few passes.
    """
    linked = linked.drop("thread", "depth")
    known = linked.where(F.col(conversation).isNotNull() & F.col(turn).isNotNull())
    ups = known.groupBy(F.col(conversation).alias("c"), F.col(turn).alias("t")).agg(F.max("reply_to").alias("up"))
    ups = ups.select("c", "t", "up", F.when(F.col("up").isNull(), F.col("t")).alias("root"), F.when(F.col("up").isNull(), 0).otherwise(1).cast("long").alias("away"))
    while True:
        ups = written(ups, "threads")
        if ups.where("root is null").isEmpty():
            break
        above = ups.select("c", F.col("t").alias("up"), F.col("up").alias("next"), F.col("root").alias("top"), F.col("away").alias("more"))
        ups = ups.join(above, ["c", "up"], "left").select("c", "t", F.col("next").alias("up"), F.coalesce("root", "top").alias("root"), (F.col("away") + F.coalesce("more", F.lit(0))).alias("away"))
    found = ups.select("c", "t", F.col("root").alias("thread"), F.col("away").alias("depth"))
    return linked.join(found, (F.col(conversation) == F.col("c")) & (F.col(turn) == F.col("t")), "left").drop("c", "t")


def threaded_messages(messages: DataFrame) -> DataFrame:
    """Per message: whom it answers, its place in the thread, and its own words."""
    return reply_order(link_quotations(messages)).select("conv_id", "turn", "role", "reply_to", "quote_depth", "thread", "depth", F.col("own_text").alias("text"))
