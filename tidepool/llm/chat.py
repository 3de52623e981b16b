"""Chat formatting into windows that fit a token budget.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each window repeats the system turn and a few turns of history before its own
turns.  The loss mask covers the assistant texts of the window's own turns, so
a repeated turn is a target only once.

A turn is written ``<|role|>text</s>``.  Inside roles and texts each of the
characters ``< | [ \\`` is followed by a backslash, so no text can contain a
control string, and reading back removes exactly those backslashes.

Everything is made of DataFrame functions.  Turns of a conversation meet in one
partition once, for the prefix sums, where Spark sorts and spills them; a
window is then built from the few turns that it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPEN, _CLOSE, _END = "<|", "|>", "</s>"


def escape(text: Column) -> Column:
    """Follow every character that can begin a control string with a backslash."""
    return F.regexp_replace(text, r"[<|\[\\]", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<|\[\\])\\", "$1")


def windows(turns: DataFrame, budget: int = 2048, history: int = 2, conv_id: str = "conv_id", turn: str = "turn",
            role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, window, formatted, repeated, loss): the formatted windows of every conversation.

    ``repeated`` is the number of leading turns that are repeated from before.
    ``loss`` lists the spans (start from 0, length) under the loss mask, in
    characters of ``formatted``.

    A token is counted for every four characters.  A window's own turns take
    at most two thirds of ``budget`` and its history the rest; a turn longer
    than a third stands alone.  The first system turn comes on top.

    Null roles and texts count as empty.  Turns with equal numbers are ordered
    by role and text, null numbers come last, and repeated rows are turns like
    others.  Rows with a null id form one conversation.  Other columns are not read.
    """
    part = budget // 3
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    who = F.coalesce(F.col(role).cast("string"), F.lit(""))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), who.alias("role"), body.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.ceil(F.length("text") / 4) + 1
    rows = rows.withColumns({"place": F.row_number().over(order), "tokens": tokens, "long": (tokens > part).cast("int")})
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    # a long turn opens a span and closes it; between long turns the prefix sum does
    span = F.struct((so_far("long") * 2 + F.col("long")).alias("run"), F.when(F.col("long") == 1, 0).otherwise(
        F.floor(so_far(F.when(F.col("long") == 0, F.col("tokens"))) / part)).alias("cell"))
    rows = rows.withColumn("span", span)
    opened = F.when(F.lag("span").over(order) != F.col("span"), 1).otherwise(0)
    rows = rows.withColumn("opened", opened).withColumn("window", F.sum("opened").over(order.rowsBetween(
        Window.unboundedPreceding, 0)).cast("int"))
    system = F.first(F.when(F.col("role") == "system", F.struct("place", "role", "text")), ignorenulls=True)
    rows = rows.withColumn("system", system.over(order.rowsBetween(Window.unboundedPreceding, 0)))

    # a turn also belongs to the windows of the next turns, as long as what lies between fits the history
    later = F.array_distinct(F.array(F.col("window"), *[F.when(
        F.sum("tokens").over(order.rowsBetween(0, n - 1)) <= part, F.lead("window", n).over(order)) for n in range(
            1, history + 1)]))
    copies = rows.withColumn("own", F.col("window")).withColumn("later", later).withColumn(
        "window", F.explode(F.filter("later", lambda w: w.isNotNull())))
    copies = copies.where((F.col("own") == F.col("window")) | (F.col("place") != F.coalesce("system.place", F.lit(0))))
    held = copies.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text", (F.col("own") == F.col("window")).alias("new")))).alias("turns"),
        F.max("system").alias("system"))
    first = F.get("turns", F.lit(0))["place"]
    own_first = F.get(F.filter("turns", lambda t: t["new"]), F.lit(0))["place"]
    keep = F.when(F.col("system.place") < F.least(first, own_first), F.concat(F.array(F.struct(
        F.col("system.place").alias("place"), F.col("system.role").alias("role"), F.col("system.text").alias("text"),
        F.lit(False).alias("new"))), "turns")).otherwise(F.col("turns"))
    written = F.transform(keep, lambda t: F.struct(
        F.concat(F.lit(_OPEN), escape(t["role"]), F.lit(_CLOSE)).alias("head"), escape(t["text"]).alias("text"),
        (t["new"] & (t["role"] == "assistant")).alias("target"), t["new"].alias("new")))
    held = held.select("conv_id", "window", written.alias("turns"))
    size = lambda t: F.length(t["head"]) + F.length(t["text"]) + len(_END)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("turns", start, lambda acc, t: F.struct((acc["at"] + size(t)).alias("at"), F.when(
        t["target"], F.concat(acc["spans"], F.array(F.struct((acc["at"] + F.length(t["head"])).alias("start"), F.length(
            t["text"]).alias("length"))))).otherwise(acc["spans"]).alias("spans")), lambda acc: acc["spans"])
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(_END))), "")
    return held.select("conv_id", "window", formatted.alias("formatted"), F.size(
        F.filter("turns", lambda t: ~t["new"])).alias("repeated"), spans.alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, window, turns, targets): roles and texts of each window's own turns, and its masked texts."""
    pieces = F.split("formatted", _END)
    pieces = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    role = lambda p: F.substring_index(F.substr(p, F.lit(len(_OPEN) + 1)), _CLOSE, 1)
    turn = lambda p: F.struct(unescape(role(p)).alias("role"), unescape(F.substr(
        p, F.length(role(p)) + len(_OPEN + _CLOSE) + 1)).alias("text"))
    target = lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))
    return formatted.select("conv_id", "window", F.transform(pieces, turn).alias("turns"),
                            F.transform("loss", target).alias("targets"), F.length("formatted").alias("chars"))


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, sizes and SHA-256 digests of what reading the windows back gives."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_back(formatted).select("conv_id", "window", F.size("turns").alias("n"), said.alias("said"), F.array_join(
        "targets", "").alias("learned"), "chars")
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.sort_array(F.collect_list(F.struct("window", "said", "learned"))).alias("w"))
    joined = lambda field: F.array_join(F.col(f"w.{field}"), "")
    return whole.select("conv_id", "n_turns", F.sha2(joined("said"), 256).alias("turns_sha256"), F.length(
        joined("learned")).cast("long").alias("loss_chars"), F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars")
