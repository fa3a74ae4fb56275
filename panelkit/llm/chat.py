"""Chat formatting in windows of a token budget, with a loss mask.

A turn reads ``### role: text</turn>`` and a line end. Control strings inside roles
and texts get backslashes, which :func:`unescape` takes out again.

Running sums of turn sizes choose where windows begin, always between turns.
Later windows repeat the system turn and the latest turns that fit the history
budget; the loss mask covers each assistant text once, where it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
#: A new window begins at the latest after so many turns, which bounds what one task has to sort.
BLOCK_TURNS = 256


def escape(text: Column) -> Column:
    """Break up ``##`` and ``</turn>``; double backslashes."""
    return F.regexp_replace(text, r"(?<=#)#|\\|(?<=<)/turn>", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def block_of(turn: Column) -> Column:
    return F.floor(F.coalesce(turn, F.lit(0)) / BLOCK_TURNS)


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256, chars_per_token: int = 4) -> DataFrame:
    """One row per window: conv_id, block, window, text, context_chars, loss_spans.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Null
    roles and texts count as empty, null conv_ids as one conversation. Turns of a
    conversation go by turn, then role and text, and repeated rows stay. A turn of
    more than half the room is never cut: it gets a window of its own. The system turn
    is a conversation's first turn if its role is system, whatever its number.

    ``context_chars`` is the length of the repeated turns at the start of ``text``;
    ``loss_spans`` holds (start, length) in characters, start from 0.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = ["turn", "role", "text"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    head = F.concat(F.lit("### "), F.regexp_replace(escape(F.col("role")), ":", r"\\:"), F.lit(": "))
    rows = (rows.withColumn("block", block_of(F.col("turn")))
            .withColumn("head", head).withColumn("body", escape(F.col("text")))
            .withColumn("tokens", F.ceil((F.length("head") + F.length("body") + len(END)) / chars_per_token)))
    in_block = Window.partitionBy("conv_id", "block").orderBy(*order)
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = max(1, (budget - history) // 2)
    rows = (rows.withColumn("until", F.sum("tokens").over(so_far))
            .withColumn("at", F.struct(F.floor((F.col("until") - F.col("tokens")) / step).alias("part"), F.when(F.col("tokens") > step, F.col("until")).alias("alone")))
            .withColumn("begins", F.coalesce((~F.col("at").eqNullSafe(F.lag("at").over(in_block))).cast("int"), F.lit(1)))
            .withColumn("window", F.sum("begins").over(so_far))
            .withColumn("place", F.row_number().over(in_block)))
    one_window = Window.partitionBy("conv_id", "block", "window")
    rows = (rows.withColumn("ends", F.max("until").over(one_window))
            .withColumn("last", F.max("window").over(Window.partitionBy("conv_id", "block"))))
    next_window = F.when(F.col("window") < F.col("last"), F.struct("block", (F.col("window") + 1).alias("window"), F.lit(False).alias("new"))).otherwise(
        F.struct((F.col("block") + 1).alias("block"), F.lit(1).cast("long").alias("window"), F.lit(False).alias("new")))
    repeats = F.col("ends") - F.col("until") + F.col("tokens") <= history
    piece = F.struct("new", "place", "head", "body", ((F.col("role") == "assistant") & F.col("new")).alias("loss"))
    placed = (rows.withColumn("to", F.explode(F.filter(F.array(F.struct("block", "window", F.lit(True).alias("new")), F.when(repeats, next_window)), lambda x: x.isNotNull())))
              .select("conv_id", "to.*", "place", "head", "body", "role"))
    windows = (placed.groupBy("conv_id", "block", "window").agg(F.array_sort(F.collect_list(piece)).alias("pieces"), F.max("new").alias("any_new"))
               .where("any_new").drop("any_new"))
    opening = turns.groupBy(F.col("conv_id").alias("of")).agg(F.min(block_of(F.col("turn").cast("long"))).alias("opens"))
    heads = rows.where((F.col("role") == "system") & (F.col("place") == 1))
    system = heads.join(opening, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("opens"))).select(
        "of", "opens", F.struct(F.lit(False).alias("new"), "place", "head", "body", F.lit(False).alias("loss")).alias("system"))
    first = (F.col("block") == F.col("opens")) & (F.col("window") == 1)
    # History may have brought the system turn along; then it is the repeated first turn of its block.
    second = F.when(F.col("block") == F.col("opens"), F.lit(True)).otherwise((F.col("block") == F.col("opens") + 1) & (F.col("window") == 1))
    others = F.filter("pieces", lambda p: p["new"] | (p["place"] > 1) | ~second)
    pieces = F.when(F.col("system").isNull() | first, F.col("pieces")).otherwise(F.concat(F.array("system"), others))
    rendered = windows.join(system, F.col("conv_id").eqNullSafe(F.col("of")), "left").select("conv_id", "block", "window", pieces.alias("pieces"))
    size = lambda p: F.length(p["head"]) + F.length(p["body"]) + len(END)
    span = lambda at, p: F.struct((at + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))
    none = F.expr("cast(array() as array<struct<start: int, length: int>>)")
    walked = F.aggregate("pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda a, p: F.struct(
        (a["at"] + size(p)).alias("at"), F.when(p["loss"], F.concat(a["spans"], F.array(span(a["at"], p)))).otherwise(a["spans"]).alias("spans")))
    return rendered.select(
        "conv_id", "block", "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.aggregate(F.filter("pieces", lambda p: ~p["new"]), F.lit(0), lambda n, p: n + size(p)).alias("context_chars"),
        walked["spans"].alias("loss_spans"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: their new turns as (role, text), and the text under the loss mask."""
    turns = F.slice(F.split(F.expr("substring(text, context_chars + 1)"), END), 1, F.size(F.split(F.expr("substring(text, context_chars + 1)"), END)) - 1)
    head = r"\A### ((?:[^:\\]|\\.)*): "
    return windows.select(
        "conv_id", "block", "window", F.length("text").alias("chars"),
        F.transform(turns, lambda t: F.struct(unescape(F.regexp_extract(t, head, 1)).alias("role"), unescape(F.regexp_replace(t, head, "")).alias("text"))).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))), "").alias("loss_text"))


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of what its formatted windows say.

    A digest needs a conversation's text in one row; formatting itself doesn't.
    """
    read = read_windows(windows)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = F.array_sort(F.collect_list(F.struct("block", "window", said.alias("said"), "loss_text")))
    whole = read.groupBy("conv_id").agg(F.sum(F.size("turns")).cast("long").alias("n_turns"), parts.alias("parts"), F.sum("chars").cast("long").alias("formatted_chars"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return whole.select("conv_id", "n_turns", F.sha2(joined("said"), 256).alias("turns_sha256"), F.length(joined("loss_text")).cast("long").alias("loss_chars"),
                        F.sha2(joined("loss_text"), 256).alias("loss_sha256"), "formatted_chars")
