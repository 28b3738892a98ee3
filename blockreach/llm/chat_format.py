"""Conversations as training windows with a loss mask, in DataFrame operations alone.

Every turn becomes ``<|im_start|>role``, a line break, its text and
``<|im_end|>``. Prefix sums of the turns' tokens cut a conversation into windows
of whole turns. Each window opens with the system turn and a limited history of
earlier turns, both without loss: an assistant turn bears loss in one window
only, the one in which it is new.

Control strings in texts are escaped: a backslash is put between ``<`` and a
following ``|`` or backslash. Taking one backslash after each ``<`` away restores
the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|n|>"
TARGET, SYSTEM = "assistant", "system"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, chars_per_token: int = 4) -> DataFrame:
    """Windows of at most ``budget`` tokens over each conversation.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn, ties by role and text; repeated rows are turns of
    their own; null roles and texts are empty; rows without conv_id form one
    conversation. Tokens are estimated from characters. A turn is never cut: one
    that exceeds its share of the budget has a window to itself, and only a turn
    that doesn't fit beside the system turn exceeds the budget.

    Returns conv_id, window (from 0), text, loss (start and length of each target
    in characters), new_from (where the turns begin that no earlier window had),
    n_turns (of those).
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    rows = turns.select("conv_id", "turn", "role", "text", role.alias("label"), escaped(F.coalesce("text", F.lit(""))).alias("body"))
    rows = rows.withColumn("shown", F.concat(F.lit(START), "label", F.lit("\n"), "body", F.lit(END + "\n")))
    rows = rows.select("conv_id", "turn", "role", "text", "label", "shown", F.length("shown").alias("chars"), F.length("body").alias("body_chars"))
    rows = rows.withColumn("tokens", F.ceil(F.col("chars") / chars_per_token)).withColumn("at", F.row_number().over(order))
    system = F.when((F.col("at") == 1) & (F.col("role") == SYSTEM), F.struct("tokens", "shown"))
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        rows.withColumn("system", F.max(system).over(whole))
        .withColumn("start", F.sum("tokens").over(before) - F.col("tokens"))
        .withColumn("place", F.sum("chars").over(before) - F.col("chars"))
        .withColumn("room", F.greatest(F.lit(1), budget - F.coalesce("system.tokens", F.lit(0))))
        # New turns start within one share of the room beside the system turn and end within two.
        .withColumn("share", F.greatest(F.lit(1), F.floor((F.col("room") - F.least(F.lit(history), F.floor(F.col("room") / 4))) / 2)))
    )
    large = (F.col("tokens") > F.col("share")).cast("long")
    rows = rows.withColumn("span", F.struct(F.floor(F.col("start") / F.col("share")), F.sum(large).over(before), F.sum(large).over(before) - large))
    by_start = Window.partitionBy("conv_id").orderBy("start")
    rows = rows.withColumn("opens", F.coalesce(F.lag("span").over(by_start) != F.col("span"), F.lit(True)))
    earlier = F.collect_list(F.when((F.col("at") > 1) | F.col("system").isNull(), F.struct("start", "shown"))).over(by_start.rangeBetween(-history, -1))
    rows = rows.withColumn("window", F.sum(F.col("opens").cast("long")).over(by_start) - 1).withColumn("earlier", earlier)

    # History goes, the oldest first, where the new turns leave it no room.
    new = F.sum("tokens").over(Window.partitionBy("conv_id", "window"))
    fitting = F.transform(F.filter("earlier", lambda t: t["start"] >= F.col("start") + F.col("new") - F.col("room")), lambda t: t["shown"])
    rows = rows.withColumn("new", new)
    opening = F.when(F.col("opens") & (F.col("at") > 1), F.concat(F.coalesce("system.shown", F.lit("")), F.array_join(fitting, "")))
    target = F.when(F.col("role") == TARGET, F.struct((F.col("place") + len(START) + F.length("label") + 1).alias("start"), F.col("body_chars").alias("length")))
    windows = rows.groupBy("conv_id", "window").agg(
        F.coalesce(F.max(opening), F.lit("")).alias("opening"),
        F.min("place").alias("place"),
        F.array_sort(F.collect_list(F.struct("start", "shown"))).alias("turns"),
        F.array_sort(F.collect_list(target)).alias("loss"),
    )
    moved = F.length("opening") - F.col("place")
    return windows.select(
        "conv_id", "window",
        F.concat("opening", F.array_join("turns.shown", "")).alias("text"),
        F.transform("loss", lambda s: F.struct((s["start"] + moved).alias("start"), s["length"].cast("long").alias("length"))).alias("loss"),
        F.length("opening").cast("long").alias("new_from"),
        F.size("turns").cast("long").alias("n_turns"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows say of each conversation: digests of its turns and of the text under the loss mask, and their sizes."""
    new = F.split(F.substring(F.col("text"), F.col("new_from") + 1, F.length("text")), r"<\|im_start\|>", -1)

    def turn(shown: Column) -> Column:
        role = F.substring_index(shown, "\n", 1)
        start = F.length(role) + 2
        text = F.substring(shown, start, F.length(shown) - start + 1 - len(END + "\n"))
        return F.concat(unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))), F.lit("\n"), unescaped(text), F.lit("\n"))

    masked = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    part = F.struct("window", F.array_join(F.transform(F.slice(new, 2, F.size(new)), turn), "").alias("turns"), F.array_join(masked, "").alias("loss"))
    grouped = windows.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.array_sort(F.collect_list(part)).alias("parts"), F.sum(F.length("text")).alias("formatted_chars"))
    loss = F.array_join("parts.loss", "")
    return grouped.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
