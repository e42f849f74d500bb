"""Chat formatting: conversations to training windows of bounded length.

Prefix sums of turn tokens place every turn on its conversation's token axis.
Short stretches of that axis are then divided into windows that end with a turn,
so no step walks through a whole conversation.  Every window starts with the system turn, repeats the end of the
window before it, and marks in its loss spans only the assistant texts that no
earlier window trains on.

A user turn is written ``[INST]text[/INST]``, an assistant turn ``text</s>`` and
any other ``[ROLE]role[/ROLE]text[/TURN]``.  A marker that occurs inside a text
gets a backslash before its last character, or one more if it has some.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainscope.llm.common import materialise

MARKER = r"([<\[]/?(?:s|INST|ROLE|TURN)\\*)"
#: Rows of a conversation that are summed in one group.
BLOCK = 256
#: Windows' worth of tokens that are divided into windows in one group.
STRETCH = 16
#: Tokens that the markers of a turn take.
MARKER_TOKENS = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARKER + r"([>\]])", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, MARKER + r"\\([>\]])", "$1$2")


def estimated_tokens(text: Column) -> Column:
    """Tokens at two and a half UTF-8 bytes each, on the high side for prose."""
    return F.ceil(F.octet_length(text) / 2.5)


def _positions(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Adds each turn's start on its conversation's token axis, the conversation's
    system turn, the history that it can repeat and the room that both leave.

    Beside a system turn that leaves too little room for turns of their own, no history
    is repeated.

    Sums are taken over blocks of rows first, then over the blocks' totals, so
    that a conversation with a large part of all rows is not one group.
    """
    order = ["turn", "role", "text"]
    opening = turns.groupBy("conv_id").agg(F.min(F.struct(*order)).alias("first"))
    system = opening.where("first.role = 'system'").select(
        F.col("conv_id").alias("sys_conv"),
        F.col("first.text").alias("system_text"),
        (estimated_tokens(F.col("first.text")) + MARKER_TOKENS).alias("system_tokens"),
    )
    left = F.lit(budget) - F.coalesce("system_tokens", F.lit(0))
    repeated = F.when(left - history >= budget // 4, F.lit(history)).otherwise(F.lit(0))
    turns = turns.withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK))
    totals = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("conv_id").alias("at_conv"),
        F.col("block").alias("at_block"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"),
    )
    within = (
        Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        turns.withColumn("start", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .join(
            offsets,
            F.col("conv_id").eqNullSafe(F.col("at_conv")) & (F.col("block") == F.col("at_block")),
        )
        .withColumn("start", F.col("start") + F.col("before"))
        .join(system, F.col("conv_id").eqNullSafe(F.col("sys_conv")), "left")
        .withColumn("history", repeated)
        .withColumn("room", F.greatest(left - F.col("history"), F.lit(1)))
    )


def _spans(turns: DataFrame) -> DataFrame:
    """Adds the start and end of each turn's window.

    A window takes turns while they end within its room.  The token axis is cut
    into stretches of STRETCH rooms, and windows are filled in each by itself.
    """
    columns = ["start", "tokens", "role", "text"]
    stretch = F.floor(F.col("start") / (F.col("room") * STRETCH))

    def fill(starts: Column, turn: Column) -> Column:
        last = F.element_at(starts, -1)
        full = (turn["start"] > last) & (turn["start"] + turn["tokens"] - last > F.col("room"))
        return F.when(full, F.concat(starts, F.array(turn["start"]))).otherwise(starts)

    def place(turn: Column) -> Column:
        window = F.array_max(F.filter("starts", lambda s: s <= turn["start"]))
        return F.struct(*[turn[c].alias(c) for c in columns], window.alias("window"))

    system = ["history", "system_text", "system_tokens"]
    placed = (
        turns.groupBy("conv_id", stretch.alias("stretch"))
        .agg(
            F.array_sort(F.collect_list(F.struct(*columns))).alias("turns"),
            *[F.first(c).alias(c) for c in ["room", *system]],
        )
        .withColumn("starts", F.aggregate("turns", F.array(F.col("turns")[0]["start"]), fill))
        .select("conv_id", *system, F.inline(F.transform("turns", place)))
    )
    window = Window.partitionBy("conv_id", "window")
    return placed.withColumn("window_end", F.max(F.col("start") + F.col("tokens")).over(window))


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training windows of ``turns`` (conv_id, turn, role, text).

    Returns, for each window: conv_id, window (its first turn's place on the
    token axis), tokens, text, pieces (the turns in it: repeated, start and
    length in characters) and loss (start and length of each text to train on).
    A window stays within ``budget`` tokens unless it has a single turn of its own that
    doesn't fit beside the system turn; turns are never cut.

    Turns go by turn, role and text, nulls first; rows may repeat and each
    counts.  Null texts and roles are empty strings, null conv_ids are one
    conversation, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    turns = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        (estimated_tokens(text) + MARKER_TOKENS).alias("tokens"),
    )
    placed = _spans(_positions(turns, budget, history))
    opens = (F.col("start") == 0) & F.col("system_text").isNotNull()
    repeats = (F.col("window_end") - F.col("start") <= F.col("history")) & ~opens
    own = F.struct(F.col("window").alias("window"), F.lit(False).alias("repeated"))
    again = F.struct(F.col("window_end").alias("window"), F.lit(True).alias("repeated"))
    copies = F.when(repeats, F.array(own, again)).otherwise(F.array(own))
    turn = F.struct("start", "repeated", "role", "text", "tokens")
    system = F.struct(
        F.lit(-1).cast("long").alias("start"),
        F.lit(True).alias("repeated"),
        F.lit("system").alias("role"),
        F.col("system_text").alias("text"),
        F.col("system_tokens").alias("tokens"),
    )
    windows = (
        placed.withColumn("copy", F.explode(copies))
        .select("conv_id", "copy.*", "start", "role", "text", "tokens", "system_text", "system_tokens")
        .groupBy("conv_id", "window")
        .agg(
            F.array_sort(F.collect_list(turn)).alias("turns"),
            F.first("system_text").alias("system_text"),
            F.first("system_tokens").alias("system_tokens"),
            F.every("repeated").alias("only_history"),
        )
        .where(~F.col("only_history"))
        .withColumn(
            "turns",
            F.when(
                F.col("system_text").isNotNull() & (F.col("window") > 0),
                F.concat(F.array(system), "turns"),
            ).otherwise(F.col("turns")),
        )
    )
    return _render(windows)


def _render(windows: DataFrame) -> DataFrame:
    def written(turn: Column) -> Column:
        body = escape(turn["text"])
        head = (
            F.when(turn["role"] == "user", "[INST]")
            .when(turn["role"] == "assistant", "")
            .otherwise(F.concat(F.lit("[ROLE]"), escape(turn["role"]), F.lit("[/ROLE]")))
        )
        tail = (
            F.when(turn["role"] == "user", "[/INST]")
            .when(turn["role"] == "assistant", "</s>")
            .otherwise("[/TURN]")
        )
        return F.struct(
            turn["repeated"].alias("repeated"),
            ((turn["role"] == "assistant") & ~turn["repeated"]).alias("trained"),
            F.length(body).alias("body"),
            F.concat(head, body, tail).alias("text"),
        )

    def placed(done: Column, turn: Column) -> Column:
        # done: the length so far and the pieces placed up to here.
        piece = F.struct(
            turn["repeated"].alias("repeated"),
            turn["trained"].alias("trained"),
            turn["body"].alias("body"),
            done["length"].alias("start"),
            F.length(turn["text"]).alias("length"),
        )
        return F.struct(
            (done["length"] + F.length(turn["text"])).alias("length"),
            F.concat(done["pieces"], F.array(piece)).alias("pieces"),
        )

    none = F.from_json(
        F.lit('{"length": 0, "pieces": []}'),
        "length int, pieces array<struct<repeated boolean, trained boolean, body int, start int, length int>>",
    )
    pieces = F.aggregate("written", none, placed)["pieces"]
    return (
        windows.withColumn("written", F.transform("turns", written))
        .withColumn("placed", pieces)
        .select(
            "conv_id",
            "window",
            F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("tokens"),
            F.array_join(F.transform("written", lambda t: t["text"]), "").alias("text"),
            F.transform(
                "placed",
                lambda p: F.struct(p["repeated"].alias("repeated"), p["start"].alias("start"), p["length"].alias("length")),
            ).alias("pieces"),
            F.transform(
                F.filter("placed", lambda p: p["trained"]),
                lambda p: F.struct(p["start"].alias("start"), p["body"].alias("length")),
            ).alias("loss"),
        )
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns (conv_id, window, place, role, text) read back from the windows'
    texts, each once, and ``trained``, the text under the loss spans or null."""

    def cut(span: Column) -> Column:
        return F.substring(F.col("text"), span["start"] + 1, span["length"])

    def parsed(span: Column) -> Column:
        piece = cut(span)
        user, other = F.startswith(piece, F.lit("[INST]")), F.startswith(piece, F.lit("[ROLE]"))
        role = (
            F.when(user, "user")
            .when(other, unescape(F.regexp_extract(piece, r"(?s)^\[ROLE\](.*?)\[/ROLE\]", 1)))
            .otherwise("assistant")
        )
        body = (
            F.when(user, F.substring(piece, F.lit(7), F.length(piece) - 13))
            .when(other, F.regexp_extract(piece, r"(?s)^\[ROLE\].*?\[/ROLE\](.*)\[/TURN\]$", 1))
            .otherwise(F.substring(piece, F.lit(1), F.length(piece) - 4))
        )
        loss = F.filter("loss", lambda s: s["start"] == span["start"])
        return F.struct(
            span["start"].alias("place"),
            role.alias("role"),
            unescape(body).alias("text"),
            F.when(F.size(loss) > 0, unescape(cut(loss[0]))).alias("trained"),
        )

    new = F.filter("pieces", lambda p: ~p["repeated"])
    return windows.select("conv_id", "window", F.inline(F.transform(new, parsed)))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold of each conversation, for comparing runs.

    Per conv_id: n_turns, turns_sha256 (over role, newline, text, newline of
    each turn in order), loss_chars and loss_sha256 (over the text to train on),
    formatted_chars and windows.
    """
    # Read twice below, so formatted only once.
    windows = materialise(windows, "chat")
    ordered = F.array_sort(F.collect_list(F.struct("window", "place", "role", "text", "trained")))
    said = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    trained = F.array_join(F.transform("turns", lambda t: t["trained"]), "")
    turns = read_turns(windows).groupBy("conv_id").agg(ordered.alias("turns"))
    sizes = windows.groupBy(F.col("conv_id").alias("of")).agg(
        F.sum(F.length("text")).alias("formatted_chars"), F.count(F.lit(1)).alias("windows")
    )
    return turns.join(sizes, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
        "windows",
    )
