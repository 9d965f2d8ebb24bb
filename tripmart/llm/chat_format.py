"""Conversations as training texts of bounded length, with a loss mask.

A conversation is cut into windows of whole turns. Each window opens with the
conversation's system turn, repeats a little of the history before it, and then
brings new turns. Only new assistant texts count for the loss, so each is
learned once.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.
A backslash goes before each backslash and inside each ``<|`` of a text, so no
text can open or close a turn, and dropping those backslashes restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\\n"))


def estimated_tokens(text: Column) -> Column:
    """A stand-in for a tokenizer's count that seldom falls short of it.

    Three letters a-z make a token, any other ASCII character is one, and the rest counts as many as it has
    bytes, which no byte-level tokenizer exceeds.
    """
    more_bytes = F.octet_length(text) - F.length(text)
    return F.coalesce(F.regexp_count(text, F.lit(r"[A-Za-z]{1,3}|[^\sA-Za-z]")) + more_bytes, F.lit(0))


def format_windows(
    conversations: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 256,
    tokens: Column | None = None,
) -> DataFrame:
    """``conv_id, window, text, repeated, loss`` for each window of each conversation.

    ``repeated`` turns at the start of ``text`` are the system turn and history;
    ``loss`` lists the ``start`` and ``length`` in characters of new assistant texts.
    Prefix sums of the turns' tokens deal new turns to windows: half of what the
    system turn and history leave of ``budget`` is a window's share, and it takes
    each turn that begins within its share. A turn longer than a share has a window of its own, with
    history only if that fits. Turns are never cut, so a window exceeds the budget only
    where the system turn and a single other turn do.

    ``tokens`` counts the tokens of a turn's text, for windows that fit a certain
    tokenizer exactly; :func:`estimated_tokens` is used without it. The template's marks are not counted.

    Turns go by ``turn``, then role and text; rows that repeat a turn all count.
    A null role or text is empty. Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    counted = estimated_tokens(F.col("text")) if tokens is None else F.coalesce(tokens, F.lit(0))
    turns = conversations.select("conv_id", "turn", "role", "text", counted.alias("tokens"))
    turns = turns.withColumn("place", F.row_number().over(order))
    system = (F.col("place") == 1) & F.col("role").eqNullSafe("system")
    turns = turns.withColumn("system", F.first(F.when(system, F.col("tokens")).otherwise(0)).over(order))
    turns = turns.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)) - F.when(system, 0).otherwise(F.col("system")))
    share = F.greatest(F.floor((budget - history_tokens - F.col("system")) / 2), F.lit(1))
    turns = turns.withColumns({"slot": F.floor(F.col("before") / share), "long": ~system & (F.col("tokens") > share)})
    last = lambda column: F.lag(column).over(order)
    first_turn = (F.col("place") == 1) | last(system)
    begins = ~first_turn & ((F.col("slot") > last("slot")) | F.col("long") | last("long"))
    turns = turns.withColumn("begins", begins).withColumn("window", F.count_if("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    # A turn is history where one of the next turns opens a later window.
    opens = []
    for ahead in range(1, history_turns + 1):
        then = lambda column: F.lead(column, ahead).over(order)
        repeated = then("before") - F.col("before")
        fits = (repeated <= history_tokens) & (repeated + then("tokens") + F.col("system") <= budget)
        opens.append(F.when(~system & then("begins") & fits, then("window")))
    turns = turns.withColumn("opens", F.array_compact(F.array(*opens)))
    final = F.max("window").over(Window.partitionBy("conv_id"))
    turns = turns.withColumn("opens", F.when(system & (final > 0), F.sequence(F.lit(1).cast("long"), final)).otherwise(F.col("opens")))

    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    body = escape(F.col("text"))
    shown = turns.select(
        "conv_id",
        "place",
        head.alias("head"),
        body.alias("body"),
        F.col("role").eqNullSafe("assistant").alias("target"),
        F.explode(
            F.concat(
                F.array(F.struct("window", F.lit(False).alias("again"))),
                F.transform("opens", lambda w: F.struct(w.alias("window"), F.lit(True).alias("again"))),
            )
        ).alias("at"),
    ).select("conv_id", "at.window", "at.again", "place", "head", "body", "target")
    inside = Window.partitionBy("conv_id", "window").orderBy("place")
    size = F.length("head") + F.length("body") + len(END) + 1
    start = F.sum(size).over(inside) - size + F.length("head")
    shown = shown.withColumn("start", start)
    grouped = shown.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END + "\n")).alias("text")))).alias("turns"),
        F.count_if("again").alias("repeated"),
        F.array_sort(
            F.collect_list(
                F.when(F.col("target") & ~F.col("again"), F.struct("start", F.length("body").alias("length")))
            )
        ).alias("loss"),
    )
    return grouped.select("conv_id", "window", F.array_join("turns.text", "").alias("text"), "repeated", "loss")


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation, taken from its formatted windows alone.

    ``n_turns, turns_sha256`` cover each turn once as role, line break, text and line break;
    ``loss_chars, loss_sha256`` cover all text under the loss mask; ``formatted_chars`` counts what was written.
    """
    blocks = F.split("text", r"<\|im_start\|>")
    new = F.slice(blocks, F.col("repeated").cast("int") + 2, F.size(blocks))
    plain = F.transform(new, lambda b: unescape(F.concat(F.substring(b, F.lit(1), F.length(b) - len(END) - 1), F.lit("\n"))))
    learned = F.transform("loss", lambda s: unescape(F.substring("text", s["start"].cast("int") + 1, s["length"].cast("int"))))
    parts = windows.select(
        "conv_id",
        F.size(new).alias("n"),
        F.length("text").alias("chars"),
        F.struct("window", F.array_join(plain, "").alias("turns"), F.array_join(learned, "").alias("loss")).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    loss = F.array_join("parts.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read its digests back from the result."""
    return read_back(format_windows(conversations))
