r"""Format conversations as training windows of limited length, and read them back.

Each turn is written as ``<|turn|>role<|text|>text<|end|>``. A backslash in a
role or text is doubled and ``<|`` becomes ``<\|``, so texts never hold a
marker and are restored exactly.

Prefix sums of turn tokens tell how far a window reaches: it takes turns as
long as they fit ``budget``. A window after the first repeats the system turn
and a few turns before it, if they fit the history's share.
The loss mask covers the texts of assistant turns that are new in the window,
so each is a target once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation and the tokens before them."""
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    turns = turns.select("conv_id", "turn", role, text)
    turns = turns.withColumn("tokens", F.size(F.split("text", r"\s+")).cast("long") + 2)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    return turns.withColumn("place", F.count("*").over(order).cast("int") - 1).withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256, history_turns: int = 2) -> DataFrame:
    """Training windows of all conversations.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns conv_id, window (from 0), n_repeated (turns repeated from
    earlier windows, at its start), text, and loss_spans (start and length in
    characters). Tokens are words and a turn's markers. Turns are never cut:
    one longer than the budget has a window of its own. A window repeats up to
    ``history_turns`` turns of together up to ``history`` tokens, and the system
    turn unless that alone is over the budget. Turns with equal
    ``turn`` are ordered by role and text; repeated rows are turns of their
    own. A null role or text is empty; rows without conv_id are one
    conversation.
    """
    turn = F.struct("place", "role", "text", "tokens", "before")
    convs = _numbered_turns(turns).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    n, first = F.size("turns"), F.element_at("turns", 1)
    convs = convs.withColumn("system", F.when((first["role"] == "system") & (first["tokens"] <= budget), 1).otherwise(0))
    system_tokens = F.when(F.col("system") == 1, first["tokens"]).otherwise(F.lit(0).cast("long"))

    def repeated(at: Column, before: Column) -> Column:
        """How many turns before place ``at`` a window starting there repeats."""
        fits = F.filter(
            F.slice(F.sequence(F.lit(0), F.lit(history_turns)), 2, history_turns),
            lambda k: (at - k >= F.col("system")) & (before - F.get("turns", F.greatest(at - k, F.lit(0)))["before"] <= history),
        )
        return F.size(fits)

    def grow(found: Column, one: Column) -> Column:
        own = repeated(one["place"], one["before"])
        reused = system_tokens + one["before"] - F.get("turns", one["place"] - own)["before"]
        opened = F.struct(
            F.concat(found["starts"], F.array(F.struct(one["place"].alias("at"), own.alias("history")))).alias("starts"),
            (one["before"] + budget - reused).alias("limit"),
        )
        return F.when(one["before"] + one["tokens"] > found["limit"], opened).otherwise(found)

    begin = F.struct(F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("history"))).alias("starts"), F.lit(budget).cast("long").alias("limit"))
    # The first turn always belongs to the first window, however long it is.
    starts = F.aggregate(F.slice("turns", 2, F.greatest(n - 1, F.lit(0))), begin, grow, lambda found: found["starts"])
    convs = convs.withColumn("starts", starts)

    def cut(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1)["at"], n)
        head = F.slice("turns", 1, F.when(k > 0, F.col("system")).otherwise(0))
        body = F.slice("turns", start["at"] - start["history"] + 1, end - start["at"] + start["history"])
        return F.struct(k.alias("window"), (F.size(head) + start["history"]).alias("n_repeated"), F.concat(head, body).alias("turns"))

    windows = convs.select("conv_id", F.explode(F.transform("starts", cut)).alias("own")).select("conv_id", "own.*")

    def render(one: Column, k: Column) -> Column:
        head = F.concat(F.lit("<|turn|>"), _escape(one["role"]), F.lit("<|text|>"))
        target = (one["role"] == "assistant") & (k >= F.col("n_repeated"))
        return F.struct(head.alias("head"), _escape(one["text"]).alias("text"), target.alias("target"))

    windows = windows.withColumn("parts", F.transform("turns", render))

    def span(total: Column, part: Column) -> Column:
        start, length = total["at"] + F.length(part["head"]), F.length(part["text"])
        spans = F.when(part["target"], F.concat(total["spans"], F.array(F.struct(start.alias("start"), length.alias("length")))))
        return F.struct((start + length + len("<|end|>")).alias("at"), F.coalesce(spans, total["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    text = F.concat_ws("", F.transform("parts", lambda part: F.concat(part["head"], part["text"], F.lit("<|end|>"))))
    return windows.select("conv_id", "window", "n_repeated", text.alias("text"), F.aggregate("parts", none, span, lambda x: x["spans"]).alias("loss_spans"))


def read_chat_windows(windows: DataFrame) -> DataFrame:
    """What stored windows hold, per conversation.

    Returns conv_id, turns (role and text of each turn once, in order),
    targets (all text under the loss mask, restored) and formatted_chars.
    """
    pieces = F.split("text", r"<\|end\|>", -1)
    new = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))

    def parse(piece: Column) -> Column:
        halves = F.split(F.substr(piece, F.lit(len("<|turn|>") + 1)), r"<\|text\|>", 2)
        return F.struct(_unescape(halves[0]).alias("role"), _unescape(halves[1]).alias("text"))

    targets = F.transform("loss_spans", lambda span: _unescape(F.substr(F.col("text"), span["start"] + 1, span["length"])))
    parts = windows.select(
        "conv_id", F.struct("window", F.transform(new, parse).alias("turns"), F.concat_ws("", targets).alias("targets")).alias("part"), F.length("text").alias("chars")
    )
    convs = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return convs.select(
        "conv_id", F.flatten("parts.turns").alias("turns"), F.concat_ws("", "parts.targets").alias("targets"), "formatted_chars"
    )
