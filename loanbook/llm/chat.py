"""Chat transcripts as training windows: marked turns, a token budget and a loss mask.

A conversation longer than the budget is cut into windows, which start and end at
turns. Each window opens with the conversation's system turn, repeats the turns
that fit in a limited history, and then adds new turns until the next one would
exceed the budget. Turns are measured by the most tokens they can have. Repeated turns count towards it and give way to a long new
turn. Only new assistant turns count towards the loss: a repeated one was a target
in an earlier window.

Texts may contain the control strings themselves. `<|` inside a text gets a
backslash between its two characters, and text that already looks like that gets
one more, so no text can open or close a turn and `unescaped` restores it.

All steps are DataFrame functions. A turn longer than the budget is kept whole,
in a window of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN_END = END + "\n"

BUDGET = 1024
HISTORY = 256


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def turn_tokens(role: Column, text: Column) -> Column:
    """Bytes of a formatted turn. A byte-level vocabulary never needs more tokens than
    bytes, whatever the language, so windows keep to the budget without a tokenizer."""
    marks = len(START) + 1 + len(TURN_END)
    # Escaping at most doubles a role.
    return F.octet_length(escaped(text)) + 2 * F.octet_length(role) + F.lit(marks)


def _window_plan(turns: Column, budget: int, history: int) -> Column:
    """Windows over a conversation's `turns` (position, offset, tokens, opens), in
    order: `first` (position of the first new turn), `since` (position from which
    turns are repeated) and `system` (the system turn is repeated too)."""
    places = "array<struct<offset: bigint, position: int>>"
    start = F.struct(
        F.lit(budget).cast("long").alias("used"),
        F.lit(0).cast("long").alias("system"),
        F.array().cast(places).alias("recent"),
        F.array().cast("array<struct<first: int, since: int, system: boolean>>").alias("windows"),
    )

    def step(acc: Column, x: Column) -> Column:
        here = F.struct(x["offset"].alias("offset"), x["position"].alias("position"))
        system = (acc["system"] > 0) & (acc["system"] + x["tokens"] <= budget)
        taken = x["tokens"] + F.when(system, acc["system"]).otherwise(0)
        room = F.least(F.lit(history), budget - taken)
        since = F.coalesce(F.array_min(F.filter(acc["recent"], lambda y: x["offset"] - y["offset"] <= room)), here)
        window = F.struct(x["position"].alias("first"), since["position"].alias("since"), system.alias("system"))
        fits = acc["used"] + x["tokens"] <= budget
        recent = F.filter(F.concat(acc["recent"], F.array(here)), lambda y: x["offset"] + x["tokens"] - y["offset"] <= history)
        return F.struct(
            F.when(fits, acc["used"] + x["tokens"]).otherwise(taken + x["offset"] - since["offset"]).alias("used"),
            F.when(x["opens"], x["tokens"]).otherwise(acc["system"]).alias("system"),
            F.when(x["opens"], acc["recent"]).otherwise(recent).alias("recent"),
            F.when(fits, acc["windows"]).otherwise(F.concat(acc["windows"], F.array(window))).alias("windows"),
        )

    return F.aggregate(turns, start, step, lambda acc: acc["windows"])


def chat_windows(turns: DataFrame, *, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) into rows of one window each:
    conv_id, window, formatted, n_context (turns at its start that an earlier
    window holds) and loss_spans (start, length of each target in `formatted`,
    in code points). Only a window that is one single turn can exceed `budget`.

    Null roles and texts are empty strings and null turns come first. Rows that
    repeat a turn number follow each other, ordered by role and text.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("tokens", turn_tokens(F.col("role"), F.col("text")).cast("long"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select(
        "*",
        F.row_number().over(in_order).alias("position"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"),
    ).withColumn("opens", (F.col("position") == 1) & (F.col("role") == "system"))

    # Texts stay out of the plan, so that a long conversation is small while windows are laid out.
    facts = F.array_sort(F.collect_list(F.struct("position", "offset", "tokens", "opens")))
    plans = placed.groupBy(F.col("conv_id").alias("conv")).agg(facts.alias("facts")).select("conv", F.size("facts").alias("n"), _window_plan(F.col("facts"), budget, history).alias("plan"))
    plans = plans.select("conv", "n", "plan", F.posexplode("plan").alias("window", "own"))
    until = F.coalesce(F.get("plan", F.col("window") + 1)["first"] - 1, F.col("n"))
    members = F.concat(F.when(F.col("own.system"), F.array(F.lit(1))).otherwise(F.array().cast("array<int>")), F.sequence("own.since", until))
    members = plans.select("conv", F.col("window").cast("long").alias("window"), F.col("own.first").alias("first"), F.explode(members).alias("at"))
    copies = placed.join(members, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("position") == F.col("at"))).withColumn("new", F.col("position") >= F.col("first"))

    role = F.regexp_replace(F.regexp_replace(escaped(F.col("role")), r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit(START), role, F.lit("\n"))
    body = escaped(F.col("text"))
    pieces = F.array_sort(
        F.collect_list(
            F.struct("position", "new", F.char_length(head).alias("head"), F.char_length(body).alias("body"), (F.col("new") & (F.col("role") == "assistant")).alias("target"), F.concat(head, body, F.lit(TURN_END)).alias("piece"))
        )
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: long, length: long>>").alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        target = F.array(F.struct((acc["at"] + x["head"]).alias("start"), x["body"].cast("long").alias("length")))
        spans = F.when(x["target"], F.concat(acc["spans"], target)).otherwise(acc["spans"])
        return F.struct((acc["at"] + F.char_length(x["piece"])).alias("at"), spans.alias("spans"))

    return (
        copies.groupBy("conv_id", "window")
        .agg(pieces.alias("pieces"))
        .select(
            "conv_id",
            "window",
            F.array_join(F.transform("pieces", lambda x: x["piece"]), "").alias("formatted"),
            F.size(F.filter("pieces", lambda x: ~x["new"])).alias("n_context"),
            F.aggregate("pieces", start, step, lambda acc: acc["spans"]).alias("loss_spans"),
        )
    )


def read_turns(windows: DataFrame, *keep: str) -> DataFrame:
    """The turns of each window as read back from its formatted text, without
    the repeated ones: conv_id, window, `keep` and turns (role, text) in order."""
    parts = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda part: part != "")
    fresh = F.slice(parts, F.col("n_context") + 1, F.greatest(F.size(parts) - F.col("n_context"), F.lit(0)))

    def role(part: Column) -> Column:
        return F.substring_index(F.substring(part, len(START) + 1, 2**31 - 1), "\n", 1)

    def turn(part: Column) -> Column:
        lines = F.regexp_replace(role(part), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
        text = F.substring(part, F.char_length(role(part)) + len(START) + 2, F.lit(2**31 - 1))
        return F.struct(unescaped(F.regexp_replace(lines, r"\\\\", r"\\")).alias("role"), unescaped(text).alias("text"))

    return windows.select("conv_id", "window", *keep, F.transform(fresh, turn).alias("turns"))


def conversation_digests(turns: DataFrame, *, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per conversation, computed from the formatted windows alone, to
    check a training set against its source: how many turns were read back and
    their digest, and the length and digest of all text under the loss mask."""
    windows = chat_windows(turns, budget=budget, history=history)
    targets = F.transform("loss_spans", lambda span: unescaped(F.substring(F.col("formatted"), span["start"].cast("int") + 1, span["length"].cast("int"))))
    both = windows.select("*", F.array_join(targets, "").alias("loss"))
    parsed = read_turns(both, "formatted", "loss").withColumn(
        "said", F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    )
    in_order = F.array_sort(F.collect_list(F.struct("window", "said", "loss")))
    whole = parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), in_order.alias("windows"), F.sum(F.char_length("formatted")).alias("formatted_chars"), F.count(F.lit(1)).alias("n_windows")
    )
    said = F.array_join(F.transform("windows", lambda x: x["said"]), "")
    loss = F.array_join(F.transform("windows", lambda x: x["loss"]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
