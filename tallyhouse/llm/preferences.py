"""Formatting preference pairs for training on chosen over rejected replies.

The two conversations of a pair usually agree up to the reply that was
judged.  The longest run of turns they share is rendered once, as the
prompt; what follows becomes two completions, each with the character spans
that the loss should count: the assistant's words and the marker that ends
its turn.  Other speakers' turns inside a completion stay visible but masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"


def cleaned_turns(turns: Column) -> Column:
    """Turns (role, text) without NULLs; template markers inside a text are broken up, so that no text can open a turn."""
    defused = lambda text: F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_(start|end)\|>)", "<| $1")
    return F.transform(F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("user")).alias("role"), defused(t["text"]).alias("text")))


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """How many leading turns agree, leaving each side at least one turn of its own."""
    most = F.greatest(F.least(F.size(chosen), F.size(rejected)) - 1, F.lit(0))
    first_different = F.filter(F.sequence(F.lit(0), most), lambda k: (k == most) | (F.get(chosen, k) != F.get(rejected, k)))
    return F.get(first_different, F.lit(0))


def head(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(head(t), t["text"], F.lit(f"{END}\n"))), "")


def trained_spans(turns: Column) -> Column:
    """[start, end) of the assistant's text and end marker, in characters of the rendered turns."""
    step = lambda state, t: F.struct(
        (state["at"] + F.length(head(t)) + F.length(t["text"]) + len(END) + 1).alias("at"),
        F.when(t["role"] == ASSISTANT, F.concat(state["spans"], F.array(F.struct(
            (state["at"] + F.length(head(t))).alias("start"),
            (state["at"] + F.length(head(t)) + F.length(t["text"]) + len(END)).alias("end")))))
        .otherwise(state["spans"]).alias("spans"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, empty, step, lambda state: state["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render ``pairs``, which hold ``chosen`` and ``rejected`` as arrays of (role, text) turns.

    Keeps all other columns and adds shared_turns, prompt, chosen, rejected, chosen_spans and
    rejected_spans, which replace input columns of these names.  A NULL or empty conversation gives
    an empty completion; equal conversations share all but their last turn; NULL roles speak as the
    user; without an assistant's turn there is nothing to train on and the spans are empty.  Repeated
    pairs are formatted alike, and an empty table gives no rows.
    """
    added = ["chosen", "rejected", "shared_turns", "prompt", "chosen_spans", "rejected_spans"]
    rest = F.struct(*[F.col(f"`{c}`") for c in pairs.columns if c not in added]).alias("row")
    cleaned = pairs.select(rest, cleaned_turns(F.col("chosen")).alias("chosen"), cleaned_turns(F.col("rejected")).alias("rejected")) \
        .withColumn("shared_turns", shared_turns(F.col("chosen"), F.col("rejected")))
    own = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0)))
    split = cleaned.select("row", "shared_turns", F.slice("chosen", F.lit(1), F.col("shared_turns")).alias("prompt"),
                           own(F.col("chosen")).alias("chosen"), own(F.col("rejected")).alias("rejected"))
    return split.select("row.*", "shared_turns", *[rendered(F.col(c)).alias(c) for c in ("prompt", "chosen", "rejected")],
                        trained_spans(F.col("chosen")).alias("chosen_spans"), trained_spans(F.col("rejected")).alias("rejected_spans"))
