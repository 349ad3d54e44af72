"""Conversations as training text, with the places of the assistant's words.

The template is a black box that renders a list of turns.  Rendering one more turn at a time shows
where each turn lies: the output must grow at its end only.  A template that rewrites earlier turns
is detected and gets no loss mask.  Two probes with different letters show where the turn's text
starts and ends between its marks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
START, STOP = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
_FORMATTED = "struct<formatted:string,loss:array<struct<start:int,length:int>>,rewrites_history:boolean>"


def escape(text: str) -> str:
    """Keep control strings in a text from being read as such: ``<|`` becomes ``<\\|``, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The usual template: every turn between a start mark with the role and an end mark."""
    return "".join(f"{START}{_role(role)}\n{escape(text)}{STOP}\n" for role, text in turns)


def _role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` rendered."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(f"{STOP}\n").partition("\n")
        turns.append((unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)))
    return turns


def render(turns: list[Turn], template: Template = marked_turns, role: str = ASSISTANT) -> tuple[str, list[tuple[int, int]], bool]:
    """Rendered turns, the (start, length) of each text by ``role``, and whether history was rewritten."""
    before, spans = template([]) if turns else "", []
    for i, (own, _) in enumerate(turns):
        now = template(turns[: i + 1])
        if not now.startswith(before):
            return template(turns), [], True
        if own == role:
            added = [template([*turns[:i], (own, letter)])[len(before) :] for letter in "ab"]
            start = len(before) + len(os.path.commonprefix(added))
            spans.append((start, len(now) - len(before) - len(added[0]) + 1))
        before = now
    return before, spans, False


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss, rewrites_history``.

    Takes a row per turn (``conv_id, turn, role, text``); ``loss`` holds start and length, in
    characters, of every assistant text.  A null text or role is empty.  Turns with the same number
    follow by role and text, and repeated rows repeat the turn; null ids form one conversation.  A
    conversation is one text in the end, so its turns meet in one row.
    """

    @F.arrow_udf(_FORMATTED)
    def formatted(batch: pa.Array) -> pa.Array:
        rows = []
        for turns in batch.to_pylist():
            text, spans, rewrites = render([(t["role"], t["text"]) for t in turns], template)
            rows.append({"formatted": text, "loss": [{"start": a, "length": n} for a, n in spans], "rewrites_history": rewrites})
        span = pa.struct([("start", pa.int32()), ("length", pa.int32())])
        return pa.array(rows, pa.struct([("formatted", pa.string()), ("loss", pa.list_(span)), ("rewrites_history", pa.bool_())]))

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", formatted("turns").alias("f")).select("conv_id", "f.*")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from the formatted text."""

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def turns_of(texts: pa.Array) -> pa.Array:
        turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts.to_pylist()]
        return pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    def loss_text(span: Column) -> Column:
        part = F.substring(F.col("formatted"), span["start"] + 1, span["length"])
        return F.regexp_replace(part, r"<\\(\\*)\|", r"<$1|")

    spoken = formatted.select("conv_id", "formatted", turns_of("formatted").alias("turns"), F.array_join(F.transform("loss", loss_text), "").alias("spoken"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return spoken.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("spoken").cast("bigint").alias("loss_chars"),
        F.sha2("spoken", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
