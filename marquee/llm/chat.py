"""Conversations as training text, tokens and loss masks.

A conversation is rendered whole, then encoded once with the characters that
each token covers. The assistant's turns are spans of characters; binary search
finds the tokens that they cover. Template marks are tokens of their own, so no
token reaches from a mark into a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import AddedToken, Tokenizer

#: What stands before and after a turn's text, by role. Others have their role between the first two of OTHER.
TURN_MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
OTHER = ("[ROLE]", "[:]", "[/ROLE]")
BEGIN = "<s>"
MARKS = [BEGIN, *(m for pair in TURN_MARKS.values() for m in pair if m), *OTHER]
#: Strings that texts must not hold as they are: the marks and the tokenizer's own control token.
CONTROLS = [*MARKS, "<|endoftext|>"]

_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_CONTROL = re.compile(rf"([<\[])(\\*)({_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_RESTS})")
_MARK = re.compile("(" + "|".join(map(re.escape, MARKS)) + ")")


def escape(text: str) -> str:
    """``text`` with one backslash more inside each control string; ``unescape`` takes it out."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where the assistant's texts stand in it."""
    pieces, at, spans = [BEGIN], len(BEGIN), []
    for role, text in turns:
        before, after = TURN_MARKS.get(role) or (OTHER[0] + escape(role) + OTHER[1], OTHER[2])
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(before), at + len(before) + len(body)))
        pieces += [before, body, after]
        at += len(before) + len(body) + len(after)
    return "".join(pieces), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation: role and text."""
    opening = {before: role for role, (before, _) in TURN_MARKS.items()}
    parts = iter(_MARK.split(formatted.removeprefix(BEGIN))[:-1])
    turns = []
    for body in parts:
        mark = next(parts)
        if mark == TURN_MARKS["assistant"][1]:
            turns.append(("assistant", unescape(body)))
            continue
        role = opening.get(mark)
        if role is None:
            role = unescape(next(parts))
            next(parts)
        turns.append((role, unescape(next(parts))))
        next(parts)
    return turns


def chat_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer, given as JSON, to which the template's marks are added as tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(m, normalized=False) for m in MARKS])
    return tokenizer


def covered_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """For each span of characters, the first token that covers part of it and the one after the last."""
    if not spans or not len(offsets):
        return np.zeros((len(spans), 2), np.int64)
    begins, ends = np.array(spans, np.int64).T
    first = np.searchsorted(offsets[:, 1], begins, "right")
    after = np.searchsorted(offsets[:, 0], ends, "left")
    return np.stack([first, np.maximum(first, after)], axis=1)


def format_conversations(
    turns: DataFrame,
    tokenizer: str,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for each conversation: its id, ``formatted``, ``ids`` and ``loss_runs``.

    ``loss_runs`` holds, for each assistant turn in order, the first of its tokens in ``ids``
    and the one after the last. ``tokenizer`` is the JSON definition of a byte-level
    tokenizer. Rows are ordered by turn, then role and text; repeated rows are
    turns of their own. Null roles and texts are empty, and rows with a null id
    are one conversation. Other columns are not carried. An empty table gives no rows.
    """
    rows = (
        turns.select(
            F.col(f"`{conversation}`").alias("_conversation"),
            F.col(f"`{turn}`").alias("_turn"),
            F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("_role"),
            F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"),
        )
        .repartition("_conversation")
        .sortWithinPartitions("_conversation", "_turn", "_role", "_text")
    )
    schema = T.StructType(
        [
            T.StructField(conversation, turns.schema[conversation].dataType),
            *T._parse_datatype_string("formatted string, ids array<int>, loss_runs array<array<int>>").fields,
        ]
    )
    arrow = to_arrow_schema(schema)
    shared = turns.sparkSession.sparkContext.broadcast(tokenizer)

    def encoded(block: list[tuple], encoder: Tokenizer) -> pa.RecordBatch:
        texts, spans = zip(*(render(t) for _, t in block), strict=True)
        encodings = encoder.encode_batch(list(texts), add_special_tokens=False)
        runs = [
            covered_tokens(np.array(e.offsets, np.int64).reshape(-1, 2), s).tolist()
            for e, s in zip(encodings, spans, strict=True)
        ]
        columns = [[i for i, _ in block], texts, [e.ids for e in encodings], runs]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
        )

    def format_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_tokenizer(shared.value)
        block, characters = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if not block or block[-1][0] != row["_conversation"]:
                    if characters > 1 << 20:
                        yield encoded(block, encoder)
                        block, characters = [], 0
                    block.append((row["_conversation"], []))
                block[-1][1].append((row["_role"], row["_text"]))
                characters += len(row["_text"])
        if block:
            yield encoded(block, encoder)

    return rows.mapInArrow(format_all, schema)


def read_back(formatted: DataFrame, tokenizer: str, conversation: str = "conv_id") -> DataFrame:
    """What formatted conversations hold: ``turns`` parsed from the text, and ``loss_text`` decoded from the masked tokens."""
    schema = T.StructType(
        [
            formatted.schema[conversation],
            *T._parse_datatype_string(
                "turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"
            ).fields,
        ]
    )
    arrow = to_arrow_schema(schema)
    shared = formatted.sparkSession.sparkContext.broadcast(tokenizer)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = chat_tokenizer(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500).to_pylist()
                columns = [
                    [r[conversation] for r in rows],
                    [[{"role": a, "text": b} for a, b in parse(r["formatted"])] for r in rows],
                    [
                        "".join(
                            unescape(decoder.decode(r["ids"][a:b], skip_special_tokens=False))
                            for a, b in r["loss_runs"]
                        )
                        for r in rows
                    ],
                    [len(r["formatted"]) for r in rows],
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
                )

    return formatted.select(conversation, "formatted", "ids", "loss_runs").mapInArrow(read, schema)


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Formats all conversations, reads them back and returns counts and digests of what was read."""
    back = read_back(format_conversations(turns, tokenizer), tokenizer)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
