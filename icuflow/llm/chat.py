"""Conversations as training text that reads back exactly.

Grammar of the formatted text, with every text and role escaped where needed:

    user       [INST]text[/INST]
    assistant  text</s>
    other      [ROLE]role[/ROLE]text[/TEXT]

A turn is first written as it is and parsed again. When the parser doesn't recover the same turn,
control strings inside the text get a backslash, which the parser takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from icuflow.llm.rows import fields, map_rows
from icuflow.session import ship_code

_CONTROL = r"/?INST\]|/?ROLE\]|/TEXT\]|/s>"
_TO_ESCAPE = re.compile(rf"([\[<])(?=\\*(?:{_CONTROL}))")
_ESCAPED = re.compile(rf"([\[<])\\(?=\\*(?:{_CONTROL}))")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def write_turn(role: str, text: str) -> str:
    if role == "user":
        return f"[INST]{text}[/INST]"
    return f"{text}</s>" if role == "assistant" else f"[ROLE]{role}[/ROLE]{text}[/TEXT]"


def parse_turns(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn; start and end delimit the escaped text.

    Raises ValueError where the grammar is broken.
    """
    turns, at = [], 0
    while at < len(formatted):
        role, end = "assistant", "</s>"
        if formatted.startswith("[INST]", at):
            role, end, at = "user", "[/INST]", at + len("[INST]")
        elif formatted.startswith("[ROLE]", at):
            named = formatted.index("[/ROLE]", at)
            role, end, at = unescape(formatted[at + len("[ROLE]"):named]), "[/TEXT]", named + len("[/ROLE]")
        stop = formatted.index(end, at)
        turns.append((role, unescape(formatted[at:stop]), at, stop))
        at = stop + len(end)
    return turns


def format_turn(role: str, text: str) -> str:
    """The turn as formatted text, escaped only if it would otherwise read back differently."""
    for written in (write_turn(role, text), write_turn(escape(role), escape(text))):
        try:
            if [turn[:2] for turn in parse_turns(written)] == [(role, text)]:
                return written
        except ValueError:
            continue
    raise ValueError(f"a turn of role {role!r} can't be written so that it reads back")


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Each turn as formatted text, with the part that the loss applies to.

    Columns: the id, ``formatted``, and ``loss_start`` and ``loss_end`` (code points within it,
    null unless the assistant speaks). Rows come conversation by conversation and in order of
    turns, so that joining them gives the training text; however long a conversation is, a task
    holds one batch of it. Null roles and texts count as empty, null turns come first, and
    repeated turns are written as often as they occur, ordered by role and text.
    """
    schema = fields(turns, id_col, ("formatted", "string"), ("loss_start", "bigint"), ("loss_end", "bigint"))

    def formatted(key, role: str, text: str) -> Iterator[tuple]:
        written = format_turn(role, text)
        (_, _, start, end), spoken = parse_turns(written)[0], role == "assistant"
        yield key, written, start if spoken else None, end if spoken else None

    named = turns.select(
        F.col(id_col), F.col(turn_col).alias("_turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "_role"), (text_col, "_text"))],
    )
    ordered = named.repartition(id_col).sortWithinPartitions(id_col, "_turn", "_role", "_text")
    return map_rows(ordered.select(id_col, "_role", "_text"), formatted, schema)


class Summary:
    """Running digests of one conversation."""

    def __init__(self, key):
        self.key, self.turns, self.loss_chars, self.chars = key, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        for role, text, _, _ in parse_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        if loss_start is not None:
            text = unescape(formatted[loss_start:loss_end])
            self.loss_chars += len(text)
            self.loss.update(text.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.key, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the output of :func:`format_conversations` says, one row for each conversation.

    Columns: the id, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed per turn),
    ``loss_chars`` and ``loss_sha256`` (the unescaped text under the loss mask) and
    ``formatted_chars``. Rows must still be in the order in which they were formatted.
    """
    ship_code()
    schema = fields(
        formatted, id_col, ("n_turns", "bigint"), ("turns_sha256", "string"), ("loss_chars", "bigint"),
        ("loss_sha256", "string"), ("formatted_chars", "bigint"),
    )
    arrow = to_arrow_schema(schema)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for key, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or key != current.key:
                    done += [current.row()] if current else []
                    current = Summary(key)
                current.add(*turn)
            yield table(done)
        if current:
            yield table([current.row()])

    return formatted.select(id_col, "formatted", "loss_start", "loss_end").mapInArrow(run, schema)
