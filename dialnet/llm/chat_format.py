"""Render conversations for training and prove that they can be read back.

Each turn is rendered on its own, parsed again and compared with its source.  If
the text holds something that reads as a control string, it is escaped until the
parser returns exactly what went in.  A conversation is its turns' renderings one
after another; reading takes them as a stream, so a conversation of any length
needs the memory of one turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.sources.tables import read_table

# Marks before and after a turn; other roles are named in their mark.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("[ANS]", "</s>")}
OTHER = ("[ROLE:", "[/ROLE]")
TRAINED_ROLE = "assistant"

# Every control string, split after its first character, with any escapes between.
CONTROL = re.compile(r"([\[<])(\\*)(/?(?:SYS|INST|ANS|ROLE)\]|ROLE:|/?s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*(?:/?(?:SYS|INST|ANS|ROLE)\]|ROLE:|/?s>))")
BARE = re.compile(r"[\[<](?:/?(?:SYS|INST|ANS|ROLE)\]|ROLE:|/?s>)")
TURN = re.compile(r"\[(?:(SYS|INST|ANS)|ROLE:([^\]]*))\]")
ROLE_OF = {start[1:-1]: role for role, (start, _) in MARKS.items()}


def escape(text: str) -> str:
    """Put one more backslash into every control string; others stay as they are."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Take one backslash out of every escaped control string."""
    return ESCAPED.sub(r"\1\2", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn; anything outside the grammar is a ValueError."""
    at = 0
    while at < len(formatted):
        start = TURN.match(formatted, at)
        if not start:
            raise ValueError(f"no turn starts at {at}")
        role = ROLE_OF[start[1]] if start[1] else unquote(start[2])
        stop = MARKS[role][1] if start[1] else OTHER[1]
        end = formatted.find(stop, start.end())
        if end < 0 or BARE.search(formatted, start.end(), end):
            raise ValueError(f"the turn at {at} does not end before the next control string")
        yield role, unescape(formatted[start.end():end])
        at = end + len(stop)


def render_turn(role: str | None, text: str | None) -> str:
    """A turn that parses back to exactly its role and text; null counts as empty."""
    role, text = role or "", text or ""
    start, stop = MARKS.get(role) or (f"{OTHER[0]}{quote(role, safe='')}]", OTHER[1])
    content = text
    while True:
        formatted = start + content + stop
        try:
            if list(parse_turns(formatted)) == [(role, text)]:
                return formatted
        except ValueError:
            pass
        content, before = escape(text), content
        if content == before:
            raise ValueError(f"a {role} turn can't be rendered reversibly")


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, formatted): each row of ``turns`` rendered."""

    @F.pandas_udf("string")
    def render(roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([render_turn(r, t) for r, t in zip(roles, texts)], dtype=object)

    return turns.select("conv_id", "turn", "role", render("role", "text").alias("formatted"))


READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        self.formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
            if role == TRAINED_ROLE:
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars)


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and trained text of every conversation, recovered from its rendering.

    Turns are read in order; equal turn numbers go by role and rendering, null
    numbers come last.  Rows without a conv_id are one conversation.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in READ_BACK.split(", ")]
        frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
        current = None
        for batch in batches:
            done = []
            for conv_id, text in zip(batch["conv_id"].astype("Int64"), batch["formatted"]):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(text)
            yield frame(done)
        if current is not None:
            yield frame([current.row()])

    ordered = (formatted.repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "formatted"))
    return ordered.select("conv_id", "formatted").mapInPandas(read, READ_BACK)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Render every conversation and return what reads back from it."""
    return read_back(format_turns(turns))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The turns of all conversations."""
    return read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
