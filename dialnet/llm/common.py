"""Helpers shared by the text-corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.session import ensure_checkpoint_dir, stored

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Java regex classes of the characters between words.
SPACES = r"[\x20\x09-\x0D]+"
NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A side of a join is broadcast only when its measured size is below this.
BROADCAST_BYTES = 32 << 20


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    # On pure ASCII text lower() does just that, several times faster.
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())))


def split_words(text: Column, separator: str = SPACES) -> Column:
    """Words of ``text`` as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def text_key(*columns: str) -> Column:
    """A 16-byte key of the given columns' values, nulls included.

    Rows with equal values share a key, and with it their result, so a
    repeated row can be computed once and joined back to each repeat.
    """
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\x00", *parts)))


def free_name(name: str, *tables: DataFrame) -> str:
    """``name``, with underscores added until no column of the tables is called so."""
    taken = {c.lower() for table in tables for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder; nothing exists there yet."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its rows measure under ``limit`` bytes.

    Larger tables are returned as they are and joined by a shuffle.
    """
    width = F.length(F.to_json(F.struct(*df.columns))) + 32
    size = df.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(df) if size <= limit else df
