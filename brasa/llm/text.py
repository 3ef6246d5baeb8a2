"""Expressions and readers that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words and around lines: blank, tab, LF, VT, FF and CR.
BLANKS = " \t\n\x0b\x0c\r"
#: The most bytes of fixed-width rows that are sent to every task instead of shuffling the other side.
SENT_BYTES = 32 << 20
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder, one Parquet dataset each."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole(text: Column) -> Column:
    """``text`` with NULL as the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is.

    ``lower`` does that, and fast, when each character is one byte.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def wide_hash(*cols: Column) -> Column:
    """128 hash bits as two longs; 64 would collide among some ten billion different values."""
    return F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit("second"), *cols).alias("b"))


def sent(stored: DataFrame, row_bytes: int) -> DataFrame:
    """A stored table, marked for broadcast if its rows of ``row_bytes`` each are few enough."""
    return F.broadcast(stored) if stored.count() * row_bytes <= SENT_BYTES else stored
