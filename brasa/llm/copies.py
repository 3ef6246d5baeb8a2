"""Finding documents with equal text through fingerprints that combine."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.llm.text import ascii_lower, read_corpus, whole
from brasa.scratch import ScratchTables

#: Bytes of a chunk. A chunk's sum of byte x power stays below 2**64 up to 2**25 bytes.
CHUNK = 1 << 16
#: Two primes below 2**31, each with the base of its polynomial.
FIELDS = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_664_525_003))


@cache
def _powers(prime: int, base: int) -> np.ndarray:
    """base**(CHUNK - 1) ... base**0 modulo prime."""
    out = np.ones(CHUNK, dtype=np.uint64)
    for i in range(CHUNK - 2, -1, -1):
        out[i] = int(out[i + 1]) * base % prime
    return out


def chunk_hash(chunk: bytes, after: int, prime: int, base: int) -> int:
    """What ``chunk`` adds to the fingerprint of a text in which ``after`` bytes follow it."""
    if not chunk:
        return 0
    values = np.frombuffer(chunk, dtype=np.uint8).astype(np.uint64)
    return int(values @ _powers(prime, base)[-len(chunk) :]) % prime * pow(base, after, prime) % prime


@F.pandas_udf(T.StructType().add("a", T.LongType()).add("b", T.LongType()))
def _chunk_hashes(chunks: pd.Series, after: pd.Series) -> pd.DataFrame:
    pairs = list(zip(map(bytes, chunks), after.tolist(), strict=True))
    return pd.DataFrame({name: [chunk_hash(c, n, *f) for c, n in pairs] for name, f in zip("ab", FIELDS, strict=True)})


def _chunks(text, n_bytes):
    """The UTF-8 bytes of ``text`` in pieces of CHUNK bytes, at least one."""
    starts = F.sequence(F.lit(0), F.greatest(n_bytes - 1, F.lit(0)), F.lit(CHUNK))
    # The one-element array binds the bytes, so that the text isn't converted again for each piece.
    return F.flatten(
        F.transform(
            F.array(F.encode(text, "UTF-8")),
            lambda data: F.transform(starts, lambda at: F.substring(data, at + 1, F.lit(CHUNK))),
        )
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), the row that stays of those with equal text.

    Texts are equal when they are the same after lower-casing A-Z; NULL is an
    empty text. Returns doc_id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. The largest doc_id stays, of repeated rows exactly one; rows
    without an id stay only if no row with an id has their text.

    Each chunk of a text is hashed by itself and its hash shifted by the length
    of what follows, so a text's fingerprint is a plain sum over its chunks and
    Python never holds more of a huge text than the chunks of one batch. Texts
    with equal fingerprints are then compared chunk by chunk: the least and the
    greatest chunk at each place are the same only if all are. That is an
    aggregation, so each task sends one row for a group however many copies it
    holds. Where texts differ after all, their digests tell them apart.
    """
    tables = ScratchTables(docs.sparkSession, "copies")
    own = docs.select("doc_id", F.xxhash64("text").alias("version"), whole(F.col("text")).alias("text"))
    texts = own.select("doc_id", "version", ascii_lower(F.col("text")).alias("text"))
    texts = texts.withColumns(
        {"row": F.monotonically_increasing_id(), "sha": F.sha2("text", 256), "n": F.octet_length("text")}
    )
    about = ["row", "doc_id", "version", "sha", "n"]
    pieces = texts.select(*about, F.posexplode(_chunks(F.col("text"), F.col("n"))).alias("no", "chunk"))
    after = F.greatest(F.col("n") - (F.col("no") + 1) * CHUNK, F.lit(0))
    prints = pieces.select(*about, _chunk_hashes("chunk", after).alias("h")).groupBy(*about).agg(
        *[(F.sum(f"h.{name}") % prime).alias(name) for name, (prime, _) in zip("ab", FIELDS, strict=True)]
    )
    prints = tables.put(prints.select("row", "doc_id", "version", "sha", F.struct("n", "a", "b").alias("print")))

    several = tables.put(prints.groupBy("print").agg(F.count("*").alias("n")).where(F.col("n") > 1))
    members = prints.join(several, "print").select("print", F.col("doc_id").alias("id"), F.col("version").alias("v"))
    held = own.join(members.distinct(), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("v")))
    held = held.select("print", ascii_lower(F.col("text")).alias("text"))
    held = held.select("print", F.posexplode(_chunks(F.col("text"), F.octet_length("text"))).alias("no", "chunk"))
    unequal = held.groupBy("print", "no").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    unequal = unequal.where(F.col("low") != F.col("high")).select("print").distinct().withColumn("unequal", F.lit(True))

    texts = prints.join(tables.put(unequal), "print", "left")
    texts = texts.withColumn("same", F.struct("print", F.when(F.col("unequal"), F.col("sha")).alias("sha")))
    groups = tables.put(
        texts.groupBy("same").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep"))
    )
    return texts.join(groups, "same").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each group of documents with equal text stays."""
    return exact_copies(read_corpus(spark, folder, "documents"))
