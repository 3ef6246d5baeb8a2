"""Removing passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.shingles import BYTE_VALUES, mix, powers
from brasa.llm.text import read_corpus, sent
from brasa.scratch import ScratchTables

PLACE = (1 << 31) - 1
#: Neighbouring strings that are told apart together before they are one by one.
STEP = 16


class Bytes:
    """The bytes of a text with prefix sums from which any substring's hash follows at once."""

    def __init__(self, data: bytes):
        self.data = np.frombuffer(data, dtype=np.uint8)
        self.up, self.down = powers(1 << max(12, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * self.up[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes of data[start:end]."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def anchors(self, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(bucket, at, first, last) of the anchors of all strings of ``length`` bytes.

        The anchor of a string is the ``gram``-byte piece in it with the least hash,
        the first of equals, so equal strings have equal anchors at equal offsets.
        Strings that start from ``first`` to ``last`` share the anchor at ``at``.
        """
        n = len(self.data)
        if n < length:
            return (np.zeros(0, np.int64),) * 4
        buckets = self.hashes(slice(0, n - gram + 1), slice(gram, n + 1))
        least = (buckets & ~np.uint64(PLACE)) | np.arange(len(buckets), dtype=np.uint64)
        width, covered = length - gram + 1, 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        at = (least & np.uint64(PLACE)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        last = np.append(first[1:], len(at)) - 1
        return buckets[at[first]].view(np.int64), at[first], first, last


def _flat(batch: pa.RecordBatch, ids: list[str], parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """One row for each element of ``parts``, with the columns ``ids`` of the row it comes from."""
    take = pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts]))
    columns = [batch.column(name).take(take) for name in ids]
    columns += [pa.array(np.concatenate(c).astype(np.int64, copy=False)) for c in zip(*parts, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ids + names)


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, version and the UTF-8 text, compressed for the shuffle that follows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            blobs = pa.array([packer.compress((t.as_py() or "").encode()) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), blobs], ["doc_id", "version", "blob"])

    return docs.mapInArrow(pack, "doc_id long, version long, blob binary")


def _unpack(blob: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(blob.as_py())


def _by_text(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Joins on doc_id, which may be NULL, and version."""
    right = right.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return left.join(right, same, how).drop("_id", "_version")


def _steps(texts: DataFrame, length: int) -> DataFrame:
    """The strings at ``places`` of ``texts`` in groups of up to STEP neighbours.

    Groups are aligned with the anchor, so equal strings are in groups at equal
    offsets. All strings of a group hold its ``core``; with ``ends``, the STEP - 1
    bytes on either side of it, each follows. String k of ``lo`` to ``hi`` starts k
    bytes before ``zero``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, ends = [], []
            for blob, rows in zip(batch.column("blob"), batch.column("places"), strict=True):
                data = Bytes(_unpack(blob))
                at, first, last, still = (rows.values.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                low = (at - last) // STEP
                each = (at - first) // STEP - low + 1
                row = np.repeat(np.arange(len(at)), each)
                step = np.arange(len(row)) - (np.cumsum(each) - each)[row] + low[row]
                zero = at[row] - step * STEP
                core = data.hashes(zero, zero + length - STEP + 1).view(np.int64) + step
                lo = np.maximum(0, zero - last[row])
                hi = np.minimum(STEP - 1, zero - first[row])
                parts.append((core, zero, lo, hi, still[row]))
                padded = np.pad(data.data, STEP)
                sides = np.concatenate((np.arange(1 - STEP, 0), np.arange(length - STEP + 1, length)))
                ends.append(padded[zero[:, None] + sides + STEP])
            flat = _flat(batch, ["doc_id", "version"], parts, ["core", "zero", "lo", "hi", "open"])
            ends = np.concatenate(ends)
            offsets = pa.py_buffer((np.arange(len(ends) + 1) * (2 * STEP - 2)).astype(np.int32))
            ends = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ends.tobytes())])
            yield flat.append_column("ends", ends)

    rows = texts.mapInArrow(
        cut, "doc_id long, version long, core long, zero long, lo long, hi long, open long, ends binary"
    )
    return rows.withColumns({c: F.col(c).cast("int") for c in ("zero", "lo", "hi")} | {"open": F.col("open") == 1})


def drop_repeated_passages(docs: DataFrame, length: int = 200, gram: int = 48) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes of any ``length``-byte string that occurs elsewhere too.

    Texts are UTF-8 bytes, NULL is empty, and strings never cross documents; another
    place in the same document is elsewhere too, and so is a repeated row. Returns
    doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the
    bytes that stay.

    Strings are not sorted one by one: they start in buckets by the ``gram``-byte
    piece they are anchored at, one row for all neighbours with the same anchor, and
    buckets of one row drop out. A bucket is then refined by the identity of the whole
    stretch around the anchor; where all of a stretch is repeated, each string in it
    is. Only one stretch of each kind in a mixed bucket goes on. Its strings are refined
    in the same way, first STEP neighbours at a time by the bytes they share, then one
    by one, so a passage with a million copies is settled by a few rows.
    """
    tables = ScratchTables(docs.sparkSession, "passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text in batch.column("text"):
                data = Bytes((text.as_py() or "").encode())
                bucket, at, first, last = data.anchors(length, gram)
                around = data.hashes(first, last + length).view(np.int64) if len(at) else at
                parts.append((bucket, around + (at - first) * 1_000_003 + (last - first) * 998_244_353, at, first, last))
            yield _flat(batch, ["doc_id", "version"], parts, ["bucket", "around", "at", "first", "last"])

    found = docs.mapInArrow(
        anchors, "doc_id long, version long, bucket long, around long, at long, first long, last long"
    ).withColumns({c: F.col(c).cast("int") for c in ("at", "first", "last")})
    repeated = found.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high")
    )
    repeated = repeated.where(F.col("n") > 1).select("bucket", (F.col("low") != F.col("high")).alias("mixed"))
    found = tables.put(found.join(sent(tables.put(repeated), 24), "bucket"))

    kinds = found.where("mixed").groupBy("bucket", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "at", "first", "last")).alias("one")
    )
    kinds = tables.put(kinds)
    several = sent(tables.put(kinds.where(F.col("n") > 1).select("bucket", "around")), 24)
    covered = found.where(~F.col("mixed")).select("doc_id", "version", "first", "last")
    covered = covered.unionByName(
        found.where("mixed").join(several, ["bucket", "around"]).select("doc_id", "version", "first", "last")
    )
    covered = [tables.put(covered)]
    tables.drop(found)

    places = kinds.select("one.*", (F.col("n") == 1).alias("open")).groupBy("doc_id", "version")
    places = tables.put(places.agg(F.collect_list(F.struct("at", "first", "last", "open")).alias("places")))
    steps = tables.put(_steps(_by_text(_packed(docs), places, "inner"), length))
    part = F.substring("ends", F.lit(STEP) - F.col("hi"), F.lit(STEP - 1) + F.col("hi") - F.col("lo"))
    steps = steps.withColumn("part", part).drop("ends")
    kind = F.xxhash64("lo", "hi", "part")
    cores = steps.groupBy("core").agg(F.count("*").alias("n"), F.min(kind).alias("low"), F.max(kind).alias("high"))
    cores = cores.where(F.col("n") > 1).select("core", (F.col("low") != F.col("high")).alias("mixed"))
    steps = tables.put(steps.join(sent(tables.put(cores), 24), "core"))
    run = ["doc_id", "version", (F.col("zero") - F.col("hi")).alias("first"), (F.col("zero") - F.col("lo")).alias("last")]
    covered.append(steps.where("open AND NOT mixed").select(*run))
    kinds = steps.where("mixed").groupBy("core", "lo", "hi", "part").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "zero", "open")).alias("one")
    )
    kinds = tables.put(kinds)
    several = kinds.where(F.col("n") > 1).select("core", "lo", "hi", "part")
    covered.append(steps.where("open AND mixed").join(several, ["core", "lo", "hi", "part"]).select(*run))

    strings = kinds.select("core", "n", "one.*", "hi", "part", F.explode(F.sequence("lo", "hi")).alias("k"))
    rest = F.substring("part", F.col("hi") - F.col("k") + 1, F.lit(STEP - 1))
    strings = strings.select("core", "k", rest.alias("rest"), "n", "open", "doc_id", "version", (F.col("zero") - F.col("k")).alias("first"))
    twice = strings.groupBy("core", "k", "rest").agg(F.count("*").alias("times")).where(F.col("times") > 1)
    twice = sent(tables.put(twice.select("core", "k", "rest")), 64)
    single = strings.where("open AND n = 1").join(twice, ["core", "k", "rest"])
    covered.append(single.select("doc_id", "version", "first", F.col("first").alias("last")))
    covered = reduce(DataFrame.unionByName, covered)
    covered = covered.groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "last")).alias("covered"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for blob, runs in zip(batch.column("blob"), batch.column("covered"), strict=True):
                data = np.frombuffer(_unpack(blob), dtype=np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if runs.is_valid:
                    np.add.at(depth, runs.values.field(0).to_numpy(), 1)
                    np.add.at(depth, runs.values.field(1).to_numpy() + length, -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(),) * 3 + (pa.binary(),), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _by_text(_packed(docs), tables.put(covered), "left").select("doc_id", "blob", "covered").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it repeats in passages of 200 bytes or more, and a digest of the rest."""
    out = drop_repeated_passages(read_corpus(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
