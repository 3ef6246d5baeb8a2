"""Joining documents whose word shingles are similar, by parity sketches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.shingles import mix, shingle_set, sketch_blocks
from brasa.llm.text import read_corpus, sent
from brasa.operators.graph import connected_components
from brasa.scratch import ScratchTables


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, version, the size and a 128-bit digest of the shingle set, and its sketch blocks."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column("text")]
            blocks = [sketch_blocks(s, percent) for s in sets]
            ends = np.concatenate(([0], np.cumsum([len(b) for b in blocks]))).astype(np.int32)
            keys = np.concatenate(blocks) if blocks else np.zeros(0, np.uint64)
            digest = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64) for f in (mix, lambda s: mix(~s))]
            columns = {
                "doc_id": batch.column("doc_id"),
                "version": batch.column("version"),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "a": pa.array(digest[0].view(np.int64)),
                "b": pa.array(digest[1].view(np.int64)),
                "keys": pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64))),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(sketch, "doc_id long, version long, n long, a long, b long, keys array<long>")


def _shingles_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The shingle set of each row of ``wanted`` (row, doc_id, version)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sets, pa.list_(pa.int64()))], ["row", "set"])

    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("v"), "text")
    found = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("v") == F.col("version")))
    return found.select("row", "text").mapInArrow(read, "row long, set array<long>").dropDuplicates(["row"])


def _are_similar(a: Column, b: Column, percent: int) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _parities(shingles: DataFrame) -> DataFrame:
    """row, the size of its set, and a parity sketch with 2 to 4 bits for each shingle."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sketches = [], []
            for items in batch.column("set"):
                items = items.values.to_numpy().view(np.uint64)
                bits = max(64, 2 << len(items).bit_length())
                odd = np.bincount((items % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
                sizes.append(len(items))
                sketches.append(np.packbits(odd.astype(np.uint8)).tobytes())
            columns = [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "size", "sketch"])

    return shingles.mapInArrow(sketch, "row long, size long, sketch binary")


def _folded(sketch: bytes, size: int) -> np.ndarray:
    """A sketch with ``size`` bytes: halves laid on each other give the parities of half as many bits."""
    out = np.frombuffer(sketch, np.uint8)
    while len(out) > size:
        out = out[: len(out) // 2] ^ out[len(out) // 2 :]
    return out


def pairs_to_compare(rows: pa.Table, percent: int, rounds: int, apart: pa.Table | None = None) -> list[tuple[int, int]]:
    """Pairs of ``rows`` in different components that may be similar, at most ``rounds`` for each row.

    The Hamming distance of two parity sketches is never more than the number of
    shingles in which the sets differ, so a greater distance than similar sets can
    have rules a pair out. Of the pairs that remain, each round takes enough to join
    all components that they could join. Two rows that both have their ``home`` elsewhere are
    paired there; pairs in ``apart`` (x, y) were compared before.
    """
    if not rows.num_rows:
        return []
    ids, home, sizes, component = (rows[c].to_numpy() for c in ("row", "home", "size", "component"))
    if (component == component[0]).all():
        return []
    found = rows["sketch"].to_pylist()
    shortest = min(map(len, found))
    sketches = np.stack([_folded(sketch, shortest) for sketch in found]).view(np.uint64)
    place = {r: i for i, r in enumerate(ids.tolist())}
    known = [[] for _ in found]
    for pair in zip(apart["x"].to_pylist(), apart["y"].to_pylist(), strict=True) if apart else ():
        i, j = sorted(place.get(r, -1) for r in pair)
        if i >= 0:
            known[i].append(j - i - 1)
    left = []
    for i in range(len(found) - 1):
        near = (component[i + 1 :] != component[i]) & (home[i + 1 :] | home[i])
        near[known[i]] = False
        others = np.flatnonzero(near) + i + 1
        distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        others = others[distance * (100 + percent) <= (100 - percent) * (sizes[others] + sizes[i])]
        left += [(i, j) for j in others.tolist()]

    out = []
    for _ in range(rounds):
        if not left:
            break
        above = {c: c for c in component}
        later = []
        for i, j in left:
            tops = []
            for c in (component[i], component[j]):
                while above[c] != c:
                    above[c] = above[above[c]]
                    c = above[c]
                tops.append(c)
            if tops[0] == tops[1]:
                later.append((i, j))
            else:
                above[max(tops)] = min(tops)
                out.append((int(ids[i]), int(ids[j])))
        left = later
    return out


def _mixed_blocks(tables: ScratchTables, members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of blocks that hold more than one component, with their component and the one with most members there."""
    members = tables.put(
        members.join(groups, "row", "left").withColumn("component", F.coalesce("component", "row"))
    )
    counts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("key").agg(F.count("*").alias("components"), F.max(F.struct("n", "component")).alias("most"))
    mixed = tables.put(mixed.where(F.col("components") > 1).select("key", F.col("most.component").alias("largest")))
    return members.join(sent(mixed, 24), "key")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, part_rows: int = 2_000, deals: int = 3) -> DataFrame:
    """The group of similar documents that each row of ``docs`` (doc_id, text) belongs to.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent``; a group is all that links
    connect. Words end at white space, A-Z counts as lower case, and fewer words are
    one shingle. Returns doc_id, ``version`` (a hash of the text), ``n_shingles``,
    ``component_id``, the smallest doc_id of the group, and ``is_first``, true for
    exactly one row of each group. NULL and empty texts have no
    shingles and no links. Repeated rows are in one group; a row without an id takes
    part, and has a NULL group only if no row with an id is in it.

    Equal sets are joined first and only one of each goes on. The blocks of parity
    sketches (see ``sketch_blocks``) bring together all pairs that can be similar.
    Where several blocks bring the same documents together, one of them is kept.
    Every member is compared with the first of its block, which settles nearly all
    large groups of copies with one comparison for each copy. Only blocks whose
    members are then in different groups are compared further. Their parity sketches tell which pairs
    are worth an exact comparison; a few for each member are made at first, eight
    times as many each time after, until no pair is left that could join two groups.

    A block with more than ``part_rows`` members is dealt to parts by each of ``deals`` hashes. Members are first
    compared only within their parts, which joins nearly all that belong together.
    After that only members outside the largest group of a block still have to meet all others there, so
    they alone are sent to every part.
    """
    tables = ScratchTables(docs.sparkSession, "similar")
    sketches = tables.put(_sketches(docs, words, percent))
    sketches = tables.put(sketches.withColumn("row", F.monotonically_increasing_id()))
    same = ["n", "a", "b"]
    sets = sketches.where(F.col("n") > 0).groupBy(*same).agg(F.min("row").alias("first"), F.count("*").alias("copies"))
    sets = tables.put(sets)

    copies = sketches.select("row", *same).join(sets.where(F.col("copies") > 1), same).where(F.col("row") != F.col("first"))
    copies = sent(tables.put(copies.select("row")), 16)
    blocks = sketches.join(copies, "row", "left_anti").select(F.explode("keys").alias("key"), "row")
    shared = blocks.groupBy("key").agg(
        F.count("*").alias("members"),
        F.min("row").alias("low"),
        F.max("row").alias("high"),
        F.bit_xor(F.xxhash64("row")).alias("who"),
    )
    shared = shared.where(F.col("members") > 1).groupBy("members", "low", "high", "who").agg(F.min("key").alias("key"))
    shared = tables.put(shared)
    larger = tables.put(shared.where(F.col("members") > 2).select("key", "low", "members"))
    members = tables.put(blocks.join(sent(larger, 32), "key"))
    pairs = members.where(F.col("row") != F.col("low")).select(F.col("row").alias("x"), F.col("low").alias("y"))
    pairs = pairs.unionByName(shared.select(F.col("high").alias("x"), F.col("low").alias("y")))
    pairs = tables.put(pairs.distinct())

    wanted = pairs.select(F.col("x").alias("row")).unionByName(pairs.select(F.col("y").alias("row"))).distinct()
    wanted = tables.put(sketches.select("row", "doc_id", "version").join(wanted, "row"))
    shingles = tables.put(_shingles_of(docs, sent(wanted, 32), words))
    parities = tables.put(_parities(shingles))
    members = members.select("key", "row", F.ceil(F.col("members") / part_rows).cast("int").alias("parts"))

    def propose(rows: DataFrame, rounds: int, apart: DataFrame | None = None) -> DataFrame:
        """Pairs to compare, from each part of each block."""

        def pick(group: pa.Table, known: pa.Table | None) -> pa.Table:
            found = np.array(pairs_to_compare(group, percent, rounds, known), np.int64).reshape(-1, 2)
            key, part = (np.full(len(found), group[c][0].as_py() if len(found) else 0, np.int64) for c in ("key", "part"))
            return pa.table({"x": found[:, 0], "y": found[:, 1], "key": key, "part": part})

        result = "x long, y long, key long, part long"
        rows = rows.join(parities, "row").select("key", "part", "row", "component", "home", "size", "sketch").groupBy("key", "part")
        if apart is None:
            return tables.put(rows.applyInArrow(lambda group: pick(group, None), result))
        return tables.put(rows.cogroup(apart.groupBy("key", "part")).applyInArrow(lambda group, known: pick(group, known), result))

    def similar(pairs: DataFrame) -> DataFrame:
        compared = pairs.select("x", "y").distinct().join(shingles.select(F.col("row").alias("x"), F.col("set").alias("x_set")), "x")
        compared = compared.join(shingles.select(F.col("row").alias("y"), F.col("set").alias("y_set")), "y")
        return tables.put(compared.where(_are_similar(F.col("x_set"), F.col("y_set"), percent)).select("x", "y"))

    def grouped(links: DataFrame) -> DataFrame:
        return tables.put(connected_components(links, src="x", dst="y", vertex="row"))

    rounds = 8
    links = similar(pairs)
    groups = grouped(links)
    large = members.where(F.col("parts") > 1)
    if not large.isEmpty():
        rows = _mixed_blocks(tables, large, groups).withColumn("home", F.lit(True))
        rows = rows.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))))
        part = F.pmod(F.xxhash64("deal", "row"), "parts") * deals + F.col("deal")
        links = tables.put(links.unionByName(similar(propose(rows.withColumn("part", part), rounds))))
        groups = grouped(links)

    apart = None
    while True:
        rows = _mixed_blocks(tables, members, groups).withColumn("own", F.pmod(F.xxhash64("row"), "parts"))
        everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)
        rows = rows.withColumn("part", F.explode(F.when(F.col("component") == F.col("largest"), F.array("own")).otherwise(everywhere)))
        found = propose(rows.withColumn("home", F.col("part") == F.col("own")), rounds, apart)
        if found.isEmpty():
            break
        new = similar(found)
        if not new.isEmpty():
            links = tables.put(links.unionByName(new))
            groups = grouped(links)
        # Where both are in one group by now, they are not looked at again anyway.
        apart = found if apart is None else apart.unionByName(found)
        rounds *= 8
        # A block without such pairs has none later either: groups only grow together.
        members = tables.put(members.join(sent(tables.put(found.select("key").distinct()), 16), "key"))

    sets = sets.join(groups.withColumnRenamed("row", "first"), "first", "left")
    sets = tables.put(sets.select(*same, F.coalesce("component", "first").alias("component")))
    out = sketches.select("row", "doc_id", "version", *same).join(sets, same, "left")
    component = F.coalesce("component", "row")
    out = tables.put(
        out.select("doc_id", "version", "n", component.alias("component"), (F.col("row") == component).alias("is_first"))
    )
    least = tables.put(out.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    out = out.join(least, "component")
    return out.select("doc_id", "version", F.col("n").alias("n_shingles"), "component_id", "is_first")


def similar_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shingles of four words and its group of documents similar by 85 percent."""
    groups = similar_groups(read_corpus(spark, folder, "documents"), words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")
