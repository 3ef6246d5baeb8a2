"""Dropping lines that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.text import BLANKS, ascii_lower, read_corpus, whole, wide_hash
from brasa.scratch import ScratchTables


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared without surrounding white space and with A-Z in lower
    case. Only lines of ``min_chars`` characters or more count, and the document
    with the largest id that holds such a line keeps it. Returns the columns of
    ``docs`` with ``text`` replaced, in a struct ``doc``, and ``n_lines`` (before
    dropping) and ``n_dropped`` beside it, so columns of ``docs`` may have any name.

    NULL or empty text is one empty line. Rows that share an id count as one
    document, and so do all rows without an id, which keep a line only if no row
    with an id holds it. An empty table gives an empty table.

    The keys of the lines are stored once as hashes. A line that a large part of
    all documents hold is counted per task before the shuffle, and the join that
    marks its occurrences has plain exchanges on both sides, which adaptive
    execution splits. Each document's text moves once, to meet its dropped lines.
    """
    tables = ScratchTables(docs.sparkSession, "lines")
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    body = F.col(f"doc.`{text}`")
    own = own.select("doc", F.col(f"doc.`{doc_id}`").alias("id"), F.xxhash64(body).alias("version"))

    lines = own.select("id", "version", F.posexplode(F.split(whole(body), "\n")).alias("pos", "line"))
    lines = lines.select("id", "version", "pos", F.btrim("line", F.lit(BLANKS)).alias("line"))
    lines = lines.where(F.char_length("line") >= min_chars)
    keys = tables.put(lines.select("id", "version", "pos", wide_hash(ascii_lower(F.col("line"))).alias("key")))

    shared = keys.select("key", "id").distinct().groupBy("key")
    shared = shared.agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
    shared = tables.put(shared.where(F.col("n") >= min_docs).select("key", "keeper"))
    gone = keys.join(shared, "key").where(~F.col("id").eqNullSafe(F.col("keeper")))
    gone = gone.groupBy("id", "version").agg(F.sort_array(F.collect_set("pos")).alias("gone"))

    # What stays is the runs between dropped positions; the last run reaches beyond the end.
    bounds = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.lit(1_000_000_000)))
    starts = F.concat(F.array(F.lit(-1)), F.col("gone"))
    runs = F.transform(
        F.arrays_zip(starts.alias("prev"), F.slice(bounds, 2, F.size(bounds) - 1).alias("next")),
        lambda x: F.struct((x["prev"] + 2).alias("start"), (x["next"] - x["prev"] - 1).alias("n")),
    )
    gone = gone.select(F.col("id").alias("gone_id"), F.col("version").alias("gone_version"), "gone", runs.alias("runs"))

    joined = own.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("version") == F.col("gone_version")), "left")
    # The one-element array binds the split text, so that it isn't split again for each run.
    kept = F.transform(
        F.array(F.split(body, "\n")),
        lambda parts: F.array_join(
            F.flatten(F.transform(F.col("runs"), lambda run: F.slice(parts, run["start"], run["n"]))), "\n"
        ),
    )[0]
    return joined.select(
        F.col("doc").withField(f"`{text}`", F.when(F.col("runs").isNull(), body).otherwise(kept)).alias("doc"),
        (F.regexp_count(whole(body), F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and a digest of what stays."""
    out = drop_shared_lines(read_corpus(spark, folder, "documents"))
    return out.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(whole(F.col("doc.text")), 256).alias("kept_sha256"))
