"""Where jobs keep what they write: the shared folder the cluster names for checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_OWN_DIR_KEY = "brasa.shared.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs store stage tables, snapshots and streaming progress below it, and
    ``DataFrame.checkpoint`` writes there. When the setting is unset on a local
    master (tests, a laptop) a fresh folder is created once per session and used
    as the checkpoint directory; on a cluster the setting is required.
    """
    own = spark.conf.get(_OWN_DIR_KEY, None)
    if own:
        return own
    try:
        sc = spark.sparkContext
    except (AttributeError, NotImplementedError):
        # A remote session: only the configured folder can be shared with the server.
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster") from None
        return named
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(named)
        spark.conf.set(_OWN_DIR_KEY, named)
        return named
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="brasa-")
    sc.setCheckpointDir(os.path.join(local, "checkpoints"))
    spark.conf.set(_OWN_DIR_KEY, local)
    return local


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for one job's output."""
    return "/".join([shared_dir(spark).rstrip("/"), "brasa", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return job_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}" if parts else uuid.uuid4().hex)
