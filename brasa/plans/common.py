"""Shared plumbing of the registered jobs: where their stages live."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from brasa.session import job_path


def stage_root(spark: SparkSession, base: str) -> str:
    """Folder of the stage tables built from the landed tables in ``base``."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:10]
    return job_path(spark, "stages", tag)
