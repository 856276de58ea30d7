"""Keep the current version of each key.

Landed data repeats keys: exact copies, revisions from later fetches, resubmissions.
``latest_rows`` keeps, per key, the row with the greatest version column. It is
written as ``row_number() == 1`` so that Spark plans a *partial* group limit
before the shuffle: every map task first cuts its rows to one per key, so even a
key holding a third of all rows sends at most one row per task across the
network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.storage import new_output_dir


def latest_rows(df: DataFrame, keys: Sequence[str], version: str | Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``version`` (rows tied on it are copies)."""
    versions = [version] if isinstance(version, str) else list(version)
    w = Window.partitionBy(*keys).orderBy(*[F.col(v).desc() for v in versions])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_stored_rows(stored: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """As :func:`latest_rows`, for wide rows read straight from files: only their positions are shuffled.

    The positions of outdated rows and copies are written first, so Spark knows their size: few are
    broadcast to the files' readers, and only if they are many do whole rows move.
    """
    at = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc(), "_file", "_row")
    placed = stored.select(*keys, version, *at).withColumn("_rn", F.row_number().over(w))
    path = new_output_dir(stored.sparkSession, "outdated-rows")
    placed.filter(F.col("_rn") > 1).select("_file", "_row").write.parquet(path)
    outdated = stored.sparkSession.read.schema("_file string, _row long").parquet(path)
    return stored.select("*", *at).join(outdated, ["_file", "_row"], "left_anti").drop("_file", "_row")
