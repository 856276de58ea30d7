"""Stored corpus tables, and intermediate tables that later steps neither recompute nor lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.sources.tables import table_path
from kiln.storage import new_output_dir


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored corpus table with whatever columns it has."""
    return spark.read.parquet(table_path(base, name))


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Cuts lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
