"""Headed CSV input and result output (Parquet, CSV or a numbered text report)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files. With ``schema`` no inference pass is made; without it,
    types are inferred (an empty field is null)."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files with every field as text, exactly as written; an empty field is null.

    Quoted fields may hold commas, doubled quotes and line breaks, so a file is read by one
    task: land many files rather than a large one.
    """
    reader = spark.read.options(header=True, multiLine=True, escape='"', encoding="UTF-8")
    fields = reader.csv(path)
    return fields.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in fields.columns])


def write_results(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a metrics or predictions table as Parquet or headed CSV."""
    if fmt == "parquet":
        df.write.parquet(path)
    elif fmt == "csv":
        df.write.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def accuracy_report_lines(df: DataFrame, name: str = "model", value: str = "accuracy",
                          order: str | None = None) -> DataFrame:
    """One numbered text line per row: ``<n>. <name>: <value as a percentage, 4 decimals>%``.

    Meant for small result tables (one row per model): the numbering is one
    global ordering.
    """
    w = Window.orderBy(order or name)
    return df.select(
        F.format_string("%d. %s: %.4f%%", F.row_number().over(w), F.col(name), F.col(value) * 100).alias("value")
    )


def write_report(df: DataFrame, path: str) -> None:
    """Write report lines (a ``value`` string column) as one text file."""
    df.coalesce(1).write.text(path)
