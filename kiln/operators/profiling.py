"""Profiling: counts, frequencies, modes, quantiles and outlier fences.

Each profile reads the data once for all of its columns: columns are unpivoted
into ``(column_name, value)`` rows and aggregated together, or aggregated side by
side in one ``agg``. Only per-column statistics leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.text import is_plain_number
from kiln.operators.splits import global_rank


def profile_table(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (every stored row) and ``n_columns`` (top-level columns)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def _unpivot(aggregated: DataFrame, structs: list[Column]) -> DataFrame:
    return aggregated.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column (NaN is a value, not a null): ``(column_name, n_null)``."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return _unpivot(
        agg,
        [
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null"))
            for i, c in enumerate(cols)
        ],
    )


def value_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per valid value of each column: ``(column_name, value_text, value_num, n)``.

    Text columns fill ``value_text`` and numeric columns ``value_num``. Valid means
    not null and, for text, not empty. Values compare exactly.
    """
    items = []
    for c in cols:
        if isinstance(df.schema[c].dataType, T.StringType):
            text, num = F.col(c), F.lit(None).cast("double")
        else:
            text, num = F.lit(None).cast("string"), F.col(c).cast("double")
        items.append(
            F.struct(
                F.lit(c).alias("column_name"), text.alias("value_text"), num.alias("value_num")
            )
        )
    long = df.select(F.inline(F.array(*items)))
    valid = (F.col("value_text").isNotNull() & (F.col("value_text") != "")) | F.col(
        "value_num"
    ).isNotNull()
    return (
        long.filter(valid)
        .groupBy("column_name", "value_text", "value_num")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency and rank of each valid value per column, most frequent first.

    Ties in frequency rank by value ascending, so ranks run 1..k without gaps. Values are ranked in
    sampled ranges, so a column whose values are all different is spread over many tasks.
    """
    order = ["column_name", F.col("n").desc(), "value_num", "value_text"]
    ranked = global_rank(value_frequencies(df, cols), order, "_rank")
    first = ranked.groupBy("column_name").agg(F.min("_rank").alias("_first"))
    return ranked.join(F.broadcast(first), "column_name").withColumn("rank", (F.col("_rank") - F.col("_first") + 1).cast("int")).drop("_rank", "_first")


def infer_types(fields: DataFrame) -> DataFrame:
    """The narrowest type that fits each column of text: ``column_name, position, data_type, n_missing, n_text``.

    Types are tried in the order int, bigint, double, string. Null is missing and fits any type; a column without
    values is a string. ``n_text`` counts the values that are not plain decimal numbers.
    """
    whole = lambda c, kind: c.rlike(r"^[+-]?[0-9]+\z") & c.try_cast(kind).isNotNull()
    columns = [F.col(f"`{c}`") for c in fields.columns]
    counts = fields.agg(*[
        F.struct(
            F.lit(name).alias("column_name"), F.lit(i).alias("position"), F.count(c).alias("n"),
            F.count_if(c.isNull()).alias("n_missing"), F.count_if(~is_plain_number(c)).alias("n_text"),
            F.count_if(whole(c, "int")).alias("n_int"), F.count_if(whole(c, "bigint")).alias("n_bigint"),
        ).alias(f"c{i}")
        for i, (name, c) in enumerate(zip(fields.columns, columns))
    ]).select(F.inline(F.array(*[f"c{i}" for i in range(len(columns))])))
    kind = (
        F.when((F.col("n") == 0) | (F.col("n_text") > 0), "string").when(F.col("n_int") == F.col("n"), "int")
        .when(F.col("n_bigint") == F.col("n"), "bigint").otherwise("double")
    )
    return counts.select("column_name", "position", kind.alias("data_type"), "n_missing", "n_text")


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent valid value per column, ties to the lowest value.

    ``(column_name, mode_text, mode_value, mode, n)``: text modes in ``mode_text``,
    numeric ones in ``mode_value``; ``mode`` is whichever applies, as text for a text
    column. A column without valid values has null modes and ``n = 0``.
    """
    freq = value_frequencies(df, cols)
    best = freq.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "value_num", "value_text")).alias("b")
    )
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
    out = names.join(F.broadcast(best), "column_name", "left").select(
        "column_name",
        "pos",
        F.col("b.value_text").alias("mode_text"),
        F.col("b.value_num").alias("mode_value"),
        F.coalesce(-F.col("b.neg_n"), F.lit(0)).cast("long").alias("n"),
    )
    return out.orderBy("pos").drop("pos").withColumn(
        "mode", F.coalesce(F.col("mode_text"), F.col("mode_value").cast("string"))
    )


def _exact_quantiles(df: DataFrame, cols: Sequence[str], probs: list[float]) -> DataFrame:
    """The value at rank ``ceil(p * n)`` of each column's values, found among globally ranked rows."""
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)
    ])).alias("v")).select("v.*").filter(F.col("value").isNotNull())
    ranked = global_rank(values, ["_column", "value"], "_rank")
    sizes = ranked.groupBy("_column").agg(F.count(F.lit(1)).alias("n_nonnull"), F.min("_rank").alias("_first"))
    wanted = df.sparkSession.createDataFrame(
        [(i, c, p) for i, c in enumerate(cols) for p in probs], "_column int, column_name string, p double"
    ).join(F.broadcast(sizes), "_column", "left")
    place = F.col("_first") + F.greatest(F.ceil(F.col("p") * F.col("n_nonnull")), F.lit(1)) - 1
    found = ranked.join(F.broadcast(wanted.select(place.alias("_rank")).distinct()), "_rank").select("_rank", "value")
    return wanted.withColumn("_rank", place).join(F.broadcast(found), "_rank", "left").select(
        "column_name", "p", "value", F.coalesce("n_nonnull", F.lit(0)).cast("long").alias("n_nonnull")
    )


def column_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], rel_error: float = 0.001
) -> DataFrame:
    """Approximate quantiles per column: ``(column_name, p, value, n_nonnull)``.

    Values are observed values within ``rel_error * n`` ranks of the exact
    quantile (Greenwald-Khanna sketches merged across tasks), never interpolated.
    With ``rel_error`` 0 they are exact and come from sorted ranges of all values instead.
    """
    probs = [float(p) for p in probs]
    if not rel_error:
        return _exact_quantiles(df, cols, probs)
    accuracy = min(max(1, round(1.0 / rel_error)), 2**31 - 1)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs.append(F.percentile_approx(x, probs, accuracy).alias(f"_q{i}"))
        aggs.append(F.count(x).alias(f"_n{i}"))
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(p).alias("p"),
            F.col(f"_q{i}")[j].alias("value"),
            F.col(f"_n{i}").alias("n_nonnull"),
        )
        for i, c in enumerate(cols)
        for j, p in enumerate(probs)
    ]
    return _unpivot(agg, structs)


def iqr_fences(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, rel_error: float = 0.001
) -> list[dict]:
    """Quartiles and fences ``q1 - k*iqr``, ``q3 + k*iqr`` per column, as plain values."""
    q = {(r["column_name"], r["p"]): r["value"] for r in column_quantiles(df, cols, [0.25, 0.75], rel_error).collect()}
    out = []
    for c in cols:
        q1, q3 = q.get((c, 0.25)), q.get((c, 0.75))
        if q1 is None or q3 is None:
            out.append(dict(column_name=c, q1=None, q3=None, iqr=None, lower_bound=None, upper_bound=None))
            continue
        iqr = q3 - q1
        out.append(
            dict(column_name=c, q1=q1, q3=q3, iqr=iqr, lower_bound=q1 - k * iqr, upper_bound=q3 + k * iqr)
        )
    return out


def iqr_outliers(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, rel_error: float = 0.001
) -> DataFrame:
    """Per column: quartiles, their gap, the fences and the rows strictly outside them.

    Rows are only counted; nothing is removed from ``df``.
    """
    fences = iqr_fences(df, cols, k, rel_error)
    counts = []
    for i, f in enumerate(fences):
        x = F.col(f["column_name"]).cast("double")
        if f["lower_bound"] is None:
            counts.append(F.lit(0).cast("long").alias(f"_o{i}"))
        else:
            counts.append(
                F.count_if((x < F.lit(f["lower_bound"])) | (x > F.lit(f["upper_bound"]))).alias(f"_o{i}")
            )
    agg = df.agg(*counts)
    structs = [
        F.struct(
            F.lit(f["column_name"]).alias("column_name"),
            F.lit(f["q1"]).cast("double").alias("q1"),
            F.lit(f["q3"]).cast("double").alias("q3"),
            F.lit(f["iqr"]).cast("double").alias("iqr"),
            F.lit(f["lower_bound"]).cast("double").alias("lower_bound"),
            F.lit(f["upper_bound"]).cast("double").alias("upper_bound"),
            F.col(f"_o{i}").cast("long").alias("outlier_count"),
        )
        for i, f in enumerate(fences)
    ]
    return _unpivot(agg, structs)
