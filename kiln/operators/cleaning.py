"""Cleaning: missing tokens, numeric casts and imputation.

Fill values are statistics (one per column), computed for all columns in a single
aggregation and applied as literals, so a cleaning step costs one extra pass over
the data however many columns it fills.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.text import NULL_TOKENS, clear_tokens, parse_double
from kiln.operators.profiling import column_modes, column_quantiles


def normalize_nulls(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Turn the exact ``tokens`` into null in every string column."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: clear_tokens(c, tokens) for c in strings})


def cast_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse ``cols`` as doubles; text that is not a plain number becomes null."""
    return df.withColumns({c: parse_double(c) for c in cols})


def fill_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls by the given value per column; a ``None`` value leaves the column alone."""
    fills = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if v is not None}
    return df.withColumns(fills) if fills else df


def impute_mode(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict[str, object]]:
    """Fill nulls with each column's most frequent value (ties to the lowest value).

    Returns the filled frame and the fill values; an all-null column gets ``None``
    and stays as it is.
    """
    rows = {r["column_name"]: r for r in column_modes(df, cols).collect()}
    values = {}
    for c in cols:
        r = rows.get(c)
        is_text = isinstance(df.schema[c].dataType, T.StringType)
        values[c] = None if r is None else (r["mode_text"] if is_text else r["mode_value"])
    return fill_values(df, values), values


def impute_median(
    df: DataFrame, cols: Sequence[str], rel_error: float = 0.001
) -> tuple[DataFrame, dict[str, float | None]]:
    """Fill nulls with an approximate median per column, always an observed value.

    Columns are cast to double first, so a fractional median is never truncated.
    """
    df = df.withColumns({c: F.col(c).cast("double") for c in cols})
    q = column_quantiles(df, cols, [0.5], rel_error).collect()
    values = {c: None for c in cols}
    for r in q:
        values[r["column_name"]] = r["value"]
    return fill_values(df, values), values
