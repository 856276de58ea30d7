"""Loan application jobs: clean, profile and type the landed applications.

All jobs start from the *current* applications: per ``Loan_ID`` the submission
with the greatest ``submitted_at`` (a resubmission replaces the earlier one; a
file loaded twice gives copies). Missing-value tokens are cleared in every text
column, the five numeric fields are parsed as plain decimals, categorical gaps are
filled by mode and amounts by an approximate median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.cleaning import cast_numeric, fill_values, impute_median, impute_mode, normalize_nulls
from kiln.operators.dedup import latest_rows
from kiln.operators.profiling import (
    column_modes,
    column_quantiles,
    iqr_outliers,
    null_counts,
    profile_table,
    value_counts,
)
from kiln.plans import _sql
from kiln.sources.tables import LOAN_TEXT_COLUMNS, SCHEMAS, read_loan_applications, table_path
from kiln.storage import new_output_dir, shared_root

NUMERIC = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]
AMOUNTS = NUMERIC[:4]
MODE_FILLED = ["Gender", "Married", "Dependents", "Self_Employed", "Credit_History"]
TEXT_FEATURES = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"]
VALUE_COUNT_COLUMNS = TEXT_FEATURES + ["Loan_Status"]
CLEAN_COLUMNS = LOAN_TEXT_COLUMNS


# ---------------------------------------------------------------- shared steps


def current_applications(spark: SparkSession, base: str) -> DataFrame:
    """Per Loan_ID the latest submission, all raw columns."""
    return latest_rows(read_loan_applications(spark, base), ["Loan_ID"], "submitted_at")


def typed_applications(df: DataFrame) -> DataFrame:
    """Tokens cleared in every text column and the five numeric fields parsed."""
    return cast_numeric(normalize_nulls(df), NUMERIC)


def clean_applications(typed: DataFrame) -> tuple[DataFrame, dict]:
    """Fill modes and medians over ``typed``; returns the cleaned rows and the fill values."""
    filled, modes = impute_mode(typed, MODE_FILLED)
    filled, medians = impute_median(filled, AMOUNTS)
    return filled, {**modes, **medians}


def _checkpointed_typed(spark: SparkSession, base: str) -> DataFrame:
    # The typed current table feeds several aggregations; cut its lineage once so
    # the raw scan and the de-duplicating shuffle run a single time.
    shared_root(spark)
    return typed_applications(current_applications(spark, base)).checkpoint(eager=True)


# ---------------------------------------------------------------- jobs


def normalize_null_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Current applications with missing-value tokens turned into nulls."""
    return normalize_nulls(current_applications(spark, base)).select(*LOAN_TEXT_COLUMNS)


def cast_loan_numerics(spark: SparkSession, base: str) -> DataFrame:
    """The five numeric fields as doubles; malformed text becomes null."""
    return typed_applications(current_applications(spark, base)).select("Loan_ID", *NUMERIC)


def impute_loan_modes(spark: SparkSession, base: str) -> DataFrame:
    """Categorical gaps and the credit flag filled with each column's mode."""
    typed = typed_applications(current_applications(spark, base))
    filled, _ = impute_mode(typed, MODE_FILLED)
    return filled.select("Loan_ID", *MODE_FILLED)


def impute_loan_medians(spark: SparkSession, base: str) -> DataFrame:
    """Income, amount and term gaps filled with each column's approximate median."""
    typed = typed_applications(current_applications(spark, base))
    filled, _ = impute_median(typed, AMOUNTS)
    return filled.select("Loan_ID", *AMOUNTS)


def clean_loan_applications(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned, typed loan table, written to storage and read back."""
    typed = _checkpointed_typed(spark, base)
    clean, _ = clean_applications(typed)
    out = new_output_dir(spark, "clean_loan_applications") + "/clean"
    clean.select(*CLEAN_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def loan_table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows and columns of each stored table; prints each table's schema."""
    parts = []
    for name in ["loan_applications", "price_bars", "garment_images", "batch_losses", "class_names", "model_params"]:
        df = spark.read.parquet(table_path(base, name))
        print(f"{name}:")
        df.printSchema()
        parts.append(profile_table(df).select(F.lit(name).alias("table_name"), "n_rows", "n_columns"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loan_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Nulls per column: raw, after clearing tokens and casting, after imputation."""
    cols = [f.name for f in SCHEMAS["loan_applications"].fields]
    shared_root(spark)
    raw = current_applications(spark, base).checkpoint(eager=True)
    _, fills = clean_applications(typed_applications(raw))
    # One pass over the current rows: raw null flags ride along as boolean
    # columns while the cleared and imputed stages are expressions over the typed ones.
    combined = typed_applications(
        raw.select(*cols, *[F.col(c).isNull().alias(f"__raw_null_{i}") for i, c in enumerate(cols)])
    )
    aggs = []
    for i, c in enumerate(cols):
        fill = fills.get(c)
        imputed = F.coalesce(F.col(c), F.lit(fill)) if fill is not None else F.col(c)
        aggs += [
            F.count_if(F.col(f"__raw_null_{i}")).alias(f"r{i}"),
            F.count_if(F.col(c).isNull()).alias(f"c{i}"),
            F.count_if(imputed.isNull()).alias(f"m{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"r{i}").cast("long").alias("null_raw"),
            F.col(f"c{i}").cast("long").alias("null_cleared"),
            F.col(f"m{i}").cast("long").alias("null_imputed"),
        )
        for i, c in enumerate(cols)
    ]
    return combined.agg(*aggs).select(F.inline(F.array(*rows)))


def loan_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency and rank of each valid value of the text columns."""
    cleared = normalize_nulls(current_applications(spark, base))
    return value_counts(cleared, VALUE_COUNT_COLUMNS).select(
        "column_name", F.col("value_text").alias("value"), "n", "rank"
    )


def loan_column_modes(spark: SparkSession, base: str) -> DataFrame:
    """Mode of each column the cleaning fills by mode."""
    typed = typed_applications(current_applications(spark, base))
    return column_modes(typed, MODE_FILLED).select("column_name", "mode_text", "mode_value", "n")


def loan_column_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and median of the amounts before imputation."""
    typed = typed_applications(current_applications(spark, base))
    return column_quantiles(typed, AMOUNTS, [0.25, 0.5, 0.75], 0.001)


def loan_iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Interquartile fences and outlier counts of the cleaned amounts; rows are kept."""
    shared_root(spark)
    typed = typed_applications(current_applications(spark, base)).select(*AMOUNTS).checkpoint(eager=True)
    clean, _ = impute_median(typed, AMOUNTS)
    return iqr_outliers(clean, AMOUNTS, 1.5, 0.001)


# ---------------------------------------------------------------- reference SQL

NORMALIZE_NULL_TOKENS_SQL = (
    _sql.with_(_sql.CURRENT_LOANS, _sql.CLEARED_LOANS)
    + "SELECT " + ", ".join(LOAN_TEXT_COLUMNS) + " FROM cleared_loans"
)

CAST_LOAN_NUMERICS_SQL = (
    _sql.with_(_sql.CURRENT_LOANS, _sql.CLEARED_LOANS, _sql.TYPED_LOANS)
    + "SELECT Loan_ID, " + ", ".join(NUMERIC) + " FROM typed_loans"
)


def _mode_sql(col: str) -> str:
    return (
        f"(SELECT v FROM (SELECT {col} AS v, count(*) AS n FROM typed_loans WHERE {col} IS NOT NULL "
        f"GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)"
    )


IMPUTE_LOAN_MODES_SQL = (
    _sql.with_(_sql.CURRENT_LOANS, _sql.CLEARED_LOANS, _sql.TYPED_LOANS)
    + "SELECT Loan_ID, "
    + ", ".join(f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in MODE_FILLED)
    + " FROM typed_loans"
)

LOAN_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS n_columns"
    for t in ["loan_applications", "price_bars", "garment_images", "batch_losses", "class_names", "model_params"]
)

_ALL_LOAN_COLUMNS = [f.name for f in SCHEMAS["loan_applications"].fields]

LOAN_NULL_COUNTS_SQL = (
    _sql.with_(
        _sql.CURRENT_LOANS,
        _sql.CLEARED_LOANS,
        _sql.TYPED_LOANS,
    )
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, "
        f"(SELECT count(*) FROM current_loans WHERE {c} IS NULL) AS null_raw, "
        f"(SELECT count(*) FROM typed_loans WHERE {c} IS NULL) AS null_cleared, "
        + (
            f"(SELECT CASE WHEN count({c}) > 0 THEN 0 ELSE count(*) END FROM typed_loans) AS null_imputed"
            if c in MODE_FILLED + AMOUNTS
            else f"(SELECT count(*) FROM typed_loans WHERE {c} IS NULL) AS null_imputed"
        )
        for c in _ALL_LOAN_COLUMNS
    )
)

LOAN_VALUE_COUNTS_SQL = (
    _sql.with_(_sql.CURRENT_LOANS, _sql.CLEARED_LOANS)
    + "SELECT column_name, value, n, (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC))::INTEGER AS rank FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM cleared_loans "
        f"WHERE {c} IS NOT NULL AND {c} <> '' GROUP BY {c}"
        for c in VALUE_COUNT_COLUMNS
    )
    + ")"
)

LOAN_COLUMN_MODES_SQL = (
    _sql.with_(_sql.CURRENT_LOANS, _sql.CLEARED_LOANS, _sql.TYPED_LOANS)
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, "
        + (f"{_mode_sql(c)} AS mode_text, NULL::DOUBLE AS mode_value, "
           if c != "Credit_History"
           else f"NULL::VARCHAR AS mode_text, {_mode_sql(c)} AS mode_value, ")
        + f"coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM typed_loans WHERE {c} IS NOT NULL GROUP BY {c})), 0) AS n"
        for c in MODE_FILLED
    )
)
