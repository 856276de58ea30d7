"""Building blocks for the reference SQL kept beside each job.

The jobs' reference SQL is plain DuckDB-dialect text over views named like the
stored tables; these helpers only spell out the fragments every statement repeats.
"""

from __future__ import annotations

from kiln.functions.text import NULL_TOKENS
from kiln.sources.tables import LOAN_TEXT_COLUMNS

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def cleared(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def as_double(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER}') THEN TRY_CAST({expr} AS DOUBLE) END"


CURRENT_LOANS = """
current_loans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Loan_ID ORDER BY submitted_at DESC) AS rn
    FROM loan_applications) WHERE rn = 1
)"""

CLEARED_LOANS = (
    "cleared_loans AS (SELECT "
    + ", ".join(f"{cleared(c)} AS {c}" for c in LOAN_TEXT_COLUMNS)
    + ", submitted_at, received_at, "
    + cleared("source_file")
    + " AS source_file FROM current_loans)"
)

LOAN_NUMERIC = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]

TYPED_LOANS = (
    "typed_loans AS (SELECT "
    + ", ".join(as_double(c) + f" AS {c}" if c in LOAN_NUMERIC else c for c in LOAN_TEXT_COLUMNS)
    + ", submitted_at, received_at, source_file FROM cleared_loans)"
)

CURRENT_BARS = """
current_bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) AS rn
    FROM price_bars) WHERE rn = 1
)"""

PRICE_SPLITS = """
price_splits AS (
  SELECT ticker, trade_date, close,
         CASE WHEN year(trade_date) BETWEEN 2015 AND 2021 THEN 'train'
              WHEN year(trade_date) BETWEEN 2022 AND 2023 THEN 'validation'
              ELSE 'test' END AS split
  FROM current_bars
  WHERE close IS NOT NULL AND NOT isnan(close) AND year(trade_date) >= 2015
)"""

VALID_IMAGES = """
image_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY ingested_at) AS rn
    FROM garment_images) WHERE rn = 1
),
checked_images AS (
  SELECT *, CASE
      WHEN len(pixels) <> height * width THEN 'pixel_count'
      WHEN len(list_filter(pixels, lambda p: p IS NULL OR p < 0 OR p > 255)) > 0 THEN 'pixel_range'
      WHEN label IS NULL OR label < 0 OR label > 9 THEN 'label'
    END AS reason
  FROM image_rows
),
valid_images AS (SELECT * FROM checked_images WHERE reason IS NULL)"""

CURRENT_LOG = """
current_log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch, phase, step ORDER BY logged_at DESC) AS rn
    FROM batch_losses) WHERE rn = 1
)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
