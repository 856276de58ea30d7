"""Declared schemas and readers for the stored tables.

Reading with a declared schema skips inference, keeps types stable from run to
run, and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAN_TEXT_COLUMNS = [
    "Loan_ID", "Gender", "Married", "Dependents", "Education", "Self_Employed",
    "ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term",
    "Credit_History", "Property_Area", "Loan_Status",
]

LOAN_APPLICATIONS = T.StructType(
    [T.StructField(c, T.StringType()) for c in LOAN_TEXT_COLUMNS]
    + [
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

PRICE_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

GARMENT_IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
    T.StructField("label", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

CLASS_NAMES = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

BATCH_LOSSES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("preset", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("phase", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("batch_rows", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("correct", T.IntegerType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

MODEL_PARAMS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("preset", T.StringType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("weights", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "loan_applications": LOAN_APPLICATIONS,
    "price_bars": PRICE_BARS,
    "garment_images": GARMENT_IMAGES,
    "class_names": CLASS_NAMES,
    "batch_losses": BATCH_LOSSES,
    "model_params": MODEL_PARAMS,
}


def table_path(base: str, name: str) -> str:
    """Location of a stored table under ``base``: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_loan_applications(spark: SparkSession, base: str) -> DataFrame:
    """Raw loan applications: every field as landed text, plus arrival metadata."""
    return read_table(spark, base, "loan_applications")


def read_price_bars(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars as delivered by the vendor, one row per fetch and session."""
    return read_table(spark, base, "price_bars")


def read_garment_images(spark: SparkSession, base: str) -> DataFrame:
    """Stored garment images with their declared size, pixels and label."""
    return read_table(spark, base, "garment_images")


def read_class_names(spark: SparkSession, base: str) -> DataFrame:
    """The fixed class dictionary."""
    return read_table(spark, base, "class_names")


def read_batch_losses(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch training log of network runs."""
    return read_table(spark, base, "batch_losses")


def read_model_params(spark: SparkSession, base: str) -> DataFrame:
    """Stored network and model weights, one row per tensor."""
    return read_table(spark, base, "model_params")
