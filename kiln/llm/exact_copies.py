"""Exact copies of texts, found by sorting their content across the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.staging import corpus_table, staged


def find_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 1024, run_rows: int = 1000) -> DataFrame:
    """One row per document: the document that stays for its text, and how many share the text.

    Texts are equal when identical to the last character; null counts as empty. The largest
    key of each group stays; of rows that repeat both key and text, one stays. Null keys lose
    to any other key. Result: ``doc_id, keep_id, group_size, kept, text_sha256``; other input
    columns are ignored.

    Rows are range-partitioned by sampled splitters over the start of the text and a hash of it,
    then sorted by the whole text inside each partition, so equal texts lie next to each other
    and are compared in full. Only texts that more than ``run_rows`` rows and more than one row
    in 100,000 share are spread over up to ``salts`` runs, which their digests join again.
    """
    hashed = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body")).withColumn("hash", F.xxhash64("body"))
    # At most 100,000 texts can be that frequent, which bounds the broadcast.
    most = max(run_rows, docs.count() // 100_000)
    frequent = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most).select("hash", F.lit(True).alias("frequent"))
    rows = hashed.join(F.broadcast(frequent), "hash", "left").select(
        "doc_id",
        "body",
        "hash",
        F.substring("body", 1, 64).alias("head"),
        F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id"), F.lit(salts))).otherwise(0).cast("int").alias("salt"),
    )
    same = Window.partitionBy("head", "hash", "salt", "body")
    runs = staged(
        rows.repartitionByRange("head", "hash", "salt")
        .select(
            "doc_id",
            "salt",
            F.unhex(F.sha2("body", 256)).alias("digest"),
            F.row_number().over(same.orderBy(F.col("doc_id").desc_nulls_last())).alias("place"),
            F.count(F.lit(1)).over(same).alias("run_size"),
        ),
        "exact-copies",
    )
    per_text = Window.partitionBy("digest")
    groups = runs.filter("place = 1").select(
        "digest",
        "salt",
        F.max("doc_id").over(per_text).alias("keep_id"),
        F.sum("run_size").over(per_text).alias("group_size"),
        F.row_number().over(per_text.orderBy(F.col("doc_id").desc_nulls_last(), "salt")).alias("rank"),
    )
    return runs.join(groups, ["digest", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        ((F.col("place") == 1) & (F.col("rank") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which stored documents repeat another's text, and which one stays."""
    return find_exact_copies(corpus_table(spark, base, "documents"))


#: The same result over views named like the stored tables.
EXACT_COPIES_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS body FROM documents)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY body) AS kept,
       sha256(body) AS text_sha256
FROM d
"""
