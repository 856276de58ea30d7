"""From raw documents to token files for training, in five steps over stored tables.

Each step works on everything the one before kept and returns the columns of ``documents``;
the last returns a digest of the token files. ``doc_id`` is unique in ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.decontamination import find_benchmark_passages
from kiln.llm.mixing import apply_mix, plan_mix
from kiln.llm.near_duplicates import join_near_duplicates
from kiln.llm.staging import corpus_table, staged
from kiln.llm.token_files import token_digest
from kiln.llm.toxicity import toxicity_score, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the trained classifier doesn't call toxic."""
    model = train_toxicity(docs, corpus_table(spark, base, "labels"))
    return docs.filter(toxicity_score(model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of every class of near-duplicates."""
    others = join_near_duplicates(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_benchmark_passages(docs, corpus_table(spark, base, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix takes them; the last one of a source may be cut."""
    return apply_mix(docs, plan_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """What the token files of all documents hold, read back from them."""
    return token_digest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all steps to the stored documents, each written before the next one reads it."""
    docs = corpus_table(spark, base, "documents")
    for name, step in STAGES:
        docs = staged(step(spark, docs, base), name.replace(" ", "-"))
    return docs
