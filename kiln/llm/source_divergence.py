"""How far the sources of a language differ in the words they use, and which words set each apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.staging import corpus_table, staged
from kiln.llm.words import slices, split_chunks

#: Terms are runs of ASCII letters and characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin in sorted keys."""
    return np.nonzero(np.diff(keys, prepend=-1))[0]


def count_chunks(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, chunk, places, counts, n_docs, docs``: how often white-space chunks occur, counted per document.

    Counts are summed over blocks of documents, so a chunk has a row per block. ``counts`` holds its
    occurrences by source, and ``places`` the numbers of these sources. ``docs`` numbers the documents of
    chunks that fewer than ``min_docs`` of the block hold, and is empty for others.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text", 32 << 20):
                words, rows = split_chunks(part.column("text")), part.num_rows
                lang, place = part.column("lang").dictionary_encode(), part.column("place").to_numpy()
                n_sources, n_distinct = place.max(initial=0) + 1, max(len(words.distinct), 1)
                owner = np.repeat(np.arange(rows), np.diff(words.starts))
                key = lang.indices.to_numpy()[owner].astype(np.int64) * n_distinct + words.codes
                key = (key * n_sources + place[owner]) * rows + owner
                key.sort()
                in_doc = _starts(key)
                by_source, doc = np.divmod(key[in_doc], rows)
                in_source = _starts(by_source)
                times = np.diff(np.append(in_doc[in_source], len(key)))
                by_chunk, of_source = np.divmod(by_source[in_source], n_sources)
                in_chunk = _starts(by_chunk)
                n_docs = np.diff(np.append(in_source[in_chunk], len(in_doc)))
                few = n_docs < min_docs
                of_lang, chunk = np.divmod(by_chunk[in_chunk], n_distinct)
                ends = pa.array(np.append(in_chunk, len(in_source)).astype(np.int32))
                docs_ends = np.append(0, np.cumsum(np.where(few, n_docs, 0))).astype(np.int32)
                yield pa.record_batch({
                    "lang": lang.dictionary.take(pa.array(of_lang)),
                    "chunk": words.distinct.take(pa.array(chunk)).cast(pa.string()),
                    "places": pa.ListArray.from_arrays(ends, pa.array(of_source.astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                    "n_docs": pa.array(n_docs),
                    "docs": pa.ListArray.from_arrays(pa.array(docs_ends), pa.array(next_row + doc[np.repeat(few, n_docs)])),
                })
                next_row += rows

    return docs.select("lang", "place", "text").mapInArrow(
        counted, "lang string, chunk string, places array<int>, counts array<int>, n_docs long, docs array<long>"
    )


def mark_shared(rows: DataFrame, others: DataFrame, keys: list[str], name: str, slots: int = 1 << 25) -> DataFrame:
    """Add column ``name``: true where ``others`` has the keys of the row, false for most rows where it lacks them.

    Keys of ``others`` are marked in a table of ``slots`` bits by their hash. It has at most one row per 64
    bits, so it can be broadcast however large ``others`` is. A join of both then has less to shuffle.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    marks = others.select(F.floor(slot / 64).alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_marks"))
    marked = rows.withColumn("_word", F.floor(slot / 64)).join(F.broadcast(marks), "_word", "left")
    return marked.withColumn(name, F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))).drop("_word", "_marks")


def count_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, term, found``: occurrences ``n`` by ``place`` of the source, of the terms that at least ``min_docs`` documents of a language hold.

    Each distinct chunk of a language is split into terms once. How many documents hold its chunks
    bounds the documents of a term from both sides, and mostly settles whether it is kept. The rest
    have only rare chunks; the documents of these are told apart one by one.
    """
    chunks = staged(count_chunks(docs, min_docs), "chunks", "zstd")
    in_chunk = F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))
    lower = F.translate("term", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = staged(
        chunks.groupBy("lang", "chunk").agg(F.sum("n_docs").alias("n_docs"))
        .select("lang", "chunk", "n_docs", F.explode(in_chunk).alias("term")).withColumn("term", lower),
        "tokens",
        "zstd",
    )
    possible = (
        tokens.groupBy("lang", "term").agg(F.max("n_docs").alias("least"), F.sum("n_docs").alias("most"))
        .filter(F.col("most") >= min_docs).select("lang", "term", (F.col("least") < min_docs).alias("open"))
    )
    wanted = staged(tokens.select("lang", "chunk", "term").join(possible, ["lang", "term"]), "wanted", "zstd")
    useful = mark_shared(chunks.drop("n_docs"), wanted, ["lang", "chunk"], "useful").filter("useful").drop("useful")
    useful = mark_shared(useful, wanted.filter("open"), ["lang", "chunk"], "told").withColumn("docs", F.when(F.col("told"), F.col("docs")))
    none = F.lit(None)
    counts = F.zip_with("places", "counts", lambda p, n: F.struct(p.alias("place"), n.alias("n"), none.cast("long").alias("doc")))
    one_by_one = F.transform("docs", lambda d: F.struct(none.cast("int").alias("place"), F.lit(0).alias("n"), d.alias("doc")))
    return (
        useful.drop("told").join(wanted, ["lang", "chunk"])
        .select("lang", "term", "open", F.inline(F.when(F.col("open"), F.concat(counts, one_by_one)).otherwise(counts)))
        .groupBy("lang", "term", "open", "place", "doc").agg(F.sum("n").alias("n"))
        .groupBy("lang", "term", "open")
        .agg(F.collect_list(F.when(F.col("doc").isNull(), F.struct("place", "n"))).alias("found"), F.count("doc").alias("n_docs"))
        .filter(~F.col("open") | (F.col("n_docs") >= min_docs)).select("lang", "term", "found")
    )


def share(n: np.ndarray, total: np.ndarray, n_terms: int) -> np.ndarray:
    """Smoothed share of terms in billionths, from 1 up. Long division by thousands keeps large counts exact."""
    whole = np.asarray(total) + 2 * n_terms
    parts, rest = np.divmod(n + 2, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        parts = parts * 1000 + more
    return parts + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares are apart: squared difference over sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def _compare(top: int):
    """Gaps between sources summed over the terms of a batch, and the terms that may be among the ``top`` of a source."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(codes.dictionary.to_pylist()):
                rows = batch.filter(pa.array(codes.indices.to_numpy() == code))
                every = rows.column("sources")[0].values
                sources, totals, n_terms = every.field("source"), every.field("total").to_numpy(), rows.column("n_terms")[0].as_py()
                found, term = rows.column("found"), rows.column("term")
                n = np.zeros((rows.num_rows, len(sources)), np.int64)
                n[np.repeat(np.arange(len(n)), np.diff(found.offsets)), found.flatten().field("place").to_numpy()] = found.flatten().field("n").to_numpy()
                p, q = share(n, totals, n_terms), share(n.sum(axis=1), totals.sum(), n_terms)
                above = np.where((n > 0) & (p > q[:, None]), gap(p, q[:, None]), -1)
                for i, source in enumerate(sources.to_pylist()):
                    least = np.partition(above[:, i], -top)[-top] if len(n) > top else 0
                    best = np.nonzero(above[:, i] >= max(least, 0))[0]
                    value = np.append(gap(p, p[:, i : i + 1]).sum(axis=0), above[best, i])
                    part = ["pair"] * len(sources) + ["term"] * len(best)
                    item = pa.concat_arrays([sources, term.take(pa.array(best))])
                    yield pa.record_batch({"lang": [lang] * len(part), "source": [source] * len(part), "part": part, "item": item, "value": value})

    return compared


def compare_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How each source of a language differs from the others (part ``pair``), and by which terms (part ``term``).

    Each language keeps the terms that at least ``min_docs`` of its documents hold. A source's share of
    a term is smoothed, so sources without any term count too. ``value`` of a pair is the gap between the shares of
    both sources, summed over all kept terms. ``value`` of a term is the gap to its share in the
    whole language; the ``top`` terms that the source uses more than that are listed. ``rank`` counts from
    1 per source and part, by value and then item. Null text, ``lang`` and ``source`` count as empty;
    every row is a document; other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    places = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = staged(docs.select("lang", "source").distinct().withColumn("place", places), "sources")
    terms = staged(count_terms(docs.join(sources, ["lang", "source"]), min_docs), "terms")
    totals = terms.select("lang", F.inline("found")).groupBy("lang", "place").agg(F.sum("n").alias("total"))
    per_lang = (
        sources.join(totals, ["lang", "place"], "left").na.fill(0, ["total"])
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "source", "total"))).alias("sources"))
        .join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")), "lang")
    )
    # A language may have most of the terms: parts of it meet copies of its list of sources.
    part = F.pmod(F.xxhash64("term"), F.lit(64))
    copies = per_lang.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long"))))
    gaps = terms.withColumn("part", part).join(copies, ["lang", "part"]).mapInArrow(_compare(top), "lang string, source string, part string, item string, value long")
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
    values = (
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")).unionAll(gaps)
        .filter((F.col("part") == "term") | (F.col("source") != F.col("item")))
        .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return values.withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Differences between the sources of the stored documents."""
    return compare_sources(corpus_table(spark, base, "documents"))
