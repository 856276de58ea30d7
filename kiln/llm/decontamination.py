"""Benchmark passages in documents, found by spaced seeds and verified word by word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.staging import corpus_table, staged
from kiln.llm.words import ngram_hashes, slices, split_words

#: Word positions that each seed compares; the others may differ. Every passage of 13 words or more
#: of which at least 0.8 are equal holds one of them. It is enough that this is so for 2 replaced words in 13,
#: 3 in 15, 4 in 20 and 5 in 25: any other such passage has a part of one of these kinds.
SEEDS = [
    (0, 1, 2, 4, 5, 7, 8), (0, 1, 2, 5, 9, 10, 11), (0, 1, 3, 6, 7, 8, 9),
    (0, 1, 2, 4, 6, 11, 12), (0, 1, 3, 7, 8, 10, 11), (0, 1, 3, 7, 9, 11, 12),
]


def replaceable(n_words: int, similarity: float) -> int:
    """How many of so many words may differ."""
    return int(n_words * (1 - similarity) + 1e-9)


def passage_seeds(min_words: int, similarity: float) -> list[tuple[int, ...]]:
    """Seeds of which every passage of ``min_words`` or more holds one.

    For shorter or less similar passages than ``SEEDS`` are made for, that is the longest run of
    equal words that none of them lacks.
    """
    if min_words >= 13 and similarity >= 0.8:
        return SEEDS
    sizes = [(n, replaceable(n, similarity)) for n in range(min_words, 2 * min_words)]
    return [tuple(range(max(1, min(-(-(n - k) // (k + 1)) for n, k in sizes))))]


def item_seeds(n_words: int, similarity: float) -> list[tuple[int, ...]]:
    """Seeds of a whole item: its words in groups, less as many groups as words may differ."""
    k = replaceable(n_words, similarity)
    groups = np.array_split(np.arange(n_words), min(k + 2, n_words)) if k else [np.arange(n_words)]
    return [tuple(int(i) for g in kept for i in g) for kept in combinations(groups, max(1, len(groups) - k))]


@dataclass
class SeedIndex:
    """Seeds of benchmark items: ``keys`` sorted, each with the position of its first word."""

    words: np.ndarray
    starts: np.ndarray
    seeds: list[tuple[int, ...]]
    keys: list[np.ndarray]
    places: list[np.ndarray]
    marks: list[np.ndarray]

    @classmethod
    def build(cls, texts: pa.Array, min_words: int, similarity: float) -> SeedIndex:
        """Index the items. Those of fewer than ``min_words`` are matched as a whole."""
        found = split_words(texts)
        words, starts = found.hashes(), found.starts
        sizes = np.diff(starts)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        wanted = [(seed, 0) for seed in passage_seeds(min_words, similarity)]
        wanted += [(seed, n) for n in np.unique(sizes) if 0 < n < min_words for seed in item_seeds(n, similarity)]
        keys, places, marks = [], [], []
        for seed, size in wanted:
            hashes = ngram_hashes(words, seed)
            at = np.arange(len(hashes))
            if size:
                inside = (sizes[owner[at]] == size) & (at == starts[owner[at]])
            else:
                inside = (sizes[owner[at]] >= min_words) & (owner[at] == owner[at + seed[-1]])
            order = np.argsort(hashes[inside], kind="stable")
            keys.append(hashes[inside][order])
            places.append(at[inside][order])
            marks.append(np.zeros(1 << 20, bool))
            marks[-1][keys[-1] >> np.uint64(44)] = True
        return cls(words, starts, [seed for seed, _ in wanted], keys, places, marks)


def longest_overlap(equal: np.ndarray, similarity: float) -> tuple[int, int]:
    """Start and end of the longest stretch in which at least ``similarity`` of the words are equal."""
    sums = np.concatenate([[0.0], np.cumsum(equal - similarity)]) + np.arange(len(equal) + 1) * 1e-12
    lowest = np.minimum.accumulate(sums)
    first = np.searchsorted(-lowest, -sums, side="left")
    end = int(np.argmax(np.arange(len(sums)) - first))
    return int(first[end]), end


def find_overlaps(index: SeedIndex, texts: pa.Array, min_words: int, similarity: float) -> Iterator[tuple[int, int, int, int, int]]:
    """``(text, item, position, words, equal words)``: the longest overlap of each text with each item."""
    found = split_words(texts)
    words, starts = found.hashes(), found.starts
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    item_of = np.repeat(np.arange(len(index.starts) - 1), np.diff(index.starts))
    aligned = [np.empty((0, 3), np.int64)]
    for seed, keys, places, marks in zip(index.seeds, index.keys, index.places, index.marks):
        hashes = ngram_hashes(words, seed)
        at = np.nonzero(marks[hashes >> np.uint64(44)])[0]
        low, high = np.searchsorted(keys, hashes[at], "left"), np.searchsorted(keys, hashes[at], "right")
        each = high - low
        at = np.repeat(at, each)
        place = places[np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())]
        aligned.append(np.stack([owner[at], item_of[place], at - place], axis=1))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for text, item, shift in np.unique(np.concatenate(aligned), axis=0):
        first = max(index.starts[item], starts[text] - shift)
        last = min(index.starts[item + 1], starts[text + 1] - shift)
        equal = index.words[first:last] == words[first + shift : last + shift]
        start, end = longest_overlap(equal, similarity)
        size = index.starts[item + 1] - index.starts[item]
        if end - start >= min(min_words, size) and end - start > best.get((text, item), (0, 0, 0))[1]:
            best[text, item] = (first + shift + start - starts[text], end - start, equal[start:end].sum())
    for (text, item), overlap in best.items():
        yield int(text), int(item), *map(int, overlap)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 13,
    similarity: float = 0.8,
    block_words: int = 2_000_000,
) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id, item_id, position, n_words, n_equal``.

    A document holds an item if at least ``min_words`` consecutive words, or all words of a
    shorter item, line up with at least ``similarity`` of them equal; the longest such overlap
    is returned, with its first word in the document. Case, punctuation and white space don't
    count. Null and empty texts hold nothing and are held by nothing.

    The benchmark is indexed in blocks of about ``block_words`` words, each sent to all tasks
    and held against all documents; documents are never shuffled.
    """
    items = benchmark.select("item_id", F.col("text").alias("item")).filter("item IS NOT NULL")
    total = items.agg(F.sum(F.size(F.split("item", r"\s+")))).first()[0] or 0
    n_blocks = -(-total // block_words) or 1
    kinds = {f.name: f.dataType.simpleString() for f in [docs.schema["doc_id"], items.schema["item_id"]]}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, position long, n_words int, n_equal int"

    def scan(block: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("item_id", "item"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        ids, texts = (pa.array(own.column(c).to_pylist(), own.schema.field(c).type) for c in ("item_id", "item"))
        sent = docs.sparkSession.sparkContext.broadcast((vars(SeedIndex.build(texts, min_words, similarity)), ids))

        def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, names = sent.value
            index = SeedIndex(**parts)
            for batch in batches:
                for piece in slices(batch, "text"):
                    hits = list(find_overlaps(index, piece.column("text"), min_words, similarity))
                    if hits:
                        text, item, position, size, equal = map(pa.array, zip(*hits))
                        yield pa.RecordBatch.from_arrays(
                            [piece.column("doc_id").take(text), names.take(item), position, size.cast("int32"), equal.cast("int32")],
                            ["doc_id", "item_id", "position", "n_words", "n_equal"],
                        )

        found = docs.select("doc_id", "text").mapInArrow(matched, schema)
        return found if n_blocks == 1 else staged(found, "benchmark-passages")

    return reduce(DataFrame.unionAll, [scan(block) for block in range(n_blocks)])


def benchmark_passages_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every stored document that holds a benchmark item, with the item and the overlap."""
    return find_benchmark_passages(corpus_table(spark, base, "documents"), corpus_table(spark, base, "benchmark"))
