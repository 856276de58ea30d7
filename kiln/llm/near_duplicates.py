"""Texts that share most of their word five-grams, joined through an LSH forest."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.components import connected_components
from kiln.llm.staging import corpus_table, staged
from kiln.llm.words import MIX, ngram_hashes, slices, split_words

SHINGLE = (0, 1, 2, 3, 4)
#: A task compares two blocks of a family: families of over ``BLOCK`` texts are cut into up to eight
#: blocks, and into more only where one would exceed ``MAX_BLOCK`` texts or ``MAX_SHINGLES`` shingles.
BLOCK, MAX_BLOCK, MAX_SHINGLES = 128, 1024, 500_000
#: Texts under one trie node are told apart by sketches if there are at most ``MAX_NODE`` of them.
MAX_NODE = 4096


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of texts end to end, where each text's begin, and a 64-bit digest of its words.

    A text of one to four words has one shingle, the whole text; one without words has one
    that stands for nothing.
    """
    found = split_words(texts)
    hashes, starts = found.hashes(), found.starts
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    powers = np.cumprod(np.full(max(sizes.max(initial=0), 1), MIX[1]))
    digest = np.zeros(len(sizes), np.uint64)
    np.add.at(digest, owner, (hashes ^ (hashes >> np.uint64(32))) * powers[np.arange(len(hashes)) - starts[owner]])
    grams = ngram_hashes(hashes, SHINGLE)
    inside = owner[: len(grams)] == owner[len(hashes) - len(grams) :]
    counts = np.maximum(sizes - len(SHINGLE) + 1, 1)
    ends = np.concatenate([[0], np.cumsum(counts)])
    shingles = np.empty(ends[-1], np.uint64)
    short = sizes < len(SHINGLE)
    shingles[ends[:-1][short]] = digest[short]
    shingles[np.repeat(~short, counts)] = grams[inside]
    return shingles, ends, digest


def forest_keys(shingles: np.ndarray, ends: np.ndarray, trees: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text and tree, the trie node that its MinHash signature leads to, and one byte of every signature value."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 2**31, (trees, depth), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 2**32, (trees, depth), dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(ends) - 1, trees), np.uint64)
    sketches = np.empty((len(ends) - 1, trees, depth), np.uint8)
    for tree in range(trees):
        prefix = np.full(len(ends) - 1, MIX[tree], np.uint64)
        for level in range(depth):
            lowest = np.minimum.reduceat((short ^ masks[tree, level]) * factors[tree, level], ends[:-1])
            sketches[:, tree, level] = lowest & 255
            prefix = (prefix ^ lowest) * MIX[level + 1]
            prefix ^= prefix >> np.uint64(32)
        keys[:, tree] = prefix
    return keys, sketches.reshape(len(keys), -1)


def prefix_depth(similarity: float, recall: float, trees: int, max_depth: int) -> int:
    """The longest prefix at which texts of this similarity still meet in some tree with the wanted chance."""
    for depth in range(max_depth, 1, -1):
        if 1 - (1 - similarity**depth) ** trees >= recall:
            return depth
    return 1


def joined_by_sketch(sketches: np.ndarray, keys: np.ndarray, least_equal: int) -> np.ndarray:
    """For each row, the first one under its trie node that a chain of like sketches connects it with.

    ``keys`` are sorted. Sketches are alike if at least ``least_equal`` of their bytes are.
    Rows that are already connected are not compared.
    """
    first = np.arange(len(keys))
    last = np.searchsorted(keys, keys, side="right")
    rows, step = np.arange(len(keys)), 1
    while len(rows := rows[rows + step < last[rows]]):
        apart = rows[first[rows] != first[rows + step]]
        for at in range(0, len(apart), 1 << 15):
            a = apart[at : at + (1 << 15)]
            a = a[np.count_nonzero(sketches[a] == sketches[a + step], axis=1) >= least_equal]
            b = a + step
            while (first[a] != first[b]).any():
                np.minimum.at(first, np.maximum(first[a], first[b]), np.minimum(first[a], first[b]))
                while (first[first] != first).any():
                    first = first[first]
        step += 1
    return first


def similar_texts(texts: pa.Array, blocks: np.ndarray, similarity: float) -> np.ndarray:
    """Matrix that is true where two texts are similar enough.

    With texts of two blocks, only those of different blocks are compared.
    """
    shingles, ends, _ = shingle_sets(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    order = np.lexsort((owner, shingles))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    sizes = np.bincount(owner, minlength=len(texts))
    starts = np.nonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))[0]
    held = np.diff(np.append(starts, len(owner)))
    starts, held = starts[held > 1], held[held > 1]
    # Shingles that the same texts hold are one column, which counts as often as there are such shingles.
    marks = np.random.default_rng(7).integers(0, 2**64, len(texts), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(marks[owner])])
    _, column, weights = np.unique(sums[starts + held] - sums[starts], return_index=True, return_counts=True)
    starts, held = starts[column], held[column]
    first, second = (np.nonzero(blocks == b)[0] for b in (blocks.min(), blocks.max()))
    common = np.zeros((len(first), len(second)), np.float32)
    for at in range(0, len(starts), 4096):
        begin, size = starts[at : at + 4096], held[at : at + 4096]
        place = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        holds = np.zeros((len(texts), len(begin)), np.float32)
        holds[owner[place], np.repeat(np.arange(len(begin)), size)] = 1
        common += (holds[first] * weights[at : at + 4096].astype(np.float32)) @ holds[second].T
    common = common.astype(np.float64)
    enough = common / (sizes[first][:, None] + sizes[second] - common) >= similarity
    similar = np.zeros((len(texts), len(texts)), bool)
    similar[np.ix_(first, second)] = enough
    similar[np.ix_(second, first)] = enough.T
    np.fill_diagonal(similar, False)
    return similar


def linked_to(similar: np.ndarray) -> np.ndarray:
    """For each text, the first one that links connect it with."""
    lowest = np.arange(len(similar))
    while True:
        lower = np.minimum(lowest, np.where(similar, lowest, len(similar)).min(axis=1))
        lower = lower[lower]
        if (lower == lowest).all():
            return lowest
        lowest = lower


def join_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999, trees: int = 24, max_depth: int = 8, slack: float = 0.2
) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links, n_copies``.

    Two texts are linked if the Jaccard similarity of their sets of word five-grams is at least
    ``similarity``; a class is what links connect, named by its smallest ``doc_id``. ``n_copies``
    documents have the same words as this one, itself included; they are one text here.
    ``n_links`` counts the other texts that this one is linked to.
    Documents without words, null or empty, are classes of their own.

    Every text has ``trees`` MinHash signatures, each a path in a trie. Paths are shortened until
    texts of the wanted similarity end at one node with a chance of ``recall``. Texts that meet
    there are connected if their signatures agree in a share of at least ``similarity - slack``,
    which texts similar enough miss about once in 100,000 pairs; a node of more than
    :data:`MAX_NODE` texts connects them all. What is connected is a family, and within it every
    text is compared with every other on the whole texts, however large it is.
    Large families are cut into blocks, and each task compares two of them; it returns a row per
    text, not per pair.
    """
    depth = prefix_depth(similarity, recall, trees, max_depth)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                shingles, ends, digest = shingle_sets(part.column("text"))
                keys, sketches = forest_keys(shingles, ends, trees, depth)
                keys = pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))
                sketches = pa.array([s.tobytes() for s in sketches], pa.binary())
                check = np.bitwise_xor.reduceat(shingles * MIX[2], ends[:-1]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(digest.view(np.int64)), pa.array(check), pa.array(digest == 0), pa.array(np.diff(ends)), keys, sketches],
                    ["doc_id", "digest", "check", "empty", "size", "keys", "sketch"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, digest long, check long, empty boolean, size long, keys array<long>, sketch binary"
    signatures = staged(rows.mapInArrow(signed, schema), "signatures")
    texts = staged(
        signatures.filter("NOT empty").groupBy("digest", "check").agg(
            F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n_copies"), *[F.first(c).alias(c) for c in ("size", "keys", "sketch")]
        ),
        "distinct-texts",
    )
    forest = texts.select("node", F.explode("keys").alias("key"))
    nodes = forest.groupBy("key").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n_texts")).filter("n_texts > 1")
    met = staged(forest.join(nodes, "key"), "trie-nodes")

    def connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in chain((b for b in batches if len(b)), [None]):
            if batch is not None:
                held.append(batch)
            if not held:
                return
            table = pa.Table.from_batches(held)
            keys = table.column("key").to_numpy()
            # The texts of the last trie node may go on in the next batch.
            whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            held = table.slice(whole).to_batches()
            if whole:
                sketches = np.frombuffer(b"".join(table.column("sketch").slice(0, whole).to_pylist()), np.uint8).reshape(whole, -1)
                first = joined_by_sketch(sketches, keys[:whole], int((similarity - slack) * trees * depth))
                texts_met, linked = table.column("node").to_numpy()[:whole], first != np.arange(whole)
                yield pa.RecordBatch.from_arrays([pa.array(texts_met[linked]), pa.array(texts_met[first[linked]])], ["a", "b"])

    sketched = met.filter(F.col("n_texts") <= MAX_NODE).select("node", "key").join(texts.select("node", "sketch"), "node")
    alike = sketched.repartition("key").sortWithinPartitions("key").mapInArrow(connected, "a long, b long")
    crowded = met.filter(F.col("n_texts") > MAX_NODE).select(F.col("node").alias("a"), F.col("least").alias("b"))
    joined = connected_components(staged(alike.unionAll(crowded), "alike"))
    families = joined.select("node", F.col("component").alias("family"))
    families = families.unionAll(families.select(F.col("family").alias("node"), "family").distinct()).join(texts.select("node", "size"), "node")
    n_blocks = F.greatest(
        F.least(F.ceil(F.count(F.lit(1)) / BLOCK), F.lit(8)), F.ceil(F.count(F.lit(1)) / MAX_BLOCK), F.ceil(F.sum("size") / MAX_SHINGLES)
    )
    cut = families.groupBy("family").agg(n_blocks.alias("n_blocks"))
    members = families.join(cut, "family").withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
    members = members.join(rows.withColumnRenamed("doc_id", "node"), "node")
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    members = members.select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "text")

    def compared(pair: pa.Table) -> pa.Table:
        blocks, nodes = pair.column("block").to_numpy(), pair.column("node").to_numpy()
        if pair.column("low")[0] != pair.column("high")[0] and (blocks == blocks[0]).all():
            similar = np.zeros((len(nodes), len(nodes)), bool)
        else:
            similar = similar_texts(pair.column("text").combine_chunks(), blocks, similarity)
        linked = similar.any(axis=1)
        return pa.table({"a": nodes[linked], "b": nodes[linked_to(similar)][linked], "n_links": similar.sum(axis=1)[linked]})

    links = staged(members.groupBy("family", "low", "high").applyInArrow(compared, "a long, b long, n_links long"), "links")
    classes = connected_components(links)
    ends = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    named = texts.select("node", "digest", "check", "n_copies").join(classes, "node", "left").join(ends, "node", "left")
    return signatures.select("doc_id", "digest", "check", "empty").join(named, ["digest", "check"], "left").select(
        "doc_id",
        F.when(F.col("empty"), F.col("doc_id")).otherwise(F.coalesce("component", "node")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("empty"), F.lit(1)).otherwise(F.col("n_copies")).cast("long").alias("n_copies"),
    )


def near_duplicates_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates of every stored document."""
    return join_near_duplicates(corpus_table(spark, base, "documents"))
