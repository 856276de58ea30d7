"""Token ids of a corpus in compressed files, in document order.

Format: a Parquet dataset with one row per *segment*, a run of whole documents of about a
million ids. ``shard`` and ``segment`` order the segments. ``doc_ids`` and ``lengths`` list the
documents; ``symbols`` are the ids that occur and ``frequencies`` the table that all blocks of
the segment share. Each of ``blocks`` holds up to 2**19 ids, entropy-coded on its own, with
``n_ids``, the coder's ``states`` and ``words`` (little-endian) and the ``crc32`` of its ids as
little-endian 32-bit numbers, checked on reading. Segments and blocks can be decoded in
parallel and in any order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm import rans
from kiln.llm.staging import corpus_table
from kiln.llm.words import slices
from kiln.storage import new_output_dir

SEGMENT_IDS, BLOCK_IDS = 1 << 20, 1 << 19
SCHEMA = (
    "shard int, segment int, doc_ids array<bigint>, lengths array<int>, symbols array<int>, frequencies array<int>, "
    "blocks array<struct<n_ids: int, crc32: bigint, states: binary, words: binary>>"
)
BLOCK = pa.struct([("n_ids", pa.int32()), ("crc32", pa.int64()), ("states", pa.binary()), ("words", pa.binary())])


class WordTokenizer:
    """Encodes whole texts, each distinct word once.

    Works for tokenizers that drop white space and never join characters across it, so the ids
    of a text are those of its words in turn. Punctuation after a word is a word of its own.
    At most ``max_words`` words are remembered.
    """

    def __init__(self, definition: str, max_words: int = 600_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _look_up(self, words: list[str]) -> np.ndarray:
        """Index of each word among those known; new ones are encoded together."""
        new = list(dict.fromkeys(w for w in words if w not in self.known))
        if len(self.known) + len(new) > self.max_words and self.known:
            self._forget()
            new = list(dict.fromkeys(words))
        if new:
            encoding = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(new))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, np.array(encoding.ids, np.uint32)])
        return np.fromiter(map(self.known.get, words, repeat(0)), np.int64, len(words))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by ``end_id``, and the number for each text."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        words = lists.flatten().dictionary_encode()
        split = pc.extract_regex(words.dictionary, r"^(?P<word>[\pL\pN]+)(?P<mark>[!-&(-/:-@\[-`{-~]*)$")
        word = pc.ascii_lower(pc.coalesce(pc.struct_field(split, "word"), words.dictionary))
        whole = pc.if_else(pc.is_null(split), words.dictionary, word)
        marks = pc.fill_null(pc.struct_field(split, "mark"), "")
        parts = pa.concat_arrays([whole, marks, pa.array([""])]).dictionary_encode()
        known = self._look_up(parts.dictionary.to_numpy(zero_copy_only=False).tolist())[parts.indices.to_numpy()]
        pairs = np.stack([known[: len(whole)], known[len(whole) : -1]], axis=1).ravel()
        table = np.append(_gather(self.ids, self.ends, pairs), np.uint32(end_id))
        sizes = np.diff(self.ends)[pairs].reshape(-1, 2).sum(axis=1)
        ends = np.concatenate([[0], np.cumsum(np.append(sizes, 1))])
        starts = lists.offsets.to_numpy().astype(np.int64)
        codes = np.insert(words.indices.to_numpy().astype(np.int64), starts[1:] - starts[0], len(sizes))
        through = np.concatenate([[0], np.cumsum(np.diff(ends)[codes])])
        return _gather(table, ends, codes), np.diff(through[starts - starts[0] + np.arange(len(starts))])


def _gather(values: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The values of the given runs end to end; run ``i`` is ``values[ends[i]:ends[i + 1]]``."""
    sizes = np.diff(ends)[runs]
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(ends[runs] - before, sizes) + np.arange(sizes.sum())]


def pack_segment(shard: int, segment: int, doc_ids: list, lengths: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One row of the file format."""
    counts = np.bincount(ids)
    symbols = np.nonzero(counts)[0]
    frequencies = rans.scale_counts(counts[symbols])
    place = np.zeros(len(counts), np.int32)
    place[symbols] = np.arange(len(symbols))
    blocks = []
    for first in range(0, len(ids), BLOCK_IDS):
        own = ids[first : first + BLOCK_IDS]
        states, words = rans.encode(place[own], frequencies)
        crc = zlib.crc32(own.astype("<u4"))
        blocks.append({"n_ids": len(own), "crc32": crc, "states": states.astype("<u8").tobytes(), "words": words.astype("<u4").tobytes()})
    return pa.RecordBatch.from_arrays(
        [
            pa.array([shard], pa.int32()),
            pa.array([segment], pa.int32()),
            pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([lengths.astype(np.int32)], pa.list_(pa.int32())),
            pa.array([symbols.astype(np.int32)], pa.list_(pa.int32())),
            pa.array([frequencies.astype(np.int32)], pa.list_(pa.int32())),
            pa.array([blocks], pa.list_(BLOCK)),
        ],
        ["shard", "segment", "doc_ids", "lengths", "symbols", "frequencies", "blocks"],
    )


def unpack_ids(row: dict) -> np.ndarray:
    """The ids of a segment; raises ValueError if a block fails its checksum."""
    symbols, frequencies = np.array(row["symbols"], "<u4"), np.array(row["frequencies"])
    slots = np.repeat(np.arange(len(symbols), dtype=np.int32), frequencies)
    parts = []
    for block in row["blocks"]:
        states, words = np.frombuffer(block["states"], "<u8"), np.frombuffer(block["words"], "<u4")
        parts.append(symbols[rans.decode(block["n_ids"], states, words, frequencies, slots)])
        if zlib.crc32(parts[-1]) != block["crc32"]:
            raise ValueError(f"damaged block in segment {row['shard']}/{row['segment']}")
    return np.concatenate(parts)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every whole text and write the ids in ascending ``doc_id`` order to a new folder.

    Each document's ids are followed by ``end_id``; null and empty texts have only that. Rows
    with the same ``doc_id`` are ordered by text; null ids come first. Documents are
    range-partitioned by id, and each task encodes and packs its range as it reads it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    # Every Python worker adds its own tokenizer to its copy, which lasts from task to task.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokenizer" not in shared.value:
            shared.value["tokenizer"] = WordTokenizer(shared.value["definition"])
        shard, segment, held = TaskContext.get().partitionId(), 0, []
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                ids, lengths = shared.value["tokenizer"].encode(part.column("text"), end_id)
                held.append((part.column("doc_id").to_pylist(), lengths, ids))
                if sum(len(h[2]) for h in held) >= SEGMENT_IDS:
                    yield pack_segment(shard, segment, *_joined(held))
                    segment, held = segment + 1, []
        if held:
            yield pack_segment(shard, segment, *_joined(held))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(packed, SCHEMA).write.parquet(path)


def _joined(held: list) -> tuple[list, np.ndarray, np.ndarray]:
    doc_ids, lengths, ids = zip(*held)
    return [d for part in doc_ids for d in part], np.concatenate(lengths), np.concatenate(ids)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: each document's ids as little-endian 32-bit numbers, and how many ids precede them."""
    files = spark.read.schema(SCHEMA).parquet(path)
    sizes = files.select("shard", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size")).select("shard", earlier(Window.orderBy("shard")).alias("shard_start"))
    starts = sizes.withColumn("in_shard", earlier(Window.partitionBy("shard").orderBy("segment"))).join(shards, "shard")
    placed = files.join(starts.select("shard", "segment", (F.col("shard_start") + F.col("in_shard")).alias("start")), ["shard", "segment"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = unpack_ids({c: row.column(c)[0].as_py() for c in ("shard", "segment", "symbols", "frequencies", "blocks")})
                ends = np.concatenate([[0], np.cumsum(row.column("lengths")[0].values.to_numpy())])
                binary = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                start = row.column("start")[0].as_py() + ends[:-1]
                yield pa.RecordBatch.from_arrays([row.column("doc_ids")[0].values, pa.array(start), binary], ["doc_id", "start", "ids"])

    return placed.mapInArrow(unpacked, "doc_id bigint, start bigint, ids binary")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write all stored documents as token files, read them back, and list what they hold."""
    return token_digest(corpus_table(spark, base, "documents"))


def token_digest(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files; per document, from the files: ``doc_id, start, n_tokens, ids_crc32``."""
    path = new_output_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, default_tokenizer_file())
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
