"""Passages that an earlier document already has, removed byte by byte.

Byte strings are compared by polynomial hashes, taken from prefix sums in constant time.
Documents are packed into *pieces*, runs of about two megabytes in ``doc_id`` order, which stay
where they are stored. Only hashes travel: a piece sends each distinct hash once, in buckets,
and gets one bit for each back. A string that a third of all documents share is therefore sent
once per piece.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.staging import corpus_table, staged
from kiln.llm.words import slices
from kiln.storage import new_output_dir

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Length of the strings by which shared places are first looked for.
GRAM = 24


@dataclass
class Piece:
    """Several documents end to end, with hashes of their strings of ``length`` bytes.

    ``windows`` are the starts of those strings, ``strings`` their hashes and ``anchors`` the
    smallest hash of :data:`GRAM` bytes inside each. Equal strings have equal anchors, so a
    string whose anchor no other document has is in no other document either.
    """

    windows: np.ndarray
    strings: np.ndarray
    anchors: np.ndarray
    owner: np.ndarray

    @classmethod
    def read(cls, body: np.ndarray, ends: np.ndarray, length: int) -> Piece:
        n = len(body)
        starts = np.concatenate([[0], ends[:-1]])
        room = np.maximum(ends - starts - length + 1, 0)
        owner = np.repeat(np.arange(len(ends)), room)
        windows = np.arange(room.sum()) + np.repeat(starts - np.cumsum(room) + room, room)
        powers = np.cumprod(np.full(n, BASE, np.uint64))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((body.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
        back = np.cumprod(np.full(n, INVERSE, np.uint64))

        def hashes(size: int) -> np.ndarray:
            found = (sums[size:] - sums[:-size]) * back[: n + 1 - size]
            found ^= found >> np.uint64(32)
            found *= np.uint64(0xD6E8FEB86659FD93)
            return found ^ (found >> np.uint64(32))

        if not len(windows):
            return cls(windows, np.empty(0, np.uint64), np.empty(0, np.uint64), owner)
        lowest, span, wide = hashes(GRAM), length - GRAM + 1, 1
        while wide * 2 <= span:
            lowest = np.minimum(lowest[:-wide], lowest[wide:])
            wide *= 2
        if wide < span:
            lowest = np.minimum(lowest[: wide - span], lowest[span - wide :])
        return cls(windows, hashes(length)[windows], lowest[windows], owner)


def seen_by_owner(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of each key among them, and their first and last owner."""
    distinct, place = np.unique(keys, return_inverse=True)
    first, last = np.full(len(distinct), np.iinfo(np.int64).max), np.full(len(distinct), -1)
    np.minimum.at(first, place, owner)
    np.maximum.at(last, place, owner)
    return distinct, place, first, last


def dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each bucket of sorted keys begins, and the buckets that have any."""
    bounds = np.searchsorted(keys, (np.arange(buckets, dtype=np.uint64) * np.uint64(2**64 // buckets)))
    bounds = np.append(bounds, len(keys))
    return bounds, np.nonzero(np.diff(bounds))[0]


def shared_anchors(piece: Piece, bits: np.ndarray) -> np.ndarray:
    """For each window whether another document has its anchor; ``bits`` tells it of other pieces."""
    _, place, first, last = seen_by_owner(piece.anchors, piece.owner)
    return (bits.astype(bool) | (first < last))[place]


def unpack_bits(replies: list | None, sizes: np.ndarray) -> np.ndarray:
    """The answers to all keys sent, in their order."""
    answers = {r["bucket"]: r["bits"] for r in replies or []}
    parts = [np.unpackbits(np.frombuffer(answers[b], np.uint8), count=int(sizes[b])) for b in np.nonzero(sizes)[0]]
    return np.concatenate([np.empty(0, np.uint8), *parts])


def narrowed(keys: np.ndarray) -> bytes:
    """Keys without their highest byte, which all keys of a bucket share."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def widened(keys: bytes) -> np.ndarray:
    """The keys that :func:`narrowed` packed, with a zero for the byte left out."""
    wide = np.zeros((len(keys) // 7, 8), np.uint8)
    wide[:, :7] = np.frombuffer(keys, np.uint8).reshape(-1, 7)
    return wide.view("<u8").ravel()


def answer(table: pa.Table, earlier: bool) -> pa.Table:
    """For every key that the pieces sent to one bucket: does another (or an earlier) piece have it?"""
    arrays = [widened(k) for k in table.column("keys").to_pylist()]
    pieces = np.repeat(table.column("piece").to_numpy(), [len(a) for a in arrays])
    keys = np.concatenate(arrays)
    order = np.lexsort((pieces, keys))
    begins = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    group = np.cumsum(begins) - 1
    found = np.empty(len(keys), bool)
    found[order] = ~begins if earlier else np.bincount(group)[group] > 1
    ends = np.cumsum([len(a) for a in arrays])
    bits = [np.packbits(part).tobytes() for part in np.split(found, ends[:-1])]
    return pa.table({"piece": table.column("piece"), "bucket": table.column("bucket"), "bits": pa.array(bits, pa.binary())})


def pack_pieces(docs: DataFrame, piece_bytes: int) -> DataFrame:
    """Documents as one row per piece: ``piece, doc_ids, ends, body``, stored in buckets by ``piece``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "body", piece_bytes):
                sizes = np.array([len(b.as_buffer()) for b in part.column("body")], np.int64)
                body = b"".join(part.column("body").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number], pa.int64()),
                        pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        pa.array([np.cumsum(sizes)], pa.list_(pa.int64())),
                        pa.array([body], pa.binary()),
                    ],
                    ["piece", "doc_ids", "ends", "body"],
                )
                number += 1

    spark = docs.sparkSession
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("body"))
    pieces = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "body").mapInArrow(
        packed, "piece long, doc_ids array<long>, ends array<long>, body binary"
    )
    name = f"pieces_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = pieces.write.option("path", new_output_dir(spark, "pieces")).option("compression", "zstd")
    stored.bucketBy(buckets, "piece").saveAsTable(name)
    return spark.table(name)


def remove_repeated_passages(docs: DataFrame, length: int = 50, piece_bytes: int = 2 << 20) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in an earlier document.

    Texts are compared as UTF-8 bytes; null counts as empty. Earlier means a smaller ``doc_id``.
    Strings are judged on the input, so a passage stays in the first document that has it.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``: the number of maximal
    removed runs, and the remaining bytes with their digest. ``doc_id`` must be unique and not null.

    Three passes read the stored pieces: the first asks which short anchors occur in other
    pieces, the second which strings around those occur in an earlier piece, the third removes.
    """
    pieces = pack_pieces(docs, piece_bytes)
    total = pieces.agg(F.sum(F.length("body"))).first()[0] or 0
    buckets = 256
    while total // buckets > 16 << 20:
        buckets *= 2

    def known(row: dict, upto: str) -> tuple:
        """The piece of a row, and what the answers so far say about its windows."""
        piece = Piece.read(np.frombuffer(row["body"], np.uint8), np.array(row["ends"], np.int64), length)
        anchors = np.unique(piece.anchors)
        if upto == "nothing":
            return piece, anchors
        shared = shared_anchors(piece, unpack_bits(row["anchors"], np.diff(dealt(anchors, buckets)[0])))
        windows, strings, owner = piece.windows[shared], piece.strings[shared], piece.owner[shared]
        distinct, place, first, _ = seen_by_owner(strings, owner)
        if upto == "anchors":
            return piece, distinct
        earlier = unpack_bits(row["strings"], np.diff(dealt(distinct, buckets)[0])).astype(bool)
        return piece, windows[earlier[place] | (owner > first[place])]

    def ask(source: DataFrame, upto: str, earlier: bool) -> DataFrame:
        """One row per piece with the answers to the hashes it asks about."""

        def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    keys = known(row, upto)[1]
                    bounds, filled = dealt(keys, buckets)
                    parts = pa.array([narrowed(keys[bounds[b] : bounds[b + 1]]) for b in filled], pa.binary())
                    piece = pa.array(np.full(len(filled), row["piece"]))
                    yield pa.RecordBatch.from_arrays([piece, pa.array(filled.astype(np.int32)), parts], ["piece", "bucket", "keys"])

        def answered(table: pa.Table) -> pa.Table:
            return answer(table, earlier)

        sent = source.mapInArrow(asked, "piece long, bucket int, keys binary")
        replies = staged(sent.groupBy("bucket").applyInArrow(answered, "piece long, bucket int, bits binary"), "repeated-strings")
        return replies.groupBy("piece").agg(F.collect_list(F.struct("bucket", "bits")).alias("strings" if earlier else "anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                _, windows = known(row, "strings")
                change = np.zeros(len(row["body"]) + 1, np.int32)
                change[windows] += 1
                np.subtract.at(change, windows + length, 1)
                removed = np.cumsum(change[:-1]) > 0
                found, start = [], 0
                for doc_id, end in zip(row["doc_ids"], row["ends"]):
                    gone = removed[start:end]
                    kept = np.frombuffer(row["body"], np.uint8)[start:end][~gone].tobytes()
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                    found.append((doc_id, end - start, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
                    start = end
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)

    anchored = pieces.join(ask(pieces, "nothing", False), "piece", "left")
    decided = anchored.join(ask(anchored, "anchors", True), "piece", "left")
    return decided.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def repeated_passages_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every stored document without the passages of earlier ones."""
    return remove_repeated_passages(corpus_table(spark, base, "documents")).drop("kept")
