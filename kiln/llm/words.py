"""Words of texts as 64-bit hashes, computed per Arrow batch.

A word is what white space separates, Unicode-normalised (NFKC), lower-cased and without
characters other than letters and digits; what has none is no word. Text is split and
dictionary-encoded by Arrow, so normalising and hashing cost one step per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

#: Odd 64-bit multipliers, one per position of an n-gram, from the fractional golden ratio.
MIX = np.array([(0x9E3779B97F4A7C15 * (2 * i + 1)) % 2**64 for i in range(64)], dtype=np.uint64)


@dataclass
class Words:
    """The words of several texts end to end; text ``i`` has ``starts[i]:starts[i + 1]``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        return hash_words(self.distinct)[self.codes]


def hash_words(words: pa.Array) -> np.ndarray:
    """Stable 64-bit hash of each string."""
    return hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def split_words(texts: pa.Array) -> Words:
    """Words of each text; null and empty texts have none."""
    lists = pc.utf8_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    encoded = lists.flatten().dictionary_encode()
    lowered = pc.utf8_lower(pc.utf8_normalize(encoded.dictionary, "NFKC"))
    cleaned = pc.replace_substring_regex(lowered, r"[^\pL\pN]+", "").dictionary_encode()
    distinct = cleaned.dictionary
    codes = cleaned.indices.to_numpy()[encoded.indices.to_numpy()] if len(encoded) else np.empty(0, np.int32)
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    blank = pc.index(distinct, "").as_py()
    if blank >= 0:
        keep = codes != blank
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
    return Words(codes, starts, distinct)


def ngram_hashes(hashes: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``positions`` after every start; starts too near the end are left out."""
    n = len(hashes) - max(positions)
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, p in enumerate(positions):
        total += hashes[p : p + n] * MIX[i]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``max_bytes`` of text each, to keep work arrays small."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def split_chunks(texts: pa.Array) -> Words:
    """What ASCII white space separates in each text, exactly as written; null counts as empty."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    blank = pc.index(encoded.dictionary, "").as_py()
    if blank >= 0:
        # White space at either end of a text leaves an empty piece.
        keep = codes != blank
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
    return Words(codes, starts, encoded.dictionary)
