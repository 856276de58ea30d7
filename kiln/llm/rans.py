"""Range asymmetric numeral systems over NumPy arrays, many interleaved lanes at a time.

A block of symbols is dealt to lanes in turn; each lane is a coder of its own, and all lanes
advance together in one array step. States are 64-bit with 32-bit renormalisation.
"""

from __future__ import annotations

import numpy as np

BITS = 20  # frequencies add up to 2**BITS
LOW = np.uint64(1 << 31)  # states stay in [LOW, LOW << 32)
MASK = np.uint64((1 << BITS) - 1)
LANES = 2048


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to positive counts, each at least 1, adding up to ``2**BITS``."""
    room = (1 << BITS) - len(counts)
    if room < 0:
        raise ValueError(f"more than {1 << BITS} distinct symbols")
    scaled = 1 + np.floor(counts * (room / counts.sum())).astype(np.int64)
    scaled[np.argmax(counts)] += (1 << BITS) - scaled.sum()
    return scaled


def encode(symbols: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The final lane states and the 32-bit words of a block of at least one symbol."""
    lanes = min(LANES, len(symbols) // 64 + 1)
    frequency = frequencies.astype(np.uint64)
    below = np.cumsum(frequency) - frequency
    states = np.full(lanes, LOW, np.uint64)
    words = []
    for first in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
        row = symbols[first : first + lanes]
        f, x = frequency[row], states[: len(row)]
        full = x >= f << np.uint64(63 - BITS)
        words.append(x[full].astype(np.uint32))
        x[full] >>= np.uint64(32)
        whole = x // f
        x += (whole << np.uint64(BITS)) - whole * f + below[row]
    return states, np.concatenate(words[::-1])


def decode(n: int, states: np.ndarray, words: np.ndarray, frequencies: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ``n`` symbols of a block; ``slots`` is ``np.repeat(np.arange(k), frequencies)``."""
    frequency = frequencies.astype(np.uint64)
    below = np.cumsum(frequency) - frequency
    states, lanes, at = states.copy(), len(states), 0
    symbols = np.empty(n, slots.dtype)
    for first in range(0, n, lanes):
        x = states[: n - first]
        slot = x & MASK
        row = slots[slot]
        symbols[first : first + lanes] = row
        x[:] = frequency[row] * (x >> np.uint64(BITS)) + slot - below[row]
        short = np.nonzero(x < LOW)[0]
        x[short] = (x[short] << np.uint64(32)) | words[at : at + len(short)]
        at += len(short)
    return symbols
