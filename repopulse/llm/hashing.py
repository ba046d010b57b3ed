"""64-bit hashes of every word of an Arrow text column, computed over its raw UTF-8 bytes.

A block of texts is one byte buffer, so splitting, ASCII lower-casing and hashing are a few
vectorised passes over it and no word becomes a Python object. Two given words that differ share
a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

STEP = np.uint64(0x9E3779B97F4A7C17)
STEP_INVERSE = np.uint64(pow(int(STEP), -1, 2**64))
BLOCK_BYTES = 1 << 19


def byte_table(separators: bytes) -> np.ndarray:
    """A random odd 64-bit value per byte, one for a letter's two cases; 0 for separators."""
    table = np.random.default_rng(20_011).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words are what white space separates.
WHITESPACE = byte_table(b" \t\n\x0b\x0c\r")
#: Words are digits, letters and everything beyond ASCII.
PUNCTUATION = byte_table(bytes(c for c in range(128) if not (48 <= c < 58 or 65 <= c < 91 or 97 <= c < 123)))


class Words(NamedTuple):
    """The words of a block of texts: those of text i are ``hashes[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` place them in ``data``, the block's bytes; text i begins at ``offsets[i]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, kept: list[np.ndarray] = []) -> list[np.ndarray]:
    """At least ``n`` powers of ``STEP`` and of its inverse. A block's are kept from call to call, a longer text's aren't."""
    if kept and n <= len(kept[0]):
        return kept
    made = []
    for base in (STEP, STEP_INVERSE):
        factors = np.full(max(n, BLOCK_BYTES + 1), base)
        factors[0] = 1
        made.append(np.multiply.accumulate(factors))
    if n <= BLOCK_BYTES + 1:
        kept += made
    return made


def _hash_block(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    value = table.take(data, mode="clip")
    inside = value != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end also ends its last word
    opens[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers(len(data) + 1)
    value *= up[:len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value, out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def hash_words(texts: pa.Array, table: np.ndarray = WHITESPACE) -> Iterator[tuple[int, Words]]:
    """Blocks of whole texts with their words hashed, each with the position of its first text.

    ``table`` says which bytes separate words. Null has no words. A block holds about half a
    megabyte, or one longer text.
    """
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, _hash_block(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], table)
        first = last


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every ``size`` consecutive words of each text, and the bounds of each text's.

    A text of fewer words, but not none, has one window of all its words.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], counts) + np.arange(out_bounds[-1])
    width = np.repeat(np.minimum(lengths, size), counts)
    out = width.astype(np.uint64)
    for i in range(size):
        if width.min(initial=size) > i:
            out = out * STEP + hashes[first + i]
        else:
            reach = width > i
            out[reach] = out[reach] * STEP + hashes[first[reach] + i]
    return mix(out), out_bounds


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]
