"""Word hashing over Arrow text columns, vectorised with numpy.

Texts of a column lie one after another in one buffer, so words are found and
hashed for many documents at once. A word's hash is a polynomial in its bytes
modulo 2**64, followed by a bit mixer; equal words have equal hashes wherever
they stand. Hashes only propose features or candidates: callers that need
exact matches compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about this many bytes; a longer text makes a piece of its own.
PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WHITE_SPACE = [0x20, *range(0x09, 0x0E)]


def byte_classes(symbols: str) -> np.ndarray:
    """Class of each byte: 0 ends words. ``symbols`` says what ASCII punctuation is.

    ``"part"``: part of the word; ``"apart"``: words of their own; ``"gap"``: a gap between words.
    """
    classes = np.ones(256, np.uint8)
    if symbols != "part":
        punctuation = [b for b in range(128) if not chr(b).isalnum()]
        classes[punctuation] = 2 if symbols == "apart" else 0
    classes[_WHITE_SPACE] = 0
    return classes


class Words(NamedTuple):
    """Hashes of the words of consecutive rows, in order; ``rows`` counts from the start of the column.

    ``stems`` holds, for each stem length asked for, the hashes of the words cut to so many bytes.
    """

    first_row: int
    row_count: int
    hashes: np.ndarray
    rows: np.ndarray
    stems: tuple[np.ndarray, ...] = ()


class _Powers:
    """Powers of the base and of its inverse, grown to the longest piece seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, PIECE_BYTES)
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            cls.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            cls.down = np.cumprod(steps, dtype=np.uint64)
        return cls.up[:n], cls.down[:n]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 bits."""
    h = hashes ^ (hashes >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def hashed_words(texts: pa.Array, classes: np.ndarray, lower: bool, stems: tuple[int, ...] = ()) -> Iterator[Words]:
    """Hash every word of every text, piece by piece; null texts have no words.

    Peak memory is some forty times the larger of ``PIECE_BYTES`` and the longest text.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    values = np.arange(1, 257, dtype=np.uint64)
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        bounds = offsets[first:last + 1] - offsets[first]
        piece = data[offsets[first]:offsets[last]]
        yield Words(first, last - first, *_hash_piece(piece, bounds, classes, values, first, stems))
        first = last


def _hash_piece(piece, bounds, classes, values, first_row, stems):
    if not len(piece):
        return np.empty(0, np.uint64), np.empty(0, np.int64), tuple(np.empty(0, np.uint64) for _ in stems)
    kinds = classes[piece]
    begins = np.zeros(len(piece) + 1, bool)
    begins[1:-1] = kinds[1:] != kinds[:-1]
    begins[bounds] = True
    edges = np.flatnonzero(begins[:-1])
    up, down = _Powers.upto(len(piece))
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(values[piece] * up, out=sums[1:])
    words = kinds[edges] != 0
    starts, ends = edges[words], np.append(edges[1:], len(piece))[words]
    base, scale = sums[starts], down[starts]
    hashes = mix((sums[ends] - base) * scale)
    cut = tuple(mix((sums[np.minimum(ends, starts + n)] - base) * scale + np.uint64(n)) for n in stems)
    return hashes, np.searchsorted(bounds, starts, "right") - 1 + first_row, cut


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of every run of ``size`` words within one text."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = words.hashes[:count].copy()
    for k in range(1, size):
        hashes = hashes * np.uint64(_BASE) + words.hashes[k:k + count]
    whole = words.rows[:count] == words.rows[size - 1:]
    return mix(hashes[whole]), words.rows[:count][whole]
