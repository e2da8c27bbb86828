"""Words of UTF-8 texts as numpy arrays.

A text is handled as bytes, so that one lookup table decides for each byte
whether it belongs to a word.  Words get 64-bit hashes that depend on their
bytes alone, computed for all words of a text at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
#: Text handled at once; longer texts are cut between words.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    """One odd 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_bytes(separators: bytes) -> np.ndarray:
    """Lookup table: whether a byte belongs to a word, given the bytes that separate words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


BLANK_SEPARATED = word_bytes(BLANKS)
_VALUES = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


_POWERS = _powers(_BASE, PIECE_BYTES)
_INVERSES = _powers(_INVERSE, PIECE_BYTES)


def spans(data: np.ndarray, is_word: np.ndarray = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def substring_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """For an array of bytes, the function from starts and ends to hashes of what lies between; equal bytes have equal hashes."""
    n = len(data)
    up, down = (_POWERS, _INVERSES) if n < PIECE_BYTES else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * down[start])


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a long text at blanks; a single word longer than a piece stays whole."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        cut = max(text.rfind(bytes([c]), at, at + PIECE_BYTES) for c in BLANKS)
        if cut <= at:
            cut = min((x for c in BLANKS if (x := text.find(bytes([c]), at + 1)) > 0), default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's blank-separated words, in order."""
    found = []
    for piece in _pieces(text):
        data = np.frombuffer(piece, dtype=np.uint8)
        start, end = spans(data)
        if not len(start):
            continue
        n = len(data)
        up, down = (_POWERS, _INVERSES) if n <= PIECE_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
        found.append(mix((sums[end] - sums[start]) * down[start]))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = words[:count].copy()
    for i in range(1, size):
        total *= np.uint64(_BASE)
        total += words[i : i + count]
    return mix(total + np.uint64(size))


def utf8(column: pa.Array) -> Iterator[bytes | None]:
    """The values of a string column as bytes."""
    return (x.as_py() for x in column.cast(pa.large_binary()))
