"""Sets of hashed word shingles of whole texts, computed on Arrow buffers.

Words are runs of characters other than space, tab and line breaks, after
lower-casing A-Z. A text's set holds every run of five consecutive words; a
text with fewer words has its whole word sequence as the only shingle, and one
without words has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes of text hashed at a time; the working arrays take about 60 times as much.
STEP_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of uint64 values after which every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint64)
_IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_IS_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
# One random value per byte, the same for both cases of A-Z.
_VALUE = mix64(np.where(_IS_UPPER, _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def running_hash(data: np.ndarray, values: np.ndarray = mix64(_BYTES + np.uint64(1))) -> Callable:
    """A function from starts and lengths to hashes of those pieces of ``data``.

    A piece's hash is a polynomial in its bytes: the difference of two running
    sums, moved to where the piece starts. Without starts, every piece of one
    length is hashed.
    """
    size = max(STEP_BYTES, 1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(_ODD, size)[: len(data)], out=sums[1:])

    def piece(start: np.ndarray | None, length: np.ndarray | int) -> np.ndarray:
        if start is None:
            return mix64((sums[length:] - sums[:-length]) * _powers(_INVERSE, size)[: len(sums) - length])
        return mix64((sums[start + length] - sums[start]) * _powers(_INVERSE, size)[start])

    return piece


def word_hashes(data: np.ndarray, bounds: np.ndarray, values: np.ndarray = _VALUE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of adjacent texts, and each text's first word in them.

    ``data`` holds the UTF-8 bytes and text i spans bytes ``bounds[i]`` to
    ``bounds[i + 1]``. The second array has one more entry than there are texts.
    ``values`` are random values of the 256 bytes; equal ones make bytes equal.
    """
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = running_hash(data, values)(begin, end - begin)
    return mix64(hashes + (end - begin).astype(np.uint64)), np.searchsorted(begin, bounds)


def text_shingles(words: np.ndarray) -> np.ndarray:
    """Distinct shingles of one text in ascending order, from its word hashes."""
    n = min(SHINGLE_WORDS, len(words))
    if not n:
        return words
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        runs = mix64(runs ^ words[k : len(words) - n + 1 + k]) + np.uint64(_ODD)
    runs.sort()
    keep = np.ones(len(runs), bool)
    np.not_equal(runs[1:], runs[:-1], out=keep[1:])
    return runs[keep]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text begins in them; NULL is the empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), bounds


def text_steps(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most STEP_BYTES, or one longer text."""
    i = 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + STEP_BYTES, "right")) - 1)
        yield i, j
        i = j


def word_pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """A text in pieces of about STEP_BYTES that end between words."""
    begin = 0
    while begin < len(data):
        end = begin + STEP_BYTES
        while end < len(data) and not len(gaps := np.flatnonzero(_IS_SPACE[data[end : end + STEP_BYTES]])):
            end += STEP_BYTES
        end = end + int(gaps[0]) if end < len(data) else len(data)
        yield data[begin:end]
        begin = end


def word_runs(texts: pa.Array, values: np.ndarray = _VALUE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of a string array, some texts at a time.

    Yields the hashes and each text's first word in them, as
    :func:`word_hashes` returns them. NULL is the empty text. A text longer than
    a step is hashed piece by piece.
    """
    data, bounds = text_bytes(texts)
    for i, j in text_steps(bounds):
        here = data[bounds[i] : bounds[j]]
        if len(here) <= STEP_BYTES:
            yield word_hashes(here, bounds[i : j + 1] - bounds[i], values)
        else:
            words = [word_hashes(piece, np.array([0, len(piece)]), values)[0] for piece in word_pieces(here)]
            yield np.concatenate(words), np.array([0, sum(map(len, words))])


def text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text of a string array."""
    for hashes, starts in word_runs(texts):
        for a, b in zip(starts, starts[1:]):
            yield hashes[a:b]
