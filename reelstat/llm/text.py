"""Numpy helpers for whole texts inside Arrow batches: slicing, words, shingles.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; only A-Z are lower-cased. Both are what Python's
``bytes.lower`` and ``bytes.split`` do, so hashes agree with a plain split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_RANDOM = np.random.default_rng(20)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD1342543DE82EF95)
SLICE_BYTES = 4 << 20


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """Cut a text column into runs of about ``limit`` bytes: (first row, values).

    Working arrays are several times the text, so a task works on one slice
    at a time; a single longer text makes a slice of its own.
    """
    first, held, size = 0, [], 0
    for value in column.cast(pa.binary()):
        value = value.as_py()
        if held and size + len(value or b"") > limit:
            yield first, held
            first, held, size = first + len(held), [], 0
        held.append(value)
        size += len(value or b"")
    if held:
        yield first, held


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words per text."""
    joined = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    inside = ~_IS_SPACE[joined]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    first = np.cumsum(lengths) - lengths
    powers = np.full(int(lengths.max()), _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    chars = joined[inside]
    place = np.arange(chars.size) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_VALUE[chars] * powers[place], first)), counts


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """The sorted distinct ``words``-word shingles of each text, as 64-bit hashes.

    A text with fewer words has its whole sequence as its one shingle; a null
    text or one without words has none.
    """
    hashes, counts = word_hashes([t or b"" for t in texts])
    runs = max(hashes.size - words + 1, 0)
    rolled = hashes[:runs].copy()
    for i in range(1, words):
        rolled = rolled * _WORD_STEP + hashes[i:runs + i]
    rolled = mix(rolled)
    out, start = [], 0
    for count in counts.tolist():
        if count >= words:
            out.append(np.unique(rolled[start:start + count - words + 1]))
        elif count:
            whole = np.uint64(count)
            with np.errstate(over="ignore"):
                for h in hashes[start:start + count]:
                    whole = whole * _WORD_STEP + h
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
        start += count
    return out
