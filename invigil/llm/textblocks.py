"""Words of whole texts as 64-bit hashes, computed for a block of documents at a time.

Inside tasks, texts arrive as Arrow columns: one byte buffer with offsets. Words are split,
lower-cased and hashed directly on those bytes with array operations, so no Python object is
made per word. A word is a run of bytes other than space and the control characters 9 to 13;
only A-Z are lower-cased. Both rules touch ASCII bytes alone, which never occur inside a
multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 17

_SEED = 20_260_901
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit value per byte, equal for both cases of A-Z, and the separator flags."""
    values = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    gap = np.zeros(256, dtype=bool)
    gap[[9, 10, 11, 12, 13, 32]] = True
    return values, gap


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n of each."""
    if len(_POWERS.get("up", ())) < n:
        base = int(_STEP)
        size = max(n, BLOCK_BYTES + 1)
        for name, value in (("up", base), ("down", pow(base, -1, 1 << 64))):
            steps = np.full(size, value, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of every word of a block of texts, and how many words each text has.

    ``data`` holds the texts' bytes back to back and ``ends`` the end of each text.
    """
    n = len(data)
    if n == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(ends), np.int64)
    inside = ~_letters()[1][data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = ends[ends < n]
    first[edges] = inside[edges]  # a text's first byte starts a word even if the text before ended in one
    edges = ends[ends > 0] - 1
    last[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, ends), prepend=0)


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes spans of ``data``: polynomials in the letters' values, from running sums."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_letters()[0][data] * up[:len(data)], out=sums[1:])
    return lambda starts, stops: mix((sums[stops] - sums[starts]) * down[starts])


def hash_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block of texts, and how many words each text has."""
    starts, stops, counts = word_spans(data, ends)
    return span_hasher(data)(starts, stops), counts


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks: first row, row after the last, bytes, end of each text.

    A null text counts as empty. Texts are never split over blocks.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    rows = len(texts)
    if rows == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row + 1:stop + 1] - offsets[row]
        row = stop
