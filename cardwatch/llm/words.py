"""Word hashes of whole columns of text, computed on Arrow buffers without a Python loop over rows.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with the letters A-Z taken as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

CHUNK_BYTES = 1 << 20
"""Texts are hashed in runs of about this many bytes, which bounds the scratch arrays."""

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    # One scrambled value per byte; an upper-case letter shares its lower-case value.
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(folded + np.uint64(1))


_VALUE = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table


_helpers: dict[object, tuple[int | None, object]] = {}


def _stage() -> int | None:
    context = TaskContext.get()
    return context.stageId() if context else None


def kept_helper(key: object, make: Callable[[], object]) -> object:
    """A large object that a worker process keeps from batch to batch and from task to task of one stage."""
    helper = _helpers[key][1] if key in _helpers else make()
    _helpers.clear()
    _helpers[key] = _stage(), helper
    return helper


def _drop_helpers_of_other_stages() -> None:
    # Spark uses worker processes again for later stages, which need the memory.
    for key in [key for key, (stage, _) in _helpers.items() if stage != _stage()]:
        del _helpers[key]


class Words(NamedTuple):
    """The words of some texts: ``hashes[starts[i]:starts[i + 1]]`` are those of text ``first + i``."""

    first: int
    hashes: np.ndarray
    starts: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; null counts as empty."""
    _drop_helpers_of_other_stages()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets


def word_hashes(texts: pa.Array) -> Iterator[Words]:
    """Hash every word of every text, a bounded run of texts at a time, in order."""
    if len(texts) == 0:
        return
    raw, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = raw[offsets[first] : offsets[last]]
        yield Words(first, *_hash_part(part, offsets[first : last + 1] - offsets[first]))
        first = last


def _hash_part(part: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(part)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~_IS_SPACE[part]
    # A word starts where the byte before it is space or belongs to another text.
    opens, closes = inside.copy(), inside.copy()
    inner = bounds[(bounds > 0) & (bounds < n)]
    opens[1:] &= ~inside[:-1]
    opens[inner] = inside[inner]
    closes[:-1] &= ~inside[1:]
    closes[inner - 1] = inside[inner - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[part] * _power_table(_BASE, n)[:n], out=sums[1:])
    hashes = (sums[end] - sums[begin]) * _power_table(_INVERSE, n)[begin]
    return mix(hashes + (end - begin).astype(np.uint64)), np.searchsorted(begin, bounds)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words, and the start of each text's runs.

    A text with fewer words than ``width`` has its whole word sequence as its
    only run; a text without words has none.
    """
    counts = np.diff(words.starts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(words.starts[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    left = np.repeat(np.minimum(counts, width), runs)
    out = left.astype(np.uint64)
    for k in range(width):
        more = np.flatnonzero(left > k) if (counts < width).any() else slice(None)
        out[more] = mix(out[more] * np.uint64(_BASE) + words.hashes[at[more] + k])
    return out, starts
