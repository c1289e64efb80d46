"""Whole numbers in 1 to 4 bytes each, with the sizes in control bytes of their own."""

from __future__ import annotations

import numpy as np

_SIZES = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes, four sizes to a byte, and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    size = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    used = np.arange(4, dtype=np.uint8) < size[:, None]
    codes = np.zeros(-len(numbers) % 4 + len(numbers), np.uint8)
    codes[: len(numbers)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` wrote; all sizes come from one table lookup."""
    size = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:count]
    start = np.cumsum(size, dtype=np.int64) - size
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    out = raw[start].astype(np.uint32)
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        out[more] |= raw[start[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def pack_wide(numbers: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers in one piece: their count, then the packed lower and upper halves."""
    numbers = numbers.astype(np.uint64)
    out = [np.array([len(numbers)], "<u8").tobytes()]
    for half in (numbers & np.uint64(0xFFFFFFFF), numbers >> np.uint64(32)):
        control, data = pack(half)
        out += [np.array([len(data)], "<u8").tobytes(), control, data]
    return b"".join(out)


def unpack_wide(packed: bytes) -> np.ndarray:
    """The numbers that ``pack_wide`` wrote."""
    count = int(np.frombuffer(packed, "<u8", 1)[0])
    at, halves = 8, []
    for _ in range(2):
        size = int(np.frombuffer(packed[at : at + 8], "<u8")[0])
        data = at + 8 + -(-count // 4)
        halves.append(unpack(packed[at + 8 : data], packed[data : data + size], count).astype(np.uint64))
        at = data + size
    return halves[0] | halves[1] << np.uint64(32)
