"""XXH64 of many byte stretches at once (the published 64-bit xxHash function)."""

from __future__ import annotations

import numpy as np

# The five primes of the function's definition.
_P1, _P2, _P3, _P4, _P5 = map(
    np.uint64,
    (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261),
)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(x: np.ndarray) -> np.ndarray:
    return _turn(x * _P2, 31) * _P1


def xxh64(data: np.ndarray, start: np.ndarray, size: np.ndarray, seed: int = 0) -> np.ndarray:
    """The hash of each ``data[start : start + size]`` as an unsigned 64-bit integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    word = np.ascontiguousarray(np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)))  # eight bytes from each place
    at, end = start.astype(np.int64), (start + size).astype(np.int64)
    with np.errstate(over="ignore"):
        seed = np.uint64(seed)
        out = np.full(len(at), seed + _P5, np.uint64)
        long = np.flatnonzero(size >= 32)
        if len(long):
            lanes = np.repeat(np.array([[seed + _P1 + _P2], [seed + _P2], [seed], [seed - _P1]]), len(long), axis=1)
            live = np.arange(len(long))
            while len(live):
                place = at[long[live]]
                for k in range(4):
                    lanes[k, live] = _turn(lanes[k, live] + word[place + 8 * k] * _P2, 31) * _P1
                at[long[live]] += 32
                live = live[at[long[live]] + 32 <= end[long[live]]]
            joined = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
            for lane in lanes:
                joined = (joined ^ _round(lane)) * _P1 + _P4
            out[long] = joined
        out += size.astype(np.uint64)
        for _ in range(3):
            k = np.flatnonzero(at + 8 <= end)
            out[k] = _turn(out[k] ^ _round(word[at[k]]), 27) * _P1 + _P4
            at[k] += 8
        k = np.flatnonzero(at + 4 <= end)
        out[k] = _turn(out[k] ^ (word[at[k]] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
        at[k] += 4
        for _ in range(3):
            k = np.flatnonzero(at < end)
            out[k] = _turn(out[k] ^ (word[at[k]] & np.uint64(0xFF)) * _P5, 11) * _P1
            at[k] += 1
        out = (out ^ (out >> np.uint64(33))) * _P2
        out = (out ^ (out >> np.uint64(29))) * _P3
    return out ^ (out >> np.uint64(32))
