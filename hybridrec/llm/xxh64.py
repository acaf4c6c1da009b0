"""XXH64 of many spans of one byte array at once, in NumPy."""

from __future__ import annotations

import numpy as np

# the five multipliers of the published XXH64 definition
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotate(x: np.ndarray, n: int) -> np.ndarray:
    return (x << np.uint64(n)) | (x >> np.uint64(64 - n))


def _lane(acc, word):
    return _rotate(acc + word * P2, 31) * P1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of ``data[starts[i]:ends[i]]`` for every i, as unsigned 64-bit integers."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ascontiguousarray(np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)))
    seed, length = np.uint64(seed), (ends - starts).astype(np.uint64)
    at = starts.copy()
    with np.errstate(over="ignore"):
        h = np.full(len(at), seed + P5, np.uint64)
        long = np.flatnonzero(length >= 32)
        if len(long):
            lanes = [np.full(len(long), v, np.uint64) for v in (seed + P1 + P2, seed + P2, seed, seed - P1)]
            on = np.arange(len(long))
            while len(on):
                p = at[long[on]]
                for k, lane in enumerate(lanes):
                    lane[on] = _lane(lane[on], words[p + 8 * k])
                at[long[on]] = p + 32
                on = on[ends[long[on]] - p >= 64]
            joined = _rotate(lanes[0], 1) + _rotate(lanes[1], 7) + _rotate(lanes[2], 12) + _rotate(lanes[3], 18)
            for lane in lanes:
                joined = (joined ^ _lane(np.uint64(0), lane)) * P1 + P4
            h[long] = joined
        h += length
        on = np.flatnonzero(ends - at >= 8)
        while len(on):
            p = at[on]
            h[on] = _rotate(h[on] ^ _lane(np.uint64(0), words[p]), 27) * P1 + P4
            at[on] = p + 8
            on = on[ends[on] - p >= 16]
        on = np.flatnonzero(ends - at >= 4)
        p = at[on]
        h[on] = _rotate(h[on] ^ ((words[p] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
        at[on] = p + 4
        on = np.flatnonzero(ends > at)
        while len(on):
            p = at[on]
            h[on] = _rotate(h[on] ^ (padded[p] * P5), 11) * P1
            at[on] = p + 1
            on = on[ends[on] - p >= 2]
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        return h ^ (h >> np.uint64(32))
