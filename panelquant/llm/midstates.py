"""SHA-256 over many messages at once, with states that can be kept and resumed.

Digests as lowercase hex text are 64 bytes, exactly one block of SHA-256. The
state after each block of a message of digests can therefore be stored as
eight 32-bit words, and hashing can go on from there later, in another process.
Arrays hold one message per row.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

_HEX = np.frombuffer("".join(f"{b:02x}" for b in range(256)).encode(), np.uint8).reshape(256, 2)


def _cube_root(n: int) -> int:
    low, high = 0, 1 << (n.bit_length() // 3 + 1)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle ** 3 <= n else (low, middle - 1)
    return low


_PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, isqrt(n) + 1))]
# The first 32 bits of the fractional parts of the primes' square and cube roots.
START = np.array([isqrt(p << 64) & 0xFFFFFFFF for p in _PRIMES[:8]], np.uint32)
_ROUND = [np.uint32(_cube_root(p << 96) & 0xFFFFFFFF) for p in _PRIMES]


def _turn(x: np.ndarray, n: int) -> np.ndarray:
    return x >> np.uint32(n) | x << np.uint32(32 - n)


def add_block(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """States (n, 8) after one more block each, given as (n, 16) words."""
    w = list(np.ascontiguousarray(block.T))
    for t in range(16, 64):
        old, new = w[t - 15], w[t - 2]
        w.append(w[t - 16] + w[t - 7] + (_turn(old, 7) ^ _turn(old, 18) ^ old >> np.uint32(3))
                 + (_turn(new, 17) ^ _turn(new, 19) ^ new >> np.uint32(10)))
    a, b, c, d, e, f, g, h = first = np.ascontiguousarray(state.T)
    for t in range(64):
        x = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (e & f ^ ~e & g) + _ROUND[t] + w[t]
        y = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + (a & b ^ a & c ^ b & c)
        a, b, c, d, e, f, g, h = x + y, a, b, c, d + x, e, f, g
    return np.stack([a, b, c, d, e, f, g, h], axis=1) + first.T


def add_digest(state: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """States after the hex text of one more digest (n, 8) each."""
    raw = np.ascontiguousarray(digest.astype(">u4")).view(np.uint8).reshape(len(digest), 32)
    return add_block(state, _HEX[raw].reshape(len(digest), 64).view(">u4").astype(np.uint32))


def finish(state: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Digests of messages that consist of ``count`` digests each."""
    block = np.zeros((len(state), 16), np.uint32)
    block[:, 0] = 1 << 31
    bits = count.astype(np.uint64) * np.uint64(512)
    block[:, 14], block[:, 15] = bits >> np.uint64(32), bits & np.uint64(0xFFFFFFFF)
    return add_block(state, block)


def words(raw: bytes) -> np.ndarray:
    """Digests or states stored one behind the other, as (n, 8) words."""
    return np.frombuffer(raw, ">u4").astype(np.uint32).reshape(-1, 8)


def stored(values: np.ndarray) -> bytes:
    return values.astype(">u4").tobytes()
