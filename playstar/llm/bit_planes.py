"""Comparing many 64-bit fingerprints at once on vertical bit planes.

Plane ``k`` holds bit ``k`` of every fingerprint, 64 to a machine word. A
comparison adds the planes' differences into bitwise counters (ones, twos,
fours), so one word operation updates 64 distances, and stops as soon as
every distance in the block is beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
MAX_RADIUS = 6  # three counter bits


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """(64, words): bit ``i`` of plane ``k`` is bit ``k`` of fingerprint ``i``."""
    n = len(fingerprints)
    padded = np.zeros(-(-n // 64) * 64, dtype="<u8")
    padded[:n] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def within(a: np.ndarray, b: np.ndarray, radius: int, valid: np.ndarray) -> np.ndarray:
    """Bits of ``valid`` whose fingerprints in planes ``a`` and ``b`` (which
    may broadcast) differ in at most ``radius`` bits."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be 0 to {MAX_RADIUS}")
    ones = np.zeros(np.broadcast_shapes(a.shape[1:], b.shape[1:]), dtype=np.uint64)
    twos, fours, eights = ones.copy(), ones.copy(), ones.copy()
    for k in range(64):
        carry = a[k] ^ b[k]
        for counter in (ones, twos, fours):
            both = counter & carry
            counter ^= carry
            carry = both
        eights |= carry
        if k % 8 == 7:
            near = valid & ~_beyond(ones, twos, fours, eights, radius)
            if not near.any():
                break
    return near


def _beyond(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, eights: np.ndarray, radius: int) -> np.ndarray:
    """Where the counters exceed ``radius``."""
    more, equal = eights.copy(), ~eights
    for counter, bit in ((fours, radius & 4), (twos, radius & 2), (ones, radius & 1)):
        if bit:
            equal &= counter
        else:
            more |= equal & counter
            equal &= ~counter
    return more


def _places(mask: np.ndarray, n: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.ascontiguousarray(mask).view(np.uint8), bitorder="little")[:n])


def _shifted(planes: np.ndarray, d: int) -> np.ndarray:
    """Planes whose bit ``i`` is the given ones' bit ``i + d``."""
    words, bits = divmod(d, 64)
    out = np.zeros_like(planes)
    out[:, : planes.shape[1] - words] = planes[:, words:]
    if bits:
        after = np.zeros_like(out)
        after[:, :-1] = out[:, 1:]
        out = (out >> np.uint64(bits)) | (after << np.uint64(64 - bits))
    return out


def near_in_runs(fingerprints: np.ndarray, run: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in the same run that lie within ``radius``; ``run``
    numbers the runs of consecutive places. For many short runs: all places
    are compared with the next one, then the one after, and so on."""
    planes, n = bit_planes(fingerprints), len(fingerprints)
    for d in range(1, n):
        same = run[d:] == run[:-d]
        if not same.any():
            return
        valid = np.zeros(8 * planes.shape[1], dtype=np.uint8)
        packed = np.packbits(same, bitorder="little")
        valid[: len(packed)] = packed
        i = _places(within(planes, _shifted(planes, d), radius, valid.view("<u8")), n)
        if len(i):
            yield i, i + d


def near_in_block(fingerprints: np.ndarray, radius: int, at_once: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places within ``radius``, for one large block: a hundred
    fingerprints at a time against all that follow."""
    planes, n = bit_planes(fingerprints), len(fingerprints)
    for first in range(0, n, at_once):
        own = fingerprints[first : first + at_once].astype(np.uint64)
        queries = np.where((own[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1), _ALL, np.uint64(0))
        later = planes[:, first // 64 :]
        mask = within(queries[:, :, None], later[:, None, :], radius, np.array(_ALL))
        q, place = np.nonzero(np.unpackbits(np.ascontiguousarray(mask).view(np.uint8), axis=1, bitorder="little"))
        a, b = first + q, first // 64 * 64 + place
        keep = (a < b) & (b < n)
        yield a[keep], b[keep]
