"""Hashing the words of many texts at once, straight from Arrow's UTF-8 buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE = [0x20, *range(0x09, 0x0E)]
_random = np.random.default_rng(7)
MIX = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE = _random.integers(1, 1 << 63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)


def byte_fold(separators: list[int]) -> np.ndarray:
    """A table that lower-cases A-Z and turns the given bytes into 0, which separates words."""
    fold = np.arange(256, dtype=np.uint8)
    fold[ord("A") : ord("Z") + 1] += 32
    fold[0] = ord("A")  # no letter needs this code any more
    fold[separators] = 0
    return fold


#: Words are whatever lies between white space.
SPACED = byte_fold(WHITE)
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
ALPHANUMERIC = byte_fold([b for b in range(128) if not chr(b).isalnum()])


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all 64."""
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    return x ^ (x >> np.uint64(29))


def place_weights(place: np.ndarray) -> np.ndarray:
    """A random odd factor for every place of a word; those beyond the table are derived from it."""
    weights = PLACE[place & 1023]
    far = place >= len(PLACE)
    if far.any():
        weights[far] = scramble(weights[far] + (place[far] >> 10).astype(np.uint64) * FACTOR) | np.uint64(1)
    return weights


def hash_words(column: pa.StringArray, fold: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and where each text's words end; nulls have none."""
    n = len(column)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    if not n or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint64), np.zeros(n, dtype=np.int64)
    chars = fold[np.frombuffer(data_buffer, dtype=np.uint8)[offsets[0] : offsets[-1]]]
    offsets -= offsets[0]
    inside = chars != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[text_starts] = inside[text_starts]
    ends = np.searchsorted(np.flatnonzero(begins), offsets[1:])
    kept = chars[inside]
    first = np.flatnonzero(begins[inside])
    if not len(first):
        return np.zeros(0, dtype=np.uint64), ends
    place = np.arange(len(kept)) - np.repeat(first, np.diff(np.r_[first, len(kept)]))
    return scramble(np.add.reduceat(MIX[kept] * place_weights(place), first)), ends


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes, modulo 2**64, of every run of ``length`` words; built by doubling."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    out, done = np.zeros(len(words) - length + 1, dtype=np.uint64), 0
    power, factor, step = words, FACTOR, 1
    while step <= length:
        if length & step:  # append a run of `step` words behind the `done` words so far
            out = out * factor + power[done : done + len(out)]
            done += step
        if 2 * step <= length:
            power, factor = power[: len(power) - step] * factor + power[step:], factor * factor
        step *= 2
    return out
