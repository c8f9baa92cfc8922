"""Words and word n-grams of whole text columns, as numpy arrays over Arrow buffers.

A text column is walked in slices of bounded size; inside a slice all words of
all texts are found and hashed at once, so no Python object is made per word.
A word's hash depends on its bytes alone. Two different words share a 64-bit
hash with a chance of about one in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 16
# Bytes hashed at a time, small enough for the processor's cache.
HASH_BYTES = 1 << 18

_RANDOM = np.random.RandomState(20240229)
_VALUES = _RANDOM.randint(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_GRAM_STEPS = _RANDOM.randint(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def byte_table(members: str | bytes) -> np.ndarray:
    """True at the bytes in ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members if isinstance(members, bytes) else members.encode())] = True
    return table


# Words end at a blank or at one of the control characters tab to carriage return.
SPACED = ~byte_table(b" \t\n\x0b\x0c\r")
# Words are runs of ASCII letters and digits and of every character beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass
class Texts:
    """Some rows of a text column: their UTF-8 bytes end to end, and where each row starts (plus the end)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


@dataclass
class Words:
    """Words of some texts: byte positions, hashes, and the first word of each text (plus the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive rows of ``column``, about ``max_bytes`` at a time, one text at least; null reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        end = min(end, row + SLICE_ROWS, len(column))
        yield Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """A hash of each stretch of bytes; the stretches are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        at = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, at + HASH_BYTES, side="right")))
        n = int(ends[last - 1]) - at
        forward, back = _powers_up_to(n)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[data[at : at + n]] * forward[:n], out=sums[1:], dtype=np.uint64)
        out[first:last] = (sums[ends[first:last] - at] - sums[starts[first:last] - at]) * back[starts[first:last] - at]
        first = last
    return mix(out)


_POWERS: list[np.ndarray] = []


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse; those of one hashing window are kept, longer words get their own."""
    if n > HASH_BYTES:
        return _powers(_STEP, n + 1), _powers(_STEP_BACK, n + 1)
    if not _POWERS:
        _POWERS.extend((_powers(_STEP, HASH_BYTES + 1), _powers(_STEP_BACK, HASH_BYTES + 1)))
    return _POWERS[0], _POWERS[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all of it."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def find_words(texts: Texts, members: np.ndarray = SPACED, ignore_case: bool = False) -> Words:
    """Words of each text: longest runs of ``members``; ``ignore_case`` hashes A-Z as a-z."""
    inside = np.zeros(len(texts.data) + 1, dtype=bool)
    inside[:-1] = members[texts.data]
    fresh = np.zeros(len(inside), dtype=bool)  # a word never runs on from one text into the next
    fresh[texts.offsets] = True
    follows = np.zeros(len(inside), dtype=bool)
    follows[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (fresh | ~follows))
    ends = np.flatnonzero(follows & (fresh | ~inside))
    values = _VALUES
    if ignore_case:
        values = _VALUES.copy()
        values[65:91] = _VALUES[97:123]
    hashes = hash_spans(texts.data, starts, ends, values)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.offsets))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` neighbouring words (none when there are fewer words)."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, dtype=np.uint64)
    for i in range(n):
        out += hashes[i : i + count] * _GRAM_STEPS[i % 64] + np.uint64(i // 64)
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting whole numbers is faster here than numpy's own hashing."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def pick_lists(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``values[start : start + length]`` joined in order."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def as_list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column of lists from their joined values and the length of each."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))

