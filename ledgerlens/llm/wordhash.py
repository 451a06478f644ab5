"""Vectorised words, word hashes and word windows over batches of texts.

Words are runs of bytes of a given class in UTF-8, with A-Z lower-cased, so a
whole batch is hashed by a few passes over one byte array instead of one
Python call per word.  Batches are cut into slices of a few million bytes to
bound a task's memory; a text longer than a slice forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 16, _STEP, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Which bytes belong to words: all but those in the given inclusive ranges."""
    keep = np.ones(256, bool)
    for first, last in excluded:
        keep[first:last + 1] = False
    return keep


# Runs of anything but ASCII white space; runs of letters, digits and non-ASCII characters.
NON_SPACE = byte_class([(0x20, 0x20), (0x09, 0x0D)])
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


@dataclass
class Words:
    """Words of several texts in order: hash, byte span in ``data``, and first word of each text."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # length: texts + 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes at most."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(size.astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def words(texts: pa.Array, keep: np.ndarray) -> Words:
    """Words of every text; a null text has none."""
    filled = pc.fill_null(texts, "")
    size = pc.binary_length(filled).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    data = np.frombuffer(("\n".join(filled.to_pylist()) + "\n").encode("utf-8", "surrogatepass"), np.uint8)
    inside = keep[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(size)]))
    if not len(starts):
        return Words(data, np.zeros(0, np.uint64), starts, ends, first)
    at = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    value = np.where(inside, _BYTE_VALUES[data], np.uint64(0))[starts[0]:]
    hashes = np.add.reduceat(value * _POWERS[at & 0xFFFF], starts - starts[0])
    return Words(data, mix(hashes), starts, ends, first)


def windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and the index of its first word."""
    n = len(found.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.full(n, np.uint64(width))
    for k in range(width):
        rolled = rolled * _STEP + found.hashes[k:k + n]
    text_of = np.repeat(np.arange(len(found.first) - 1), found.counts)
    at = np.flatnonzero(text_of[:n] == text_of[width - 1:])
    return mix(rolled[at]), at


def shingle_sets(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of every text, ordered by text, and how many each text has.

    A text of fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    hashes, at = windows(found, width)
    text_of = np.repeat(np.arange(len(found.first) - 1), found.counts)
    parts, owners = [hashes], [text_of[at]]
    for few in range(1, width):
        short = np.flatnonzero(found.counts == few)
        whole = np.full(len(short), np.uint64(few))
        for k in range(few):
            whole = whole * _STEP + found.hashes[found.first[short] + k]
        parts.append(mix(whole))
        owners.append(short)
    hashes, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(found.first) - 1)
