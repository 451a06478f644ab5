"""Batches of texts as one array of code points, with the class of every character."""

from __future__ import annotations

import functools
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, LETTER, NUMBER, SPACE = range(4)
# Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every code point: letter (L*), number (N*), white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def code_points(texts: pa.Array, lower: bool = False) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined without separators, their code points, and where each text starts.

    The starts have one more entry than there are texts.  A null text is empty.
    """
    values = pc.fill_null(texts, "").to_pylist()
    if lower:
        values = [v.lower() for v in values]
    joined = "".join(values)
    starts = np.concatenate([[0], np.cumsum([len(v) for v in values], dtype=np.int64)]).astype(np.int64)
    return joined, np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts
