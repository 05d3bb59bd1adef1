"""Texts as arrays of Unicode code points."""

from __future__ import annotations

import unicodedata

import numpy as np

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3


def codepoint_classes() -> np.ndarray:
    """For every code point whether it is a letter, a number, white space or something else."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    classes[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return classes


def codepoints(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and where each text begins and the last one ends."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), offsets
