"""Hashed n-grams of characters, shared by the text classifiers."""

from __future__ import annotations

import numpy as np

#: Features of character n-grams: one for each 16-bit code.
SIZE = 1 << 16


def gram_codes(data: np.ndarray, n: int) -> np.ndarray:
    """A 16-bit code for every run of n bytes."""
    code = np.zeros(max(0, len(data) - n + 1), np.uint32)
    for i in range(n):
        code = code * np.uint32(0x01000193) + data[i:len(data) - n + 1 + i]
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)
