"""Words of texts, and 64-bit codes of words and of runs of consecutive words, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


# Letters of either case, digits and all bytes of non-ASCII characters make words; the rest separates them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def word_codes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit code per word; equal words have equal codes on every machine."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """An order-sensitive code of each pair of codes."""
    x = (left ^ (left >> np.uint64(31))) * _A + right
    return (x ^ (x >> np.uint64(29))) * _B


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Codes of all runs of ``length`` consecutive words, by doubling; empty if there are fewer words."""
    if len(codes) < length:
        return codes[:0]
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        codes = combine(codes[:-step], codes[step:])
        covered += step
    return codes


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest value in every window of ``width`` values."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(values, width)
    return windows.argmin(axis=1) + np.arange(len(windows))
