"""Executor-side helpers for hashing sliding windows of words and removing spans from text."""

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each window of ``window_size`` words, or an empty array if there are too few."""
    if len(hashes) < window_size:
        return hashes[:0]
    return np.correlate(
        hashes, np.full(window_size, _HASH_MULTIPLIER, np.uint64).cumprod()
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def remove_spans(text: str, spans: Iterable[Sequence[int]]) -> str:
    """Remove ``spans`` from ``text``. Spans must be sorted, disjoint (start, end) pairs."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
