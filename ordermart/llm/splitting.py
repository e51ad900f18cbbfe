"""Vectorized splitting of text batches into words, terms or segments."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

Result = TypeVar("Result")

# Odd multiplier for polynomial hashes modulo 2**64, from the golden ratio's fractional part.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))

_SEPARATOR, _IN_TERM, _OWN_TERM = range(3)


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=totals[1:])
    return totals


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return each element's row index, where row ``i`` spans ``bounds[i]:bounds[i + 1]``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``bounds``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    buffers = [None, offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Parts:
    """Flattened parts of a batch of texts. The parts of text ``i`` start at ``bounds[i]``."""

    values: pa.Array
    bounds: np.ndarray

    @cached_property
    def rows(self) -> np.ndarray:
        return bounds_to_row_indices(self.bounds)

    def sum(self, part_values: np.ndarray) -> np.ndarray:
        """Sum ``part_values`` for each text."""
        return np.diff(prefix_sums(part_values)[self.bounds])


def words(texts: pa.Array) -> Parts:
    """Split texts into words on ASCII whitespace."""
    return _drop_blank_parts(pc.ascii_split_whitespace(texts))


def lines(texts: pa.Array) -> Parts:
    """Split texts on line feeds and drop blank lines. Lines are not trimmed."""
    return _drop_blank_parts(pc.split_pattern(texts, "\n"))


def _drop_blank_parts(lists: pa.ListArray) -> Parts:
    values = lists.flatten()
    non_blank = pc.and_not(
        pc.greater(pc.binary_length(values), 0), pc.ascii_is_space(values)
    )
    filtered_offsets = prefix_sums(non_blank.to_numpy(zero_copy_only=False))
    return Parts(values.filter(non_blank), filtered_offsets[lists.offsets.to_numpy()])


def split_segments(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> Parts:
    """Split UTF-8 texts before each byte flagged by ``find_boundaries``, preserving all bytes."""
    data, bounds = flatten_bytes(texts)
    is_boundary = np.append(find_boundaries(data), True)
    is_boundary[bounds - 1] = (
        False  # The flag on a text's last byte may depend on the next text.
    )
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return Parts(to_binary_array(data, offsets), np.searchsorted(offsets, bounds))


class SegmentCache(Generic[Result]):
    """Cache of ``compute`` results for short segments, most of which recur in a corpus."""

    LONGEST = 64

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[Result]],
        capacity: int = 300_000,
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, Result] = {}

    def __call__(self, distinct_segments: pa.Array) -> list[Result]:
        if len(self._known) > self._capacity:
            # Frequent segments tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, segments))
        misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            misses, self._compute([segments[i] for i in misses]), strict=True
        ):
            results[i] = result
            if len(segments[i]) <= self.LONGEST:
                self._known[segments[i]] = result
        return results


class Terms:
    """Case-insensitive alphanumeric terms extracted from a batch of texts.

    Each Han, Hiragana or Katakana character is its own term, as these scripts do not use spaces.
    ``rows`` holds the text index of each term. ``starts`` and ``ends`` (exclusive) hold its code
    point offsets within that text.
    """

    def __init__(self, texts: Iterable[str]):
        texts = list(texts)
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        class_table, lowercase_table = _character_tables()
        char_classes = class_table.take(code_points)
        is_boundary = (char_classes[:-1] != _IN_TERM) | (char_classes[1:] != _IN_TERM)
        self._first = np.flatnonzero(is_boundary & (char_classes[1:] != _SEPARATOR)) + 1
        self._after = (
            np.flatnonzero(is_boundary & (char_classes[:-1] != _SEPARATOR)) + 1
        )

        offsets = 1 + prefix_sums(np.array([len(text) + 1 for text in texts], np.int64))
        self.bounds = np.searchsorted(self._first, offsets)
        self.rows = bounds_to_row_indices(self.bounds)
        self.starts, self.ends = (
            self._first - offsets[self.rows],
            self._after - offsets[self.rows],
        )

        weighted = _powers(HASH_BASE, len(code_points))
        weighted *= lowercase_table.take(code_points)
        self._sums = prefix_sums(weighted, np.uint64)
        self._unshift = _powers(_INVERSE_BASE, len(code_points))[self._first]

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each term, using only its first ``prefix`` characters if set."""
        ends = (
            self._after
            if prefix is None
            else np.minimum(self._after, self._first + prefix)
        )
        hashes = (self._sums[ends] - self._sums[self._first]) * self._unshift
        for _ in range(2):
            hashes *= HASH_BASE
            hashes ^= hashes >> np.uint64(32)
        return hashes


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, count))


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class and to lowercase code point."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = lowercase_table.tobytes().decode("utf-32-le", "surrogatepass")
    class_table = np.full(len(all_chars), _SEPARATOR, np.uint8)
    patterns = {
        _IN_TERM: r"[\p{L}\p{M}\p{N}]+",
        _OWN_TERM: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
    }
    for char_class, pattern in patterns.items():
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    for char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
        lowercase_table[ord(char)] = ord(char.lower()[0])
    return class_table, lowercase_table
