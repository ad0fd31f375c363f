"""Flat character and word arrays for vectorized processing of text batches, avoiding Python loops."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex


@dataclass(frozen=True)
class Words:
    """Flattened words of a text batch. Word `i` is `values[i]` and spans code points `starts[i]:ends[i]`.

    Text `t` contains words `bounds[t]:bounds[t + 1]`.
    """

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class Characters:
    """Concatenated texts, each terminated by a newline. Text `t` starts at `points[bounds[t]]`."""

    def __init__(self, texts: pa.Array):
        strings = to_strings(texts)
        self.joined = "\n".join([*strings, ""])
        self.points = code_points(self.joined)
        self.bounds = offsets([len(string) + 1 for string in strings])

    def words(self, word_mask: np.ndarray) -> Words:
        """Extract each run of code points selected by `word_mask` as a word. The mask must exclude newlines."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        utf8_bytes = np.frombuffer(self.joined.encode(), np.uint8)
        byte_offsets = np.flatnonzero((utf8_bytes & 0xC0) != 0x80)[boundaries]
        segments = split_utf8_buffer(
            utf8_bytes, np.append(byte_offsets, len(utf8_bytes))
        )
        starts, ends = boundaries[0::2], boundaries[1::2]
        return Words(
            segments.take(np.arange(0, len(boundaries), 2)),
            starts,
            ends,
            starts.searchsorted(self.bounds),
        )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def to_strings(values: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_utf8_buffer(utf8_bytes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split a UTF-8 buffer at the byte offsets in `bounds`, returning a zero-copy Arrow string array."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(utf8_bytes)
    )


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - offsets(lengths)[:-1], lengths) + np.arange(lengths.sum())


@cache
def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for a character class such as `[\\p{L}\\p{N}]`."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{pattern}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask
