"""NumPy primitives for storing texts in a single byte array, tokenising them and computing 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(LANE_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a :class:`TextBuffer`, such as words. The spans of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


class TextBuffer:
    """UTF-8 texts in one contiguous byte array. Each is newline-terminated so words never cross text boundaries."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = string_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        self.data = data
        self._lanes = uint64_windows(data)

    def in_words(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & ~self.between("\t", "\r")

    def between(self, low: str, high: str) -> np.ndarray:
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def spans(self, mask: np.ndarray) -> Spans:
        """Return the runs of bytes selected by ``mask``, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        return Spans(
            starts, edges[1::2] - starts, np.searchsorted(starts, self.offsets)
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the full contents of each span, regardless of its length."""
        hashed = mix_hashes(
            self._load(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_idx = np.flatnonzero(lengths > LANE_BYTES)
        if len(long_idx):
            extra_lanes = (lengths[long_idx] - 1) // LANE_BYTES
            span_idx = np.repeat(long_idx, extra_lanes)
            offsets = LANE_BYTES * concat_ranges(np.ones_like(extra_lanes), extra_lanes)
            lanes = self._load(starts[span_idx] + offsets, lengths[span_idx] - offsets)
            hashed[long_idx] += np.add.reduceat(
                mix_hashes(lanes - offsets.astype(np.uint64) * GOLDEN_RATIO_64),
                counts_to_offsets(extra_lanes)[:-1],
            )
        return hashed

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, LANE_BYTES)]


def string_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string array and its zero-based offsets, including the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset of a byte array as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(LANE_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = np.zeros_like(hashes)
    for shift in range(width):
        combined = (combined ^ (combined >> 29)) * GOLDEN_RATIO_64 + padded[
            shift : shift + len(hashes)
        ]
    return mix_hashes(combined)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all keys are constant."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find_in_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in ``sorted_values``, and the indices where they were found."""
    indices = np.searchsorted(sorted_values, queries)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == queries[found]
    return found, indices[found]
