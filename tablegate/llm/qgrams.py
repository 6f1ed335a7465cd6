"""Approximate matching of many short patterns against long text, with no false negatives.

A pattern of length ``m`` that matches with ``k`` edits retains at least ``m + 1 - Q * (k + 1)`` of its q-grams
(the q-gram lemma), and they lie on ``k + 1`` adjacent diagonals of the alignment matrix. Shared q-grams are
therefore counted in overlapping bands of diagonals, and only bands that reach this threshold are aligned
(Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches", 2006).

Longer patterns are matched with a sliding *window*. Their q-grams are indexed once, and the threshold is
applied to the part of a band that each window covers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import regex

from tablegate.llm.arrays import (
    GOLDEN_RATIO_64,
    LANE_BYTES,
    uint64_windows,
    counts_to_offsets,
    concat_ranges,
    find_runs,
)

Q = LANE_BYTES

# Minimum q-grams left intact by the edit budget. With fewer, random matches would pass the band filter.
MIN_SHARED_QGRAMS = 12

BAND_BATCH_SIZE = 20_000
QGRAM_BATCH_SIZE = 200_000

# Windows are aligned coarse to fine. The last pass covers every window that earlier passes did not prune.
STRIDES = (64, 16, 4, 1)

SPACE, GAP = ord(" "), 0


def edit_budget(lengths: np.ndarray, error_rate: float) -> np.ndarray:
    """Return the edits allowed per pattern: ``error_rate`` times its length, capped to retain ``MIN_SHARED_QGRAMS``."""
    return np.minimum(
        (error_rate * lengths + 1e-9).astype(np.int64),
        (lengths + 1 - Q - MIN_SHARED_QGRAMS) // Q,
    ).clip(0)


def normalise(texts: Sequence[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, case-folded code points of the texts and the start offset of each text.

    Separators between words collapse to one space. ``gap`` zeros are added before, between and after the texts.
    """
    joined = (chr(GAP) * gap).join(
        ["", *[text.casefold().replace(chr(GAP), " ") for text in texts], ""]
    )
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    in_word = _word_character_mask()[codes]
    in_gap = codes == GAP
    keep_mask = in_word | in_gap
    codes = np.where(keep_mask, codes, np.uint32(SPACE))
    keep_mask[1:] |= in_word[:-1]
    codes = codes[keep_mask]
    return codes, np.flatnonzero(codes == GAP)[gap - 1 : -1 : gap] + 1


def normalise_text(text: str) -> str:
    return normalise([text], 1)[0][1:-1].tobytes().decode("utf-32-le").rstrip()


class PatternIndex:
    """A q-gram index over normalised patterns of at least ``Q`` characters each.

    A pattern matches if any ``window`` consecutive characters of it match. Patterns shorter than ``window``
    must match in full, as must all patterns when ``window`` is None.
    """

    def __init__(
        self, patterns: Sequence[str], error_rate: float, window: int | None = None
    ):
        self._lengths = np.array([len(pattern) for pattern in patterns])
        self._widths = self._lengths.clip(max=window)
        self._offsets = counts_to_offsets(self._lengths)
        self._codes = np.frombuffer("".join(patterns).encode("utf-32-le"), np.uint32)
        self._budgets = edit_budget(self._widths, error_rate)
        self._needed = self._widths + 1 - Q * (self._budgets + 1)
        # A band spans two adjacent cells of diagonals, so it contains any alignment that starts in the first.
        self._cell_bits = int(self._budgets.max()).bit_length()
        self._band = 2 << self._cell_bits
        self._reach = int(self._lengths.max()) + self._band

        counts = self._lengths + 1 - Q
        pattern_ids = np.repeat(np.arange(len(patterns)), counts)
        positions = concat_ranges(np.zeros_like(counts), counts)
        self._slot_bits = min((16 * len(pattern_ids)).bit_length(), 23)
        self._qgrams = self._slots(self._codes).astype(np.int32)
        slots = self._qgrams[self._offsets[pattern_ids] + positions]
        # Adding a text position to an entry gives the pattern id in the high 32 bits and the diagonal in the low 32.
        self._entries = ((pattern_ids << 32) + self._reach - positions)[
            np.argsort(slots)
        ]
        self._firsts = counts_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._firsts) > 0

    def search(
        self, texts: Sequence[str], max_hits: int = 2_000_000
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text ids, pattern ids and edit distances of matches, including the best match for each pair.

        Holds at most about ``max_hits`` shared q-grams in memory at a time, however long or repetitive a text is.
        """
        codes, text_starts = normalise(texts, gap=2 * self._band)
        slots = self._slots(codes)
        matches = [np.empty((3, 0), np.int64)]
        for patterns, diagonals in self._full_bands(slots, max_hits):
            for start, count in zip(
                *find_runs(np.cumsum(self._lengths[patterns]) // QGRAM_BATCH_SIZE),
                strict=True,
            ):
                batch = slice(start, start + count)
                matches.append(
                    self._best_windows(
                        codes, slots, text_starts, patterns[batch], diagonals[batch]
                    )
                )
        return tuple(np.hstack(matches))

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions can only inflate the counts, so no match is lost."""
        return (
            uint64_windows(codes.astype(np.uint8)) * GOLDEN_RATIO_64
            >> (64 - self._slot_bits)
        ).view(np.int64)

    def _full_bands(
        self, slots: np.ndarray, max_hits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pattern ids and first diagonals of the bands that reach the q-gram threshold."""
        positions = np.flatnonzero(self._is_used[slots])
        slots = slots[positions]
        offsets = self._firsts[slots]
        counts = self._firsts[slots + 1] - offsets
        starts, lengths = find_runs(np.cumsum(counts, dtype=np.int64) // max_hits)
        for start, last in zip(starts, starts + lengths - 1, strict=True):
            batch = slice(
                start, np.searchsorted(positions, positions[last] + self._reach)
            )
            hits = self._entries[
                concat_ranges(offsets[batch], counts[batch])
            ] + np.repeat(positions[batch], counts[batch])
            hits >>= self._cell_bits
            hits.sort()
            run_starts, hit_counts = find_runs(hits)
            cells = hits[run_starts]
            hit_counts[:-1] += hit_counts[1:] * (np.diff(cells) == 1)
            candidates = np.flatnonzero(hit_counts >= self._needed.min())
            pattern_ids, diagonals = np.divmod(
                cells[candidates] << self._cell_bits, 1 << 32
            )
            meets_threshold = hit_counts[candidates] >= self._needed[pattern_ids]
            yield pattern_ids[meets_threshold], diagonals[meets_threshold] - self._reach

    def _full_windows(
        self, slots: np.ndarray, patterns: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the band, offset and edit distance lower bound of each window that reaches the q-gram threshold."""
        counts = self._lengths[patterns] + 1 - Q
        expected = self._qgrams[concat_ranges(self._offsets[patterns], counts)]
        positions = concat_ranges(diagonals, counts)
        is_shared = np.zeros(len(positions), bool)
        for step in range(self._band):
            is_shared |= slots.take(positions + step, mode="clip") == expected
        prefix_sums = counts_to_offsets(is_shared)

        n_windows = self._lengths[patterns] + 1 - self._widths[patterns]
        band = np.repeat(np.arange(len(patterns)), n_windows)
        offset = concat_ranges(np.zeros_like(n_windows), n_windows)
        start = counts_to_offsets(counts)[band] + offset
        n_qgrams = self._widths[patterns][band] + 1 - Q
        n_missing = n_qgrams - (prefix_sums[start + n_qgrams] - prefix_sums[start])
        min_edits = (n_missing + Q - 1) // Q
        within_budget = min_edits <= self._budgets[patterns][band]
        return band[within_budget], offset[within_budget], min_edits[within_budget]

    def _best_windows(
        self,
        codes: np.ndarray,
        slots: np.ndarray,
        text_starts: np.ndarray,
        patterns: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return the text id, pattern id and minimum edit distance of each pair that matches in these bands.

        Shifting a window by one character saves at most one edit, so each alignment also bounds its neighbours.
        A window is pruned only if its lower bound shows that it cannot improve on its pair's best distance.
        """
        band, offset, min_edits = self._full_windows(slots, patterns, diagonals)
        pattern_ids = patterns[band]
        diagonal = diagonals[band]
        # A band's upper edge may fall in the padding after the text, but never beyond it.
        midpoints = diagonal + offset + self._widths[pattern_ids] // 2 + self._band
        text_ids = (np.searchsorted(text_starts, midpoints, side="right") - 1).clip(0)
        _, first_idx, pair_ids = np.unique(
            (text_ids << 32) + pattern_ids, return_index=True, return_inverse=True
        )
        budgets = self._budgets[pattern_ids[first_idx]]
        best_edits = budgets + 1
        position = (band << 32) + offset
        for stride in STRIDES:
            candidates = np.flatnonzero(min_edits < best_edits[pair_ids])[::stride]
            for start in range(0, len(candidates), BAND_BATCH_SIZE):
                batch = candidates[start : start + BAND_BATCH_SIZE]
                min_edits[batch] = self._align(
                    codes, pattern_ids[batch], offset[batch], diagonal[batch]
                )
            np.minimum.at(best_edits, pair_ids[candidates], min_edits[candidates])
            min_edits = np.maximum.accumulate(min_edits + position) - position
            min_edits = (
                np.maximum.accumulate((min_edits - position)[::-1])[::-1] + position
            )
        return np.stack([text_ids[first_idx], pattern_ids[first_idx], best_edits])[
            :, best_edits <= budgets
        ]

    def _align(
        self,
        codes: np.ndarray,
        pattern_ids: np.ndarray,
        offset: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Compute the minimum edit distance between each full window and any substring within its band."""
        widths = self._widths[pattern_ids]
        steps = np.arange(self._band, dtype=np.int16)[:, None]
        rows = np.arange(widths.max() + self._band)[:, None] + offset
        text = codes.take(rows + diagonal, mode="clip")
        costs = np.zeros((self._band, len(pattern_ids)), np.int16)
        for row, expected in enumerate(
            self._codes.take(
                rows[: -self._band] + self._offsets[pattern_ids], mode="clip"
            )
        ):
            next_costs = costs + (text[row : row + self._band] != expected)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < widths, np.minimum.accumulate(next_costs - steps) + steps, costs
            )
        return costs.min(axis=0)


@cache
def _word_character_mask() -> np.ndarray:
    """Build a lookup table of whether each code point is a letter, a mark or a digit."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for run in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
        mask[run.start() : run.end()] = True
    return mask
