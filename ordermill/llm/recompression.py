"""Recompression of word sequences, used to select an anchor symbol for every window.

Rounds alternate between compressing runs of one symbol and pairs of a left and a right symbol
(Jez, "Recompression: a simple and powerful technique for word equations", 2016). A symbol's
``name`` is a hash of the symbols it replaces, and its side is a hash of its name and the round.
Tasks therefore agree on names without a shared dictionary, and all rounds run in one Spark stage.

Each symbol also tracks its *context*: the range of words inspected to build it. A symbol whose
context lies inside a window is *interior* to it, and is produced wherever that window occurs,
regardless of the surrounding text. Identical windows therefore share the same highest-priority
interior symbol, their *anchor*.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import run_starts, mix64

_ROUNDS = 8
_WINDOWS_PER_BATCH = 1 << 18
_RUN_SEED, _PAIR_SEED = np.uint64(1), np.uint64(2)


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each covering ``length`` words with context ``[low, high)``."""

    name: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))


def find_window_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's id and hash for the window starting at each word position.

    Long symbols are preferred because they rarely match by chance. Adjacent windows usually
    share an anchor. An anchor depends only on its window's contents, so texts can be
    concatenated, and very long inputs are processed in overlapping batches.
    """
    anchor_ids = np.empty(len(word_hashes), np.int64)
    anchor_hashes = np.empty_like(word_hashes)
    for batch_index, start in enumerate(range(0, len(word_hashes), _WINDOWS_PER_BATCH)):
        stop = start + _WINDOWS_PER_BATCH
        symbol_ids, symbol_hashes = _find_batch_anchors(
            word_hashes[start : stop + window - 1], window
        )
        anchor_ids[start:stop] = symbol_ids[:_WINDOWS_PER_BATCH] + (batch_index << 32)
        anchor_hashes[start:stop] = symbol_hashes[:_WINDOWS_PER_BATCH]
    return anchor_ids, anchor_hashes


def _find_batch_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    target_length = min(max(window // 4, 2), 15)
    levels = [
        level.take(np.flatnonzero(level.high - level.low <= window))
        for level in _iter_levels(word_hashes, target_length)
    ]
    symbols = Symbols(*map(np.concatenate, zip(*levels)))
    # Rank by length, then hash, then creation index. The index also identifies the selected symbol.
    priorities = (
        np.minimum(symbols.length, target_length).astype(np.uint64) << 60
        | symbols.name >> 36 << 32
        | np.arange(len(symbols.name), dtype=np.uint64)
    )
    best = _max_over_covering_ranges(
        np.maximum(symbols.high - window, 0), symbols.low, priorities, len(word_hashes)
    )
    anchor_ids = best.astype(np.uint32).astype(np.int64)
    return anchor_ids, symbols.name[anchor_ids]


def _iter_levels(word_hashes: np.ndarray, target_length: int) -> Iterator[Symbols]:
    """Yield the single-word symbols, then the new symbols from each compression step."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    yield symbols
    for round_index in range(_ROUNDS if len(word_hashes) else 0):
        symbols, new_indices = _compress_runs(symbols, word_hashes)
        yield symbols.take(new_indices)
        symbols, new_indices = _compress_pairs(
            symbols, round_index, target_length, len(word_hashes)
        )
        yield symbols.take(new_indices)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Collapse each maximal run of equal symbols into one. Also return the new symbols' indices."""
    run_offsets = run_starts(symbols.name)
    run_lengths = np.diff(run_offsets, append=len(symbols.name)).astype(np.int32)
    runs = Symbols(
        symbols.name[run_offsets],
        symbols.length[run_offsets] * run_lengths,
        np.minimum.reduceat(symbols.low, run_offsets),
        np.maximum.reduceat(symbols.high, run_offsets),
    )
    # One word of context on each side usually determines the run boundary. If it is ambiguous,
    # include the adjacent symbol's full context.
    ends = np.cumsum(runs.length, dtype=np.int32)
    starts = ends - runs.length
    np.minimum(runs.low, starts - 1, out=runs.low)
    np.maximum(runs.high, ends + 1, out=runs.high)
    first_word = word_hashes[starts]
    last_word = word_hashes[ends - 1]
    ambiguous_left = np.flatnonzero(last_word[:-1] == last_word[1:]) + 1
    ambiguous_right = np.flatnonzero(first_word[:-1] == first_word[1:])
    _extend_reach(runs, ambiguous_left, symbols, run_offsets[ambiguous_left] - 1)
    _extend_reach(runs, ambiguous_right, symbols, run_offsets[ambiguous_right + 1])

    new_indices = np.flatnonzero(run_lengths > 1)
    runs.name[new_indices] = _hash_pair(
        runs.name[new_indices], run_lengths[new_indices].astype(np.uint64), _RUN_SEED
    )
    return runs, new_indices


def _compress_pairs(
    symbols: Symbols, round_index: int, target_length: int, word_count: int
) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs, skipping symbols of ``target_length`` or more words."""
    is_short = symbols.length < target_length
    is_left = (mix64(symbols.name + np.uint64(round_index)) >> 63).astype(
        bool
    ) & is_short
    is_right = is_short & ~is_left
    # The merge decision depends on the potential partner, so add its context even without a merge.
    result = Symbols(*(field.copy() for field in symbols))
    left_indices = np.flatnonzero(is_left[:-1])
    right_indices = np.flatnonzero(is_right[1:]) + 1
    _extend_reach(result, left_indices, symbols, left_indices + 1)
    _extend_reach(result, right_indices, symbols, right_indices - 1)
    result.low[0], result.high[-1] = -1, word_count + 1

    pair_starts = np.flatnonzero(is_left[:-1] & is_right[1:])
    result.name[pair_starts] = _hash_pair(
        symbols.name[pair_starts], symbols.name[pair_starts + 1], _PAIR_SEED
    )
    result.length[pair_starts] += symbols.length[pair_starts + 1]
    remaining = np.delete(np.arange(len(is_left)), pair_starts + 1)
    return result.take(remaining), pair_starts - np.arange(len(pair_starts))


def _hash_pair(first: np.ndarray, second: np.ndarray, seed: np.uint64) -> np.ndarray:
    return mix64(mix64(first ^ seed) + second)


def _extend_reach(
    symbols: Symbols, indices: np.ndarray, others: Symbols, other_indices: np.ndarray
) -> None:
    """Extend the context of the selected ``symbols`` in place to cover that of the paired ``others``."""
    symbols.low[indices] = np.minimum(symbols.low[indices], others.low[other_indices])
    symbols.high[indices] = np.maximum(
        symbols.high[indices], others.high[other_indices]
    )


def _max_over_covering_ranges(
    first: np.ndarray, last: np.ndarray, priorities: np.ndarray, size: int
) -> np.ndarray:
    """Return each position's highest priority among the ranges ``[first, last]`` that cover it.

    Uses a reverse sparse table: each range is split into two overlapping power-of-two ranges,
    which are repeatedly halved down to single positions.
    """
    best = np.zeros(size, np.uint64)
    widths = last - first + 1
    for power in reversed(range(int(widths.max(initial=0)).bit_length())):
        width = 1 << power
        best[width:] = np.maximum(best[width:], best[:-width])
        range_indices = np.flatnonzero(widths >> power == 1)
        np.maximum.at(best, first[range_indices], priorities[range_indices])
        np.maximum.at(best, last[range_indices] - width + 1, priorities[range_indices])
    return best
