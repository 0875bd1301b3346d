"""Bit-sliced Hamming distances between 64-bit values, computed 64 values at a time.

Values are stored transposed: a *block* of 64 values becomes 64 machine words, one per bit plane,
in which each value occupies one bit position, its *lane*. The distance counters between a probe
and a block are also bit-sliced, and carry-save adders process two planes per step. The counters
are initialised to overflow exactly when a distance exceeds the radius, and a block is pruned once
all its lanes have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ordermill.llm.arrays import slice_by_cost, spans

BITS = _LANES = 64
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8
_LOW_LANE_MASKS = np.array([(1 << lane) - 1 for lane in range(_LANES + 1)], np.uint64)


def find_hamming_pairs(
    values: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Find the index pairs ``i < j < ends[i]`` whose values differ in at most ``radius`` bits.

    Yields batches of bounded size, each with a row of ``i`` indices and a row of ``j`` indices.
    """
    planes = _bit_planes(values)
    indices = np.arange(len(values))
    first_block = (indices + 1) // _LANES
    block_counts = np.where(
        ends > indices + 1, (ends - 1) // _LANES - first_block + 1, 0
    )
    for batch in slice_by_cost(block_counts, _BLOCKS_PER_BATCH):
        probe = np.repeat(indices[batch], block_counts[batch])
        block = spans(first_block[batch], block_counts[batch])
        lane_masks = _low_lane_mask(ends[probe], block) & ~_low_lane_mask(
            probe + 1, block
        )
        matched, lane_masks = _find_lanes_within_radius(
            radius, planes, values[probe], block, lane_masks
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield np.stack([probe[matched][row], block[matched][row] * _LANES + lane])


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of bits, least significant bit first."""
    as_bytes = values.view(np.uint8).reshape(-1, values.itemsize)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        np.uint64
    )


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into bit planes, with one row per bit and one word per block."""
    return pack_bits(unpack_bits(np.pad(values, (0, -len(values) % _LANES))).T)


def _low_lane_mask(end_index: np.ndarray, block: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(end_index - block * _LANES, 0, _LANES)]


def _find_lanes_within_radius(
    radius: int,
    planes: np.ndarray,
    probes: np.ndarray,
    block: np.ndarray,
    lane_masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of probes with a candidate lane within ``radius``, and masks of those lanes."""
    counter_bits = max(radius.bit_length(), 1)
    initial_counts = np.full(len(probes), (1 << counter_bits) - 1 - radius, np.uint64)
    counters = np.stack(
        [_broadcast_bit(initial_counts, bit) for bit in range(counter_bits)]
    )
    active_indices = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        even_diff = planes[plane][block] ^ _broadcast_bit(probes, plane)
        odd_diff = planes[plane + 1][block] ^ _broadcast_bit(probes, plane + 1)
        carry = (even_diff & odd_diff) | ((even_diff ^ odd_diff) & counters[0])
        counters[0] ^= even_diff ^ odd_diff
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(lane_masks)
            active_indices = active_indices[remaining]
            probes = probes[remaining]
            block = block[remaining]
            lane_masks = lane_masks[remaining]
            counters = counters[:, remaining]
    return active_indices, lane_masks


def _broadcast_bit(values: np.ndarray, bit: int) -> np.ndarray:
    return -((values >> bit) & 1)
