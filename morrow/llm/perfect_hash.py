"""A minimal perfect hash function over 64-bit keys (Limasset et al., 2017)."""

import numpy as np

from morrow.functions.hashing import GOLDEN_GAMMA, mix64


class MinimalPerfectHash:
    """Map n distinct keys one-to-one onto 0 to n - 1. Unknown keys also map into this range.

    Each level hashes the remaining keys into a table. Keys without a collision are assigned a slot,
    and colliding keys move to the next level. A key's index is the rank of its slot among all
    assigned slots.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys must be distinct")
        self._levels = []
        num_assigned = 0
        while len(keys):
            keys = mix64(keys + GOLDEN_GAMMA)
            slots = _slot_indices(keys, 3 * len(keys))
            is_singleton = np.bincount(slots, minlength=3 * len(keys)) == 1
            self._levels.append(
                np.where(
                    is_singleton, num_assigned + np.cumsum(is_singleton) - 1, -1
                ).astype(np.int32)
            )
            num_assigned += np.count_nonzero(is_singleton)
            keys = keys[~is_singleton[slots]]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        for rank_table in self._levels:
            keys = mix64(keys + GOLDEN_GAMMA)
            ranks = rank_table[_slot_indices(keys, len(rank_table))]
            indices[pending[ranks >= 0]] = ranks[ranks >= 0]
            pending = pending[ranks < 0]
            keys = keys[ranks < 0]
        return indices


def _slot_indices(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys % np.uint64(size)).view(np.int64)
