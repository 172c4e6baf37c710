"""Vectorized SuperMinHash signatures (Ertl, 2017) for batches of sets."""

import numpy as np

from morrow.functions.hashing import GOLDEN_GAMMA, mix64
from morrow.llm.arrays import offsets_to_segment_ids

EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 48


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of `size` slots for each set of 64-bit `elements`.

    Each element seeds its own random permutation of the slots and generates the candidate value
    ``rank + fraction`` for the slot at each rank. A slot stores its minimum candidate, or
    `EMPTY_SLOT` if the set is empty. The probability that two sets match in a slot equals their
    Jaccard similarity. Because an element's ranks form a permutation, the slots are negatively
    correlated, so the estimate has lower variance than with independent hashes.

    All elements are processed one rank at a time. A set stops early once all its slots are filled,
    since later ranks cannot lower a minimum, so a large set needs only one candidate per element.
    """
    signatures = np.full((len(offsets) - 1, size), EMPTY_SLOT)
    set_ids = offsets_to_segment_ids(offsets)
    perm_offsets = np.zeros(len(elements), int)
    permutations = np.arange(size, dtype=np.min_scalar_type(size))
    for rank in range(size):
        elements = elements + GOLDEN_GAMMA
        random_bits = mix64(elements)
        swap_idx = rank + (
            (random_bits & np.uint64(2**32 - 1)).view(np.int64) * (size - rank) >> 32
        )
        candidates = np.uint64(rank << _FRACTION_BITS) | random_bits >> np.uint64(
            64 - _FRACTION_BITS
        )
        np.minimum.at(
            signatures.ravel(),
            set_ids * size + permutations[perm_offsets + swap_idx],
            candidates,
        )

        active_idx = np.flatnonzero((signatures.max(axis=1) == EMPTY_SLOT)[set_ids])
        if not len(active_idx):
            break
        elements, set_ids, perm_offsets, swap_idx = (
            x[active_idx] for x in (elements, set_ids, perm_offsets, swap_idx)
        )
        if rank == 0:
            # Only elements that are still active need their own permutation.
            perm_offsets, permutations = np.arange(len(active_idx)) * size, np.tile(
                permutations, len(active_idx)
            )
        permutations[perm_offsets + swap_idx] = permutations[perm_offsets + rank]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and hash each band with its index."""
    keys = mix64(np.arange(n_bands, dtype=np.uint64) + GOLDEN_GAMMA)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys ^ values)
    return keys
