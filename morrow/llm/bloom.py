"""Bit-sliced Bloom signatures for testing membership in many sets at once (Goodwin et al., 2017).

Each set has a Bloom filter, its *signature*. Signatures are stored transposed: a *slice* holds the
same bit of every signature, so a bitwise AND of a few slices finds the sets that may contain a key.
Sets of similar size share a filter width, so large sets do not saturate their filters and small
sets do not waste space.
"""

from typing import NamedTuple, Self

import numpy as np

from morrow.functions.hashing import GOLDEN_GAMMA, mix64
from morrow.llm.arrays import lengths_to_offsets, concat_ranges

# These settings give a false positive rate of at most about 3%.
BITS_PER_KEY, PROBES = 8, 3


class BitSlicedSignatures(NamedTuple):
    """One bit matrix per filter width (`shelves`) and each set's column across them (`columns`)."""

    columns: np.ndarray
    shelves: list[np.ndarray]

    @classmethod
    def build(cls, keys: np.ndarray, sizes: np.ndarray) -> Self:
        """Build signatures for non-empty sets from their `sizes` and concatenated 64-bit `keys`."""
        widths = 2 ** np.ceil(np.log2(BITS_PER_KEY * sizes)).astype(np.int64)
        offsets = lengths_to_offsets(sizes)
        columns = np.zeros(len(sizes), np.int32)
        matrices = []
        for width in np.unique(widths):
            set_ids = np.flatnonzero(widths == width)
            local_columns = np.arange(len(set_ids))
            bit_positions = _probe_hashes(
                keys[concat_ranges(offsets[set_ids], sizes[set_ids])]
            ) & (width - 1)
            bits = np.zeros((width, len(set_ids)), bool)
            bits.ravel()[
                bit_positions * len(set_ids) + local_columns.repeat(sizes[set_ids])
            ] = True
            columns[set_ids] = local_columns + 8 * sum(
                matrix.shape[1] for matrix in matrices
            )
            matrices.append(np.packbits(bits, axis=1))
        return cls(columns, matrices)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a packed bitmap of candidate set columns per key, with no false negatives."""
        probes = _probe_hashes(keys)
        slices = [
            matrix.take(probes & (len(matrix) - 1), axis=0) for matrix in self.shelves
        ]
        return np.bitwise_and.reduce(np.concatenate(slices, axis=-1))


def _probe_hashes(keys: np.ndarray) -> np.ndarray:
    salts = GOLDEN_GAMMA * np.arange(1, PROBES + 1, dtype=np.uint64)
    return mix64(np.bitwise_xor.outer(salts, keys)).view(np.int64)
