"""NumPy views of Arrow string and list arrays, and vectorized slice hashing."""

import hashlib

import numpy as np
import pyarrow as pa

from morrow.functions.hashing import GOLDEN_GAMMA, mix64

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SLICE_BYTES = 512


def unpack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `unpack_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of `lists`, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length `fields`."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the id of the segment containing each of `positions`."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `keys`."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of `data`, vectorized over slices in 8-byte chunks."""
    chunks = sliding_uint64_view(data)
    hashes = (lengths.astype(np.uint64) + np.uint64(seed << 32)) * GOLDEN_GAMMA
    for index in np.flatnonzero(lengths > _LONG_SLICE_BYTES):
        digest = hashlib.blake2b(data[starts[index] :][: lengths[index]], digest_size=8)
        hashes[index] ^= np.uint64(int.from_bytes(digest.digest()))

    active = np.flatnonzero(lengths <= _LONG_SLICE_BYTES)
    positions = starts[active]
    remaining = lengths[active]
    while len(active):
        hashes[active] = mix64(
            hashes[active]
            ^ (chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        )
        unfinished = np.flatnonzero(remaining > 8)
        active = active[unfinished]
        positions = positions[unfinished] + 8
        remaining = remaining[unfinished] - 8
    return hashes


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their leading bits that rejects most misses."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable")
        self.sorted = hashes[self.order]
        prefix_bits = min(len(hashes).bit_length() + 6, 25)
        self.shift = np.uint64(64 - prefix_bits)
        self.occupied = np.zeros(2**prefix_bits, bool)
        self.occupied[self.sorted >> self.shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of probe indices and original hash indices."""
        candidates = np.flatnonzero(
            self.occupied[(probes >> self.shift).view(np.int64)]
        )
        match_starts = np.searchsorted(self.sorted, probes[candidates])
        counts = (
            np.searchsorted(self.sorted, probes[candidates], side="right")
            - match_starts
        )
        return (
            np.repeat(candidates, counts),
            self.order[concat_ranges(match_starts, counts)],
        )
