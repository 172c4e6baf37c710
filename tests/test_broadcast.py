"""Tests that broadcast serialization preserves arrays of any memory layout."""

import pickle

import numpy as np
import pyarrow as pa

from morrow.session import _PortablePickleWrapper


def test_pickle_round_trip_preserves_array_values_and_writeable_flag():
    matrix = np.arange(12.0).reshape(3, 4)
    texts = pa.array(["a", None, ""])
    arrays = [
        matrix,
        matrix.T,
        matrix[:, ::2],
        matrix[:0],
        np.frombuffer(b"abc", np.uint8),
    ]
    restored_arrays, restored_texts = pickle.loads(
        pickle.dumps(_PortablePickleWrapper((arrays, texts)), protocol=5)
    )
    assert restored_texts == texts
    for original, restored in zip(arrays, restored_arrays, strict=True):
        assert (
            np.array_equal(original, restored)
            and original.flags.writeable == restored.flags.writeable
        )
