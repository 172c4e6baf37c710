"""Convert numeric data between Spark rows and the NumPy arrays used inside tasks."""

import io
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import xxhash64

from morrow.functions.numeric import feature_vector
from morrow.session import task_count

_CLAMP_SQL = "greatest(-1e30, least(nvl(nanvl({x}, 0), 0), 1e30))"
_QUANTIZE_SQL = f"float(rint({_CLAMP_SQL} * {2**20}) / {2**20})"


def build_training_vector(features: Sequence[str]) -> Column:
    """Build a float32 feature vector, imputing missing values with 0 (the person's own mean).

    Values are quantized because the low-order bits of a distributed sum depend on partitioning,
    which should not affect the fitted model.
    """
    return feature_vector(features, "float", _QUANTIZE_SQL)


def group_by_person(df: DataFrame) -> GroupedData:
    """Group by id and its hash (``lot``), spreading even small groups across all tasks."""
    # The input may already be partitioned by id and coalesced into a few partitions based on size.
    # Repartitioning on the same key would be optimized away, so use a hash of the id instead.
    with_hash = df.withColumn("lot", xxhash64("id"))
    return with_hash.repartition(task_count(df.sparkSession), "lot").groupBy(
        "lot", "id"
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Convert rows to dicts one at a time, since they hold large packed values."""
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rechunk `batches` into tables of `size` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            table = pa.Table.from_batches(buffer)
            yield table[:size]
            buffer = table[size:].to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of arrays of length `width` to a matrix. Null elements become NaN."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), width)
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of arrays."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays of any shape and numeric dtype into one binary value."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    buffer, arrays = io.BytesIO(packed), []
    while buffer.tell() < len(packed):
        arrays.append(np.load(buffer))
    return arrays


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize with `pack_arrays` and compress with zstd, for shuffling low-cardinality arrays."""
    packed = pack_arrays(*arrays)
    return len(packed).to_bytes(8) + pa.compress(packed, "zstd", asbytes=True)


def expand_arrays(compressed: bytes) -> list[np.ndarray]:
    size = int.from_bytes(compressed[:8])
    return unpack_arrays(pa.decompress(compressed[8:], size, "zstd", asbytes=True))


def encode_byte_planes(*arrays: np.ndarray) -> list[np.ndarray]:
    """Split small-integer or low-cardinality float columns into byte planes that compress well.

    Floats are dictionary-encoded first. Each byte position of the integers is then stored as a
    separate plane in column-major order. The encoding is lossless; see `decode_byte_planes`.
    """
    parts = []
    for array in arrays:
        codes, dictionary = array.T.ravel().view(f"u{array.itemsize}"), np.zeros(
            0, array.dtype
        )
        if array.dtype.kind == "f":
            encoded = pa.array(codes).dictionary_encode()
            (
                codes,
                dictionary,
            ) = encoded.indices.to_numpy(), encoded.dictionary.to_numpy().view(
                array.dtype
            )
        shifts = range(0, int(codes.max(initial=1)).bit_length(), 8)
        planes = np.array([(codes >> shift).astype(np.uint8) for shift in shifts])
        parts += [planes.reshape(len(shifts), *array.T.shape), dictionary]
    return parts


def decode_byte_planes(parts: Sequence[np.ndarray]) -> list[np.ndarray]:
    arrays = []
    for planes, dictionary in zip(parts[::2], parts[1::2], strict=True):
        codes = planes[-1].astype(f"u{dictionary.itemsize}")
        for plane in planes[-2::-1]:
            codes <<= 8
            codes |= plane
        columns = (
            dictionary.take(codes)
            if dictionary.dtype.kind == "f"
            else codes.view(dictionary.dtype)
        )
        arrays.append(np.ascontiguousarray(columns.T))
    return arrays
