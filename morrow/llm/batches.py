"""Pass rows to Python workers in size-bounded Arrow batches.

Vectorized code needs tens of bytes of working memory per byte of text, so batches are split into
*slabs*: about a megabyte of complete documents, or a single longer document.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from morrow.llm.arrays import lengths_to_offsets, find_run_starts
from morrow.llm.corpus import text_or_empty

SLAB_BYTES = 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to a few slabs, unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * SLAB_BYTES)


def per_text(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], schema: str
) -> Column:
    """Apply `function` as an Arrow UDF to slabs of valid UTF-8, returning one value per text."""
    limit_arrow_batch_size(spark)

    @arrow_udf(schema)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[slab_slice]) for slab_slice in _split_into_slabs(texts)]
        )

    # Mark as nondeterministic, or Spark may inline the UDF into filters and projections and
    # evaluate it more than once.
    return apply.asNondeterministic()(make_valid_utf8(text_or_empty()))


def map_slabs(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.Array], schema: str
) -> DataFrame:
    """Apply `function` to each slab of `rows`; it must return its rows as a struct array."""
    return map_partition_slabs(rows, partial(map, function), schema)


def map_partition_slabs(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Array]],
    schema: str,
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Apply `function` to each partition's slab iterator; it must yield rows as struct arrays."""
    limit_arrow_batch_size(rows.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slabs = (
            batch[slab_slice]
            for batch in batches
            for slab_slice in _split_into_slabs(batch["text"], slab_bytes)
        )
        return map(pa.RecordBatch.from_struct_array, function(slabs))

    return rows.mapInArrow(apply, schema)


def per_groups(
    rows: DataFrame,
    key: list[str],
    function: Callable[[pa.RecordBatch], pa.Array],
    schema: str,
) -> DataFrame:
    """Apply `function` to batches of complete groups, sorted by the numeric `key` columns.

    Unlike a grouped map, this amortizes the call overhead across many small groups. The caller
    must ensure that no group is large.
    """
    limit_arrow_batch_size(rows.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            yield pa.RecordBatch.from_struct_array(function(batch))

    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(apply, schema)


def _split_into_slabs(texts: pa.Array, slab_bytes: int = SLAB_BYTES) -> list[slice]:
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [0, *find_run_starts(starts // slab_bytes)[1:], len(texts)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: list[str]
) -> Iterator[pa.RecordBatch]:
    buffered = None
    for batch in batches:
        if buffered is not None:
            last_group_start = find_run_starts(
                *(buffered[name].to_numpy() for name in key)
            )[-1]
            if last_group_start:
                yield buffered[:last_group_start]
            batch = pa.concat_batches([buffered[last_group_start:], batch])
        buffered = batch
    if buffered is not None:
        yield buffered
