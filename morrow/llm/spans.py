"""Remove byte ranges from text columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, ifnull, lit

from morrow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_bytes,
    unpack_bytes,
)


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` with `spans` removed.

    Spans must be sorted and non-overlapping. Nulls are treated as empty.
    """
    return arrow_udf(_remove_spans_batch, "binary")(
        ifnull(text, lit("")).cast("binary"), spans
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = unpack_bytes(texts)
    span_offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    text_starts = offsets[offsets_to_segment_ids(span_offsets)]
    starts, ends = (
        text_starts + field.to_numpy() for field in spans.flatten().flatten()
    )
    run_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return pack_bytes(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
