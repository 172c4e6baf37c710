"""Propagate names detected in any document to their other occurrences across the corpus.

A capitalised word matches if it is a known name that is usually capitalised in the corpus. A name
that is also a common word, such as "Stone", matches only when adjacent to another known name. Words
are compared by keyed hashes.
"""

import hmac
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from morrow.functions.hashing import mix64
from morrow.llm.arrays import hash_slices, make_struct_array, unpack_bytes
from morrow.llm.batches import map_slabs
from morrow.llm.corpus import stage_to_parquet
from morrow.llm.entities import NamePart
from morrow.llm.words import PUNCTUATION, TokenizedTexts
from morrow.operators.joins import LookupTable
from morrow.session import broadcast

# Fixed size of the hash prefilter that drops most non-name words before the join with the names.
_PREFILTER_SLOTS = 2**22


def keyed_word_hashes(key: bytes, words: pa.Array) -> np.ndarray:
    """Return a case-insensitive keyed hash of each word."""
    data, offsets = unpack_bytes(pc.utf8_lower(words))
    return _apply_hash_key(key, hash_slices(data, offsets[:-1], np.diff(offsets)))


def with_known_names(mentions: DataFrame, texts: DataFrame, key: bytes) -> DataFrame:
    """Return ``row, start, end, kind, entity`` for `mentions` and other occurrences of their names.

    Name mentions must have their `keyed_word_hashes` in ``word``. A word that is both a given and a
    family name is treated as a family name. Overlaps resolve to the earliest, then longest mention.
    """
    columns = ["row", "start", "end", "kind", "entity"]
    entity = struct("kind", "entity")
    names = (
        mentions.filter(isnotnull("word"))
        .groupBy("word")
        .agg(F.min(entity).alias("name"))
    )
    names = LookupTable(names.select("word", "name.*"), ["word"])
    if not names.count:
        return mentions.select(columns)
    slots = names.rows.select(pmod("word", lit(_PREFILTER_SLOTS))).distinct().toArrow()
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[slots[0].to_numpy()] = True
    find_candidates = partial(
        _find_name_candidates, key, broadcast(texts.sparkSession, prefilter)
    )
    candidates = map_slabs(
        texts,
        find_candidates,
        "word bigint, row bigint, start bigint, end bigint, uses bigint",
    )
    candidates = stage_to_parquet(names.join(candidates), "sightings")

    is_proper = (2 * count("row") > zeroifnull(F.sum("uses"))).alias("is_proper")
    matches = LookupTable(candidates.groupBy("word").agg(is_proper), ["word"]).join(
        candidates.dropna(subset="row")
    )
    start = col("start")
    end = col("end")
    window = Window.partitionBy("row").orderBy("start")
    is_adjacent = (lag(end).over(window) == start - 1) | (
        lead(start).over(window) == end + 1
    )
    propagated = matches.withColumn("is_other", col("is_proper") | is_adjacent).filter(
        "is_other"
    )

    combined = mentions.unionByName(propagated, allowMissingColumns=True)
    overlap_window = window.orderBy(start, end.desc(), "is_other")
    max_prev_end = F.max(end).over(
        overlap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint = combined.withColumn("reached", zeroifnull(max_prev_end)).filter(
        start >= col("reached")
    )
    return disjoint.select(columns)


def _find_name_candidates(
    key: bytes, sieve: Broadcast, documents: pa.RecordBatch
) -> pa.Array:
    """Return capitalised spans and total counts (``uses``) of the words that pass the prefilter."""
    texts = documents["text"]
    name_pattern = regex.compile(rf"\b{NamePart.ANY_CASE}")
    matches_by_text = [list(name_pattern.finditer(text)) for text in texts.to_pylist()]
    matches = [match for text_matches in matches_by_text for match in text_matches]
    hashes = keyed_word_hashes(
        key, pa.array([match[0] for match in matches], pa.string())
    )
    hits = np.flatnonzero(sieve.value[hashes % _PREFILTER_SLOTS])
    starts, ends = np.int64([matches[n].span() for n in hits]).reshape(-1, 2).T
    rows = documents["row"].to_numpy().repeat(list(map(len, matches_by_text)))[hits]
    spans = pa.table({"word": hashes[hits], "row": rows, "start": starts, "end": ends})

    all_hashes = _apply_hash_key(
        key, TokenizedTexts(pc.utf8_lower(texts), PUNCTUATION).hashes
    )
    counts = np.unique(
        all_hashes[sieve.value[all_hashes % _PREFILTER_SLOTS]], return_counts=True
    )
    word_counts = pa.table(list(counts), ["word", "uses"])
    combined = pa.concat_tables([spans, word_counts], promote_options="default")
    return make_struct_array(
        **{name: combined[name].combine_chunks() for name in combined.column_names}
    )


def _apply_hash_key(key: bytes, hashes: np.ndarray) -> np.ndarray:
    for salt in np.frombuffer(hmac.digest(key, b"word", "sha256"), np.uint64, count=2):
        hashes = mix64(hashes ^ salt)
    return hashes.view(np.int64)
