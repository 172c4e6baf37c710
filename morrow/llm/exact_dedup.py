"""Exact deduplication by tree-merging sorted digest runs, using only built-in Spark expressions.

Each input partition produces an initial *run* of SHA-256 digests. Every round shuffles and merges
`fan_in` adjacent runs into one, as in a binomial tree, keeping only the first ID and the count for
each digest. This limits a digest to `fan_in` entries per merge, regardless of how many duplicates
exist. Runs are partitioned by digest, so no single task has to hold an entire run.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    lower,
    raise_error,
    sha2,
    spark_partition_id,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from morrow.llm.corpus import Corpus, materialize_for_join, stage_to_parquet

type Keep = Literal["smallest", "largest"]

_COLLISION_MESSAGE = "different texts have the same digest"


def find_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = 16
) -> DataFrame:
    """Group documents whose texts are identical after lowercasing A-Z.

    Returns one row per document: ``doc_id``, ``keep_id`` (the ID of the retained row),
    ``group_size``, ``kept`` and ``text_sha256`` (the digest of the lowercased text).

    Exactly one row per group is kept, even if that row is repeated: the one with the smallest or
    largest ID, depending on `keep`. A null ID is kept only if the group has no non-null IDs. Null
    and empty texts form one group. A hash collision fails the job instead of merging distinct texts.
    """
    groups = _group_duplicates(_build_corpus(docs, keep), fan_in)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = 16
) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, preserving all input columns."""
    corpus = _build_corpus(docs, keep)
    return corpus.without(_group_duplicates(corpus, fan_in).filter(~col("kept")))


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge `runs` runs of ``run, digest, witness, first, size`` rows into one entry per digest.

    ``first`` is a struct, which makes Spark use sort-based aggregation instead of hash aggregation.
    Every merge detects collisions by checking that ``witness``, a secondary hash, is the same for
    all entries with the same digest.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    verified_hash = when(F.min("witness") == F.max("witness"), F.min("witness"))
    while True:
        target_run = floor(col("run") / fan_in).alias("run")
        entries = entries.groupBy(target_run, "digest").agg(
            verified_hash.otherwise(raise_error(_COLLISION_MESSAGE)).alias("witness"),
            F.min("first").alias("first"),
            F.sum("size").alias("size"),
        )
        runs = -(-runs // fan_in)
        if runs <= 1:
            return entries.drop("run")


def _build_corpus(docs: DataFrame, keep: Keep) -> Corpus:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    return Corpus(docs, largest_first=keep == "largest")


def _group_duplicates(corpus: Corpus, fan_in: int) -> DataFrame:
    normalized = corpus.rows.select("row", "doc_id", _lowercase_text().alias("text"))
    digests = normalized.select(
        "row",
        "doc_id",
        spark_partition_id().alias("run"),
        _digest(col("text")).alias("digest"),
        xxhash64("text").alias("witness"),
    )
    digests = stage_to_parquet(digests, "digests")
    num_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    entries = digests.withColumns({"first": struct("row", "doc_id"), "size": lit(1)})
    duplicate_groups = stage_to_parquet(
        merge_runs(entries, num_runs, fan_in).filter(col("size") > 1), "copies"
    )

    group_members = digests.join(duplicate_groups, "digest").select(
        "row", col("first.row").alias("group")
    )
    _verify_no_collisions(corpus, materialize_for_join(group_members))
    canonical = coalesce("first", struct("row", "doc_id"))
    return digests.join(duplicate_groups, "digest", "left").select(
        "row",
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (canonical["row"] == col("row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _verify_no_collisions(corpus: Corpus, group_members: DataFrame) -> None:
    """Verify that the lowercased texts in each group are byte-identical.

    Partial aggregation deduplicates the texts within each partition before they are shuffled.
    """
    texts = (
        corpus.rows.join(group_members, "row")
        .select("group", _lowercase_text())
        .distinct()
    )
    if not texts.groupBy("group").count().filter(col("count") > 1).isEmpty():
        raise RuntimeError(_COLLISION_MESSAGE)


def _lowercase_text() -> Column:
    return translate("text", string.ascii_uppercase, string.ascii_lowercase)


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))
