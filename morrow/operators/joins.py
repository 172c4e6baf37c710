"""Skew-aware joins between a large table and a lookup table."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from morrow.session import task_count
from morrow.sources.workspace import checkpoint

BROADCAST_BYTES = 32 * 2**20
# Number of hot keys to salt per task. This limits any unsalted key to a fraction of a task's load.
_HOT_KEYS_PER_TASK = 4
_BYTES_PER_HASH = 16
# Maximum number of Bloom filter blocks. Each key sets one bit in every word of its block.
PREFILTER_RANGES = 2**20
_SIEVE_WORDS, _KEYS_PER_RANGE = 4, 16


class LookupTable:
    """A table with one row per key, checkpointed and sized once to choose a safe join strategy.

    Attributes:
        count: The number of keys.
        is_small: Whether the table is within `BROADCAST_BYTES`.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self.rows = checkpoint(df)
        self.key = list(key)
        row_bytes = octet_length(struct("*").cast("string")) + 8 * len(df.columns)
        self.count, total_bytes = self.rows.agg(count("*"), F.sum(row_bytes)).first()
        self.is_small = (total_bytes or 0) <= BROADCAST_BYTES

    @property
    def side(self) -> DataFrame:
        """The lookup rows, with a broadcast hint if small. Intended for joins without key skew."""
        return broadcast(self.rows) if self.is_small else self.rows

    def join(self, large_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `large_df` to the lookup; `how` is ``inner``, ``left`` or ``left_semi``.

        A small lookup is broadcast to avoid shuffling `large_df`. Otherwise both are shuffled, and
        the most frequent keys are salted to distribute their rows across all tasks.
        """
        if self.is_small:
            return large_df.join(broadcast(self.rows), self.key, how)
        key_hash = self._digest()
        num_tasks = task_count(large_df.sparkSession)
        key_counts = large_df.groupBy(key_hash).count().orderBy(desc("count"))
        is_hot_key = key_hash.isin(
            [value for value, _ in key_counts.take(_HOT_KEYS_PER_TASK * num_tasks)]
        )
        num_salts = when(is_hot_key, num_tasks).otherwise(1)
        replicated_df = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        salted_df = large_df.withColumn("_salt", spark_partition_id() % num_salts)
        return salted_df.join(
            replicated_df.hint("merge"), [*self.key, "_salt"], how
        ).drop("_salt")

    def narrow(self, large_df: DataFrame) -> DataFrame:
        """Filter `large_df` to the lookup's keys. Rare hash collisions may retain other rows.

        Only the key hashes are broadcast. If they exceed the broadcast limit, `large_df` is
        prefiltered with a Bloom filter and the remaining rows go through a salted semi-join.
        """
        if self.count * _BYTES_PER_HASH > BROADCAST_BYTES:
            candidates_df, _ = self.sift(large_df)
            return self.join(candidates_df, "left_semi").select(large_df.columns)
        key_hashes = broadcast(self.rows.select(self._digest().alias("_wanted")))
        return large_df.join(key_hashes, self._digest() == col("_wanted"), "left_semi")

    def sift(
        self, large_df: DataFrame, max_blocks: int = PREFILTER_RANGES
    ) -> tuple[DataFrame, DataFrame]:
        """Split `large_df` into possible key matches and definite non-matches, without shuffling it.

        The keys are broadcast as a split-block Bloom filter (Putze et al. 2007) using two bytes per
        key, with a false positive rate of about 0.3%. The filter is capped at `max_blocks`, beyond
        which the false positive rate rises. There are no false negatives.
        """
        key_hash = self._digest()
        num_blocks = min(max_blocks, 1 + self.count // _KEYS_PER_RANGE)
        block_index = pmod(shiftright(key_hash, 6 * _SIEVE_WORDS), lit(num_blocks))
        bit_positions = (
            shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_SIEVE_WORDS)
        )
        bit_masks = {
            f"_word_{n}": call_function(
                "shiftleft", lit(1).cast("bigint"), position.cast("int")
            )
            for n, position in enumerate(bit_positions)
        }
        words = (bit_or(mask).alias(word) for word, mask in bit_masks.items())
        bloom_filter = broadcast(
            self.rows.groupBy(block_index.alias("_range")).agg(*words)
        )
        bit_checks = (
            col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()
        )
        might_match = reduce(and_, bit_checks, block_index == col("_range"))
        return large_df.join(bloom_filter, might_match, "left_semi"), large_df.join(
            bloom_filter, might_match, "left_anti"
        )

    def _digest(self) -> Column:
        """Hash the join key, cast to the lookup's types so that both sides hash consistently."""
        schema = self.rows.schema
        return xxhash64(
            *(col(name).try_cast(schema[name].dataType) for name in self.key)
        )
