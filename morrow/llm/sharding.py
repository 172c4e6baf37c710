"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in expressions.

A key's shard depends only on the key and the number of shards. When shards are added, only the
rows assigned to the new shards move; no row moves between existing shards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from morrow.llm.positions import with_group_positions
from morrow.sources.tables import write_parquet

# The multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key needs about ln(num_shards) jumps; the probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128
_LOW_32_MASK = 2**32 - 1


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Return the jump consistent hash bucket for a 64-bit `seed`, from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")

    def jump(state: Column, _: Column) -> Column:
        high, low = _lcg_step(state["high"], state["low"])
        jump_factor = lit(float(2**31)) / (shiftright(high, 1) + 1)
        next_state = _jump_state(
            high, low, state["target"], floor((state["target"] + 1) * jump_factor)
        )
        return when(state["target"] < num_shards, next_state).otherwise(state)

    zero = lit(0).cast("bigint")
    initial_state = _jump_state(
        shiftrightunsigned(seed, 32), seed.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    steps = array_repeat(lit(0), min(num_shards, _MAX_JUMPS))
    return aggregate(
        steps, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type, hashed as a string. Null keys share one shard."""
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its consecutive, zero-based ``slot`` in it, ordered by key.

    Rows with duplicate or null keys share a shard but get distinct slots. Input columns named
    ``shard`` or ``slot`` are replaced. No task has to hold a whole shard. `df` is read twice, for
    sampling and then for sorting, so it should be cheap to read.
    """
    keyed_df = df.drop("shard", "slot").select(
        struct("*").alias("original"),
        shard_for_key(col(key_col), num_shards).alias("shard"),
        col(key_col).alias("key"),
    )
    indexed_df = with_group_positions(keyed_df, "shard", "key")
    return indexed_df.select("original.*", "shard", col("position").alias("slot"))


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to `new_num_shards`, with their new ``shard``."""
    if new_num_shards < num_shards:
        raise ValueError("shards can only be appended")
    return df.withColumn("shard", shard_for_key(col(key_col), new_num_shards)).filter(
        col("shard") >= num_shards
    )


def write_shards(
    df: DataFrame, output: str, num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to the new directory `output` and return the dataset.

    Large shards are written as multiple files by multiple tasks.
    """
    sharded_df = df.withColumn("shard", shard_for_key(col(key_col), num_shards))
    return write_parquet(sharded_df.hint("rebalance", "shard"), output, "shard")


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``x * LCG_MULTIPLIER + 1`` modulo 2**64 on the 32-bit halves of x.

    Spark raises on integer overflow, so the multiplier is split into two signed halves to keep
    every product below 2**63.
    """
    multiplier_high = (LCG_MULTIPLIER + 2**31) >> 32
    multiplier_low = LCG_MULTIPLIER - (multiplier_high << 32)
    low_product = low * multiplier_low + 1
    cross_terms = (high * multiplier_low).bitwiseAND(_LOW_32_MASK) + (
        low * multiplier_high
    ).bitwiseAND(_LOW_32_MASK)
    return (cross_terms + shiftright(low_product, 32)).bitwiseAND(
        _LOW_32_MASK
    ), low_product.bitwiseAND(_LOW_32_MASK)


def _jump_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
    return struct(
        high.alias("high"),
        low.alias("low"),
        shard.alias("shard"),
        target.alias("target"),
    )
