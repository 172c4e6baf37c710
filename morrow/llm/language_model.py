"""Train a hashed maximum-entropy language model on a full corpus and score texts with it.

The model has two parts: exact counts of all words (`morrow.llm.unigrams`), and fixed-size hashed
weights that model the effect of context (`morrow.llm.maxent`). Training is synchronous. Each round
broadcasts the weights, computes partition-local gradients over that round's documents, and sums
them into a single update. No text is shuffled or sampled, and apart from rounding the model does
not depend on how the corpus is partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, astuple, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from morrow.llm.arrays import make_struct_array
from morrow.llm.batches import map_slabs, map_partition_slabs
from morrow.llm.corpus import stage_to_parquet, text_or_empty
from morrow.llm.maxent import WordClasses, MaxentSettings, SoftmaxModel, Tokens
from morrow.llm.unigrams import Unigrams
from morrow.models.arrays import pack_arrays, unpack_arrays
from morrow.models.sums import sum_vectors
from morrow.session import broadcast
from morrow.sources.small import from_records, read_json, write_json
from morrow.sources.tables import write_parquet


@dataclass(frozen=True)
class LanguageModel:
    """A language model over each text's words followed by an end-of-text token.

    Words are split on ASCII whitespace, with A-Z lower-cased. A null or wordless text has only the
    end token. Each row is a separate text, even if it is a duplicate or its ID is null.
    """

    unigrams: Unigrams
    softmax: SoftmaxModel

    @classmethod
    def fit(cls, docs: DataFrame, settings: MaxentSettings = MaxentSettings()) -> Self:
        """Train on every token of `docs`, scanning them once for counts and then once per round.

        If there are no documents, every token is unknown and has probability 1.
        """
        texts = docs.select(text_or_empty().alias("text"))
        unigrams = Unigrams.count(texts)
        weights = np.zeros(settings.shape, np.float32)
        softmax = SoftmaxModel(settings, unigrams.classes(settings.cells), weights)
        slot_counts = 0

        # Each task emits a gradient as large as the weights, so give it about one token per weight.
        n_tasks = max(1, math.ceil(unigrams.tokens / settings.rounds / weights.size))
        doc_round = pmod(
            xxhash64("doc_id", octet_length(text_or_empty())), settings.rounds
        )
        for round_index in range(settings.rounds):
            batch = docs.filter(doc_round == round_index).select(
                text_or_empty().alias("text")
            )
            gradient = _compute_gradient(batch, n_tasks, softmax)
            slot_counts = slot_counts + gradient[:, -1:]
            softmax = softmax.updated(gradient[:, :-1], slot_counts)
        return cls(unigrams, softmax)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document, with its log10 probability as ``score``.

        The other columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``base_score`` (the unigram score) and ``perplexity``. All out-of-vocabulary words are
        treated as a single word with a count of 0.5.
        """
        broadcast_model = broadcast(
            docs.sparkSession, (self.softmax, self.unigrams.common_words())
        )
        texts = map_slabs(
            docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text")),
            partial(_score_slab, broadcast_model),
            "doc_id bigint, n_tokens bigint, lift double, log_counts double, others array<bigint>",
        )
        texts = stage_to_parquet(
            texts.withColumn("row", monotonically_increasing_id()), "scores"
        )
        rare_word_counts = self.unigrams.look_up_others(texts).withColumnRenamed(
            "log_counts", "rest"
        )

        n_tokens = col("n_tokens")
        base_score = (
            col("log_counts")
            + zeroifnull("rest")
            - n_tokens * math.log10(self.unigrams.mass)
        )
        score = least(base_score + col("lift"), lit(0.0))
        return texts.join(rare_word_counts, "row", "left").select(
            "doc_id",
            n_tokens,
            (n_tokens - zeroifnull("n_unknown")).alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark = self.unigrams.counts.sparkSession
        softmax = self.softmax
        write_parquet(self.unigrams.counts, f"{path}/counts")
        write_json(spark, asdict(softmax.settings), f"{path}/settings")
        packed = pack_arrays(softmax.weights, *astuple(softmax.classes))
        write_parquet(
            from_records(spark, [{"arrays": packed}], "arrays binary"),
            f"{path}/softmax",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        settings = MaxentSettings(**read_json(spark, f"{path}/settings"))
        weights, *classes = unpack_arrays(
            spark.read.parquet(f"{path}/softmax").first().arrays
        )
        unigrams = Unigrams.measure(spark.read.parquet(f"{path}/counts"))
        return cls(unigrams, SoftmaxModel(settings, WordClasses(*classes), weights))


def _compute_gradient(
    texts: DataFrame, n_tasks: int, softmax: SoftmaxModel
) -> np.ndarray:
    """Compute `SoftmaxModel.gradient` over all `texts`, using at most `n_tasks` tasks."""
    broadcast_model = broadcast(texts.sparkSession, softmax)
    schema = "key bigint, vector binary"
    partials = map_partition_slabs(
        texts.coalesce(n_tasks),
        partial(_compute_partition_gradient, broadcast_model),
        schema,
    )
    sums = sum_vectors(partials.withColumn("sender", spark_partition_id()), n_tasks)
    broadcast_model.destroy()
    gradient = softmax.gradient([])
    for row_index, total in sums.items():
        gradient.reshape(-1, len(total))[row_index] = total
    return gradient


def _compute_partition_gradient(
    shared: Broadcast, slabs: Iterator[pa.RecordBatch]
) -> Iterator[pa.Array]:
    gradient = shared.value.gradient(Tokens.of(batch["text"]) for batch in slabs)
    rows = [row.tobytes() for row in gradient.reshape(-1, gradient.shape[2])]
    yield make_struct_array(key=np.arange(len(rows)), vector=pa.array(rows))


def _score_slab(shared: Broadcast, slab: pa.RecordBatch) -> pa.Array:
    (softmax, common_words), tokens = shared.value, Tokens.of(slab["text"])
    return make_struct_array(
        doc_id=slab["doc_id"],
        n_tokens=np.diff(tokens.bounds),
        lift=tokens.per_text(softmax.lifts(tokens)),
        **common_words.look_up(tokens),
    )
