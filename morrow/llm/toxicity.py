"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and on ordinary text.

A text's *margin* is its toxic minus its ordinary log-likelihood per word. Logistic calibration maps
the margin to a score, with a weight that grows with text length and saturates at a few thousand
words.

The models are fitted on a sample of the labelled rows, capped by row and word count to limit the
size of the broadcast table. Counting and smoothing run in Spark. Scoring takes one pass and needs
no shuffle.
"""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, posexplode, struct, xxhash64

from morrow.functions.hashing import GOLDEN_GAMMA, mix64
from morrow.llm.arrays import offsets_to_segment_ids, make_struct_array
from morrow.llm.batches import map_slabs, per_text
from morrow.llm.corpus import stage_to_parquet, text_or_empty
from morrow.llm.kneser_ney import ClassModels
from morrow.llm.words import PUNCTUATION, TokenizedTexts
from morrow.session import broadcast
from morrow.sources.small import read_json, write_json

THRESHOLD = 0.7

_FAMILY_KEYS = ("family_a", "family_b", "family_c")
# Fitting searches the full range: 0 scores the density of toxic content, 1 its total amount.
_LENGTH_EXPONENTS = (0.0, 0.25, 0.5, 0.75, 1.0)
_SATURATING_WORDS = 4096
_L2_PENALTY = 0.1
_SCORE_SCHEMA = "struct<score: double, toxic_log_likelihood: double, ordinary_log_likelihood: double>"


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration of margins, centered on the median margin of ordinary texts."""

    typical: float = 0.0
    exponent: float = 0.0
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, margins: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Fit one calibration per length exponent and return the one with the lowest log loss."""
        if len(set(labels)) < 2:
            return cls()
        baseline = float(np.median(margins[labels == 0]))
        candidates = []
        for exponent in _LENGTH_EXPONENTS:
            excess = (margins - baseline) * _margin_weight(lengths, exponent)
            scale = max(float(np.abs(excess[labels == 1]).mean()) / 8, 1e-6)
            slope, intercept = _fit_logistic_regression(
                np.arcsinh(excess / scale), labels
            )
            candidates.append(cls(baseline, exponent, scale, slope, intercept))
        signs = 1 - 2 * labels
        return min(
            candidates,
            key=lambda c: np.logaddexp(0, signs * c.logits(margins, lengths)).sum(),
        )

    def logits(self, margins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        excess = np.where(
            lengths > 0,
            (margins - self.typical) * _margin_weight(lengths, self.exponent),
            0,
        )
        return self.slope * np.arcsinh(excess / self.scale) + self.intercept


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. A document's score depends only on its text."""

    models: ClassModels
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_words: int = 2**22,
    ) -> "ToxicityModel":
        """Train on `docs` using `labels`, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

        Null ids, other label values and texts without words are ignored. An id with conflicting
        labels is treated as toxic. Exact and near-duplicates count once. If either class has no
        examples, every score is 0.5, so the default threshold drops nothing.

        Args:
            max_rows: Maximum number of labelled rows to train on, sampled by id hash.
            max_words: Maximum total word count of those rows. Texts are never truncated, and any
                longer than a quarter of this limit are skipped. A model takes about 12 bytes per
                word, and 80 at most.
        """
        sample = _build_training_sample(docs, labels, max_rows, max_words)
        models = ClassModels.estimate(sample)

        schema = "margin double, length bigint, label bigint"
        broadcast_models = broadcast(docs.sparkSession, models.without_singletons())
        margins = map_slabs(
            sample, lambda slab: _compute_margins(broadcast_models.value, slab), schema
        ).toArrow()
        margins = margins.sort_by(
            [(name, "ascending") for name in margins.column_names]
        )
        return cls(
            models, Calibration.fit(*(column.to_numpy() for column in margins.columns))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the new directory `path`. Words are stored only as hashes."""
        spark.createDataFrame(self.models.to_table()).write.parquet(f"{path}/counts")
        write_json(spark, asdict(self.calibration), f"{path}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`, so that later corpora are scored consistently."""
        models = ClassModels.from_table(spark.read.parquet(f"{path}/counts").toArrow())
        return cls(models, Calibration(**read_json(spark, f"{path}/calibration")))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Score each row of `docs` for toxicity.

        Returns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if the score is at least
        `threshold`) and both per-word log-likelihoods.

        Texts that are null, empty or have no words score the same as a typical ordinary text.
        """
        scored = docs.select("doc_id", self._scores(docs).alias("scores"))
        return scored.select("doc_id", "scores.*").select(
            "doc_id",
            "score",
            (col("score") >= threshold).cast("int").alias("predicted"),
            "toxic_log_likelihood",
            "ordinary_log_likelihood",
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score below `threshold`, preserving all columns."""
        scored = docs.select(
            struct("*").alias("original"), self._scores(docs).alias("scores")
        )
        return scored.filter(col("scores.score") < threshold).select("original.*")

    def _scores(self, docs: DataFrame) -> Column:
        broadcast_model = broadcast(docs.sparkSession, self)
        return per_text(
            docs.sparkSession,
            lambda texts: broadcast_model.value._score_slab(texts),
            _SCORE_SCHEMA,
        )

    def _score_slab(self, texts: pa.Array) -> pa.Array:
        (ordinary, toxic), lengths = self.models.mean_log_likelihoods(texts)
        return make_struct_array(
            score=_sigmoid(self.calibration.logits(toxic - ordinary, lengths)),
            toxic_log_likelihood=toxic,
            ordinary_log_likelihood=ordinary,
        )


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_words: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to `max_rows` documents, with near-duplicates removed.

    Without deduplication, every rare word in a heavily duplicated toxic document would look toxic.
    """
    label = col("toxic").try_cast("bigint")
    valid_labels = labels.filter(isnotnull("doc_id") & label.isin(0, 1))
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    schema = ", ".join(f"{name} bigint" for name in ("n_words", *_FAMILY_KEYS))
    with_keys = texts.withColumn(
        "keys", per_text(docs.sparkSession, _compute_minhash_keys, schema)
    )
    with_keys = stage_to_parquet(
        with_keys.select("doc_id", "label", "text", "keys.*"), "labelled"
    )

    keys = posexplode(array(*_FAMILY_KEYS)).alias("which", "key")
    bucket_members = with_keys.select(struct("doc_id", "n_words").alias("member"), keys)
    first_per_bucket = bucket_members.groupBy("which", "key").agg(
        F.min("member").alias("member")
    )
    representatives = (
        first_per_bucket.select("member.*").groupBy("doc_id", "n_words").count()
    )
    has_valid_length = col("n_words").between(1, max_words // 4)
    representatives = representatives.filter(
        has_valid_length & (col("count") == len(_FAMILY_KEYS))
    )

    # This window runs in a single task, but over at most `max_rows` rows.
    cumulative_words = F.sum("n_words").over(
        Window.partitionBy("count").orderBy(xxhash64("doc_id"))
    )
    selected = representatives.withColumn("so_far", cumulative_words).filter(
        col("so_far") <= max_words
    )
    return with_keys.join(F.broadcast(selected.select("doc_id")), "doc_id").select(
        "text", "label"
    )


def _compute_minhash_keys(texts: pa.Array) -> pa.Array:
    """Compute MinHash keys over each text's shingles. Near-duplicates likely share at least one."""
    words = TokenizedTexts(texts, PUNCTUATION)
    hashes, _, offsets = words.shingles(5)
    keys = {}
    for name in _FAMILY_KEYS:
        hashes = mix64(hashes + GOLDEN_GAMMA)
        keys[name] = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(
            keys[name], offsets_to_segment_ids(offsets), hashes.view(np.int64)
        )
    return make_struct_array(n_words=words.counts, **keys)


def _compute_margins(models: ClassModels, sample: pa.RecordBatch) -> pa.Array:
    (ordinary, toxic), lengths = models.mean_log_likelihoods(sample["text"])
    return make_struct_array(
        margin=toxic - ordinary, length=lengths, label=sample["label"]
    )


def _margin_weight(lengths: np.ndarray, exponent: float) -> np.ndarray:
    """Return the length-based weight of each margin.

    The weight saturates so that spurious matches do not accumulate in long, non-toxic texts.
    """
    return (lengths / (1 + lengths / _SATURATING_WORDS)) ** exponent


def _fit_logistic_regression(values: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a lightly regularized logistic regression by Newton's method; return slope, intercept."""
    design = np.stack([values, np.ones(len(values))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - _L2_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    return weights.tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
