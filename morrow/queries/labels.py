"""Mood class labels, class weights, cross-validation folds and id encoding for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from morrow.functions.ordinal import CLASS_STEP, from_class, to_class
from morrow.operators import classes, folds
from morrow.operators.ordering import build_dense_index
from morrow.operators.resample import observed_daily_means
from morrow.sources.tables import read_observations
from morrow.sources.workspace import checkpoint
from morrow.spec import MOOD_STUDY


def mood_classes(
    spark: SparkSession, data_dir: str, step: float = CLASS_STEP
) -> DataFrame:
    """Return the mean mood, ordinal class and decoded class value for each rated day."""
    mood_class = to_class(col("value"), step)
    return observed_daily_means(
        read_observations(spark, data_dir), [MOOD_STUDY.target]
    ).select(
        "id",
        "date",
        col("value").alias("mood"),
        mood_class.alias("mood_class"),
        from_class(mood_class, step).alias("decoded_mood"),
    )


def filter_rare_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rated days whose class has too few rows to train on."""
    daily_df = checkpoint(_load_daily_classes(spark, data_dir))
    class_counts = classes.count_classes(daily_df, "mood_class")
    filtered_df = daily_df.filter(
        classes.has_min_class_rows("mood_class", class_counts)
    )
    return filtered_df.withColumn(
        "class_days", classes.class_size("mood_class", class_counts)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced mood class weights, both per person and pooled."""
    return classes.class_weights(
        checkpoint(_load_daily_classes(spark, data_dir)), "mood_class"
    )


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each person's id to a dense index, e.g. for embedding lookups."""
    return build_dense_index(read_observations(spark, data_dir), "id", "id_index")


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rated days to five contiguous folds."""
    return folds.contiguous_folds(
        _load_daily_classes(spark, data_dir).select("id", "date")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rated days to five folds stratified by mood class."""
    return folds.stratified_folds(_load_daily_classes(spark, data_dir), "mood_class")


def _load_daily_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mood_classes(spark, data_dir).select("id", "date", "mood_class")
