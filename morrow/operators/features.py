"""Features and labels on a gap-free panel."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lead, weekday
from pyspark.sql.types import IntegralType

from morrow.functions import series
from morrow.functions.numeric import WIDTH, feature_vector
from morrow.operators.ordering import build_dense_index
from morrow.operators.splits import TRAIN, in_split
from morrow.spec import PanelSpec, TrailingFeature

FIRST_TIMEPOINT = 2
_NON_FEATURE_COLUMNS = ("id", "date", "split", "fold", "label")


def feature_names(df: DataFrame) -> list[str]:
    """Return all column names except the key, label, split and fold columns."""
    return [name for name in df.columns if name not in _NON_FEATURE_COLUMNS]


def feature_count(df: DataFrame) -> int:
    """Return the number of scalar feature values per row."""
    return sum(df.schema[name].metadata.get(WIDTH, 1) for name in feature_names(df))


def with_calendar_features(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add the ISO ``day_of_week``, ``is_weekend`` and a running ``timepoint`` per person."""
    day_of_week = weekday(col("date").cast("date")) + 1
    return panel.withColumns(
        {
            "day_of_week": day_of_week,
            "timepoint": col("step") + FIRST_TIMEPOINT,
            "is_weekend": (day_of_week >= spec.weekend_start).cast("int"),
        }
    )


def with_trailing_features(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add the spec's trailing features. They read the target from its lagged, imputed copy."""
    sources = spec.columns | {spec.target: spec.lagged_column}

    def build_feature(feature: TrailingFeature) -> Column:
        value = reduce(add, (col(sources[variable]) for variable in feature.variables))
        aggregate = (
            series.trailing_mean if feature.how == "mean" else series.trailing_sum
        )
        return aggregate(value, spec.window)

    features = {
        name: build_feature(feature) for name, feature in spec.trailing_columns.items()
    }
    return panel.withColumns(features)


def with_label(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add ``label``, the target of the next period."""
    return panel.withColumn(
        "label", lead(spec.target_column).over(series.time_ordered_window())
    )


def has_class_labels(df: DataFrame) -> bool:
    """Return whether ``label`` holds integer classes rather than continuous values."""
    return isinstance(df.schema["label"].dataType, IntegralType)


def build_model_inputs(df: DataFrame) -> DataFrame:
    """Convert a prepared dataset to the format that tensor libraries expect.

    ``x`` holds the features in single precision and ``y`` the label. ``id_index`` is a dense index
    over the people with training rows, in id order, and is null for the others.
    """
    index = build_dense_index(df.filter(in_split(TRAIN)), "id", "id_index")
    return df.join(index, "id", "left").select(
        "id",
        "date",
        "split",
        "id_index",
        feature_vector(feature_names(df), "float").alias("x"),
        col("label").cast("long" if has_class_labels(df) else "float").alias("y"),
    )
