"""Class counts, class weights and soft labels for a label column.

The class distribution is skewed, so nothing here shuffles rows by class. The counts are collected
to the driver, at most `MAX_CLASSES` of them, and looked up inline.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from morrow.functions.numeric import translate
from morrow.functions.ordinal import SMOOTHING, soft_label
from morrow.functions.series import person_window
from morrow.operators.joins import LookupTable
from morrow.sources.small import collect_at_most

MAX_CLASSES = 1000
MIN_CLASS_ROWS = 2


def count_classes(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each class, in class order."""
    counts = df.filter(isnotnull(label)).groupBy(label).count()
    return dict(sorted(collect_at_most(counts, MAX_CLASSES, f"classes of {label}")))


def class_size(label: str, counts: Mapping[int, int]) -> Column:
    return translate(col(label), counts).cast("long")


def has_min_class_rows(
    label: str, counts: Mapping[int, int], min_rows: int = MIN_CLASS_ROWS
) -> Column:
    """Return whether the row's class has at least `min_rows` rows."""
    return col(label).isin(
        [value for value, count in counts.items() if count >= min_rows]
    )


def balanced_weight(label: str, counts: Mapping[int, int]) -> Column:
    """Return the row weight that equalizes class totals while preserving the overall total."""
    return sum(counts.values()) / (len(counts) * class_size(label, counts))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Compute per-person and pooled row counts and balanced weights for each id and class."""
    pooled_counts = count_classes(df, label)
    days = col("id_days")
    id_weight = F.sum(days).over(person_window()) / (
        F.count("*").over(person_window()) * days
    )
    return (
        df.groupBy("id", label)
        .agg(F.count("*").alias("id_days"))
        .withColumns(
            {
                "id_weight": id_weight,
                "pooled_days": class_size(label, pooled_counts),
                "pooled_weight": balanced_weight(label, pooled_counts),
            }
        )
    )


def with_soft_labels(df: DataFrame, alpha: float = SMOOTHING) -> DataFrame:
    """Add the ``soft_label`` to the rows that have a ``label`` and a number of ``classes``.

    There are few distinct pairs, so each is computed once and joined back as a lookup table.
    """
    label, classes = col("label"), col("classes")
    pairs = (
        df.select(label, classes).filter(label.isNotNull() & (classes > 0)).distinct()
    )
    soft_labels = pairs.withColumn("soft_label", soft_label(label, classes, alpha))
    return LookupTable(soft_labels, pairs.columns).join(df)
