"""Chronological splits per person. All splits share one table with a ``split`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnotnull,
    lag,
    lead,
    when,
)

from morrow.functions.series import (
    unbounded_window,
    time_ordered_window,
    expanding_window,
)

TRAIN, VAL, PRED = "train", "val", "pred"
VAL_FRACTION = 0.2


def in_split(*splits: str) -> Column:
    return col("split").isin(*splits)


def split_latest_and_history(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each person's latest row, with a ``history_days`` count, and their earlier rows."""
    ranked = panel.withColumns(
        {
            "history_days": count("*").over(expanding_window()) - 1,
            "_is_latest": _is_latest(),
        }
    )
    is_latest = col("_is_latest")
    return ranked.filter(is_latest).drop(is_latest), ranked.filter(~is_latest).select(
        panel.columns
    )


def assign_prediction_split(df: DataFrame) -> DataFrame:
    """Assign each person's last day to ``pred`` and labeled days to ``train``; drop the rest."""
    split = when(_is_latest(), PRED).when(isnotnull("label"), TRAIN)
    return df.withColumn("split", split).filter(isnotnull("split"))


def assign_validation_split(df: DataFrame, fraction: float = VAL_FRACTION) -> DataFrame:
    """Move the latest `fraction` of each person's ``train`` rows, rounded up, to ``val``."""
    return df.withColumn("split", _validation_split_column(fraction))


def assign_sequential_split(df: DataFrame, fraction: float = VAL_FRACTION) -> DataFrame:
    """Split as in `assign_validation_split` and add ``days_since_last_obs``.

    The gap is measured from the previous labeled row. It is 0 for the first labeled row, and null
    for a ``pred`` row with no labeled rows before it.
    """
    day = col("date").cast("date")
    gap = coalesce(
        datediff(day, lag(day).over(time_ordered_window())), when(~in_split(PRED), 0)
    )
    return df.withColumns(
        {"split": _validation_split_column(fraction), "days_since_last_obs": gap}
    )


def _validation_split_column(fraction: float) -> Column:
    if not 0 <= fraction < 1:
        raise ValueError("the validation fraction must be at least 0 and below 1")
    is_train = in_split(TRAIN)
    train_size = floor(count_if(is_train).over(unbounded_window()) * (1.0 - fraction))
    is_validation = is_train & (
        count_if(is_train).over(expanding_window()) > train_size
    )
    return when(is_validation, VAL).otherwise(col("split"))


def _is_latest() -> Column:
    return lead("date").over(time_ordered_window()).isNull()
