"""Helpers for creating small DataFrames and collecting them as plain Python values."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from morrow.sources.small import from_records
from morrow.sources.tables import LOG_SCHEMA
from tests.studies import make_timestamp, make_date


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return from_records(
        spark,
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        struct_type,
    )


def create_log_df(
    spark: SparkSession, series: Mapping[tuple[str, str], Sequence]
) -> DataFrame:
    """Create a log with one reading per day for each (id, variable), starting on day 0."""
    readings = [
        (participant_id, make_timestamp(day), variable, value)
        for (participant_id, variable), values in series.items()
        for day, value in enumerate(values)
    ]
    return create_df(spark, LOG_SCHEMA, readings)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(row)
        for row in selected_df.coalesce(1).sort(selected_df.columns).collect()
    ]


def collect_series(df: DataFrame) -> dict[tuple[str, str], list]:
    """Collect the values for each (id, column) in date order."""
    series = {}
    for row in sorted(df.collect(), key=lambda row: row.date):
        for name, value in row.asDict().items():
            series.setdefault((row.id, name), []).append(value)
    return series


def create_synthetic_datasets(
    spark: SparkSession,
    is_classification: bool,
    num_participants: int = 20,
    num_days: int = 100,
) -> DataFrame:
    """Create train, validation and prediction splits with labels near ``8 + 2 * signal + id % 2``.

    `noise` and `constant` are uninformative features, and `noise` is null in the prediction rows.
    """
    rng, rows = np.random.default_rng(0), []
    for participant_id in range(num_participants):
        for day in range(num_days):
            signal, noise, jitter = rng.uniform(-1.7, 1.7, 3)
            value = 8 + 2 * signal + participant_id % 2 + 0.05 * jitter
            label = round(value) if is_classification else value
            split = "train" if day < 0.8 * num_days else "val"
            rows.append(
                (participant_id, make_date(day), split, label, signal, noise, 0)
            )
        rows.append((participant_id, make_date(num_days), "pred", None, 1.0, None, 0))
    label_type = "int" if is_classification else "double"
    base_schema = f"id bigint, date date, split string, label {label_type}"
    return create_df(
        spark, f"{base_schema}, signal double, noise double, constant double", rows
    )
