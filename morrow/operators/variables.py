"""Build features from all variables in a log, regardless of their number or names.

The variable list stays in a DataFrame, and the features are stored as one array per row, in list
order. Only cells with readings are shuffled; they are densified per person in the final step.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    least,
    posexplode,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from morrow.functions.intervals import DAY, Interval
from morrow.functions.numeric import VARIABLE_FEATURES, WIDTH, feature_vector
from morrow.functions.series import DECAY_RATE
from morrow.operators.impute import Technique
from morrow.operators.joins import LookupTable
from morrow.operators.ordering import with_position
from morrow.operators.resample import assign_periods, sum_readings
from morrow.operators.scaling import STDDEV_TOLERANCE
from morrow.operators.splits import PRED, TRAIN
from morrow.spec import PanelSpec

# Correlation is treated as undefined for a series with a standard deviation below this.
MIN_STDDEV = 1e-9


def list_variables(log: DataFrame, target: str) -> DataFrame:
    """List each ``variable`` except `target` with its ``position`` and ``reading_count``.

    Positions follow code point order. Readings with a null id or time are excluded; readings with
    a null value are counted.
    """
    readings = assign_periods(log).where(col("variable") != target)
    counts = readings.groupBy("variable").agg(count("*").alias("reading_count"))
    indexed = with_position(counts, ["variable"])
    return indexed.select("variable", col("position").cast("int"), "reading_count")


@dataclass(frozen=True)
class VariablePreprocessing:
    """Preprocessing options for undeclared variables, whose sums are handled like declared totals.

    Attributes:
        scaled: Whether to standardize to z-scores using the person's ``train`` rows.
        zero_in_history: Whether to zero-fill nulls left by imputation, except in the ``pred`` row.
    """

    interval: Interval = DAY
    technique: Technique = Technique.INTERPOLATE
    decay_rate: float = DECAY_RATE
    scaled: bool = False
    zero_in_history: bool = False


def with_variable_features(
    df: DataFrame,
    log: DataFrame,
    variables: DataFrame,
    spec: PanelSpec,
    config: VariablePreprocessing,
) -> DataFrame:
    """Replace the declared variable columns of `df` with a ``variable_features`` array.

    Args:
        df: One row per person in `log` and period, with declared variables already preprocessed.
        log: The source of the undeclared variables, which are summed per period.
        variables: `list_variables` output for this or an earlier log. Unlisted ones are ignored.
        spec: Defines which variables are declared.
        config: Imputation and scaling options for the undeclared variables.
    """
    lookup = LookupTable(variables.select("variable", "position"), ["variable"])
    is_declared = col("variable").isin(*spec.columns)
    width = lookup.count
    declared_positions = dict(lookup.rows.where(is_declared).collect())
    period = config.interval.number(col("date")).alias("period")
    sums = sum_readings(assign_periods(log.where(~is_declared), config.interval))
    cells = lookup.join(sums).select("id", period, "position", "value_sum")

    passthrough_cols = [
        name for name in df.columns if name not in spec.columns.values()
    ]
    declared_vector = feature_vector(
        [spec.columns[name] for name in declared_positions]
    ).alias("declared")

    def build_person_features(
        person_rows: pa.Table, person_cells: pa.Table
    ) -> pa.Table:
        if not len(person_rows):
            return pa.table({})
        person_rows = person_rows.sort_by("period")
        values = _preprocess_variables(person_rows, person_cells, width, config)
        declared_values = (
            person_rows["declared"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
        )
        values[:, list(declared_positions.values())] = declared_values.reshape(
            len(person_rows), len(declared_positions)
        )
        flat_values = pa.array(values.ravel(), from_pandas=True)
        vectors = pa.ListArray.from_arrays(
            np.arange(len(person_rows) + 1) * width, flat_values
        )
        return person_rows.select(passthrough_cols).append_column(
            VARIABLE_FEATURES, vectors
        )

    schema = StructType([df.schema[name] for name in passthrough_cols]).toNullable()
    schema.add(VARIABLE_FEATURES, ArrayType(DoubleType()), metadata={WIDTH: width})
    rows_by_id = df.select(*passthrough_cols, period, declared_vector).groupBy("id")
    # Both sides derive from the log, so re-alias one to avoid ambiguous column references.
    cogrouped = rows_by_id.cogroup(cells.toDF(*cells.columns).groupBy("id"))
    insert_at = passthrough_cols.index("label") + 1
    output_cols = [
        *passthrough_cols[:insert_at],
        VARIABLE_FEATURES,
        *passthrough_cols[insert_at:],
    ]
    return cogrouped.applyInArrow(build_person_features, schema).select(output_cols)


def label_correlations(train_df: DataFrame, variables: DataFrame) -> DataFrame:
    """Add each feature's ``train_rows`` count and label ``correlation`` to `variables`.

    The Pearson correlation is null if there are no training rows or either series is constant.
    """
    exploded = train_df.select(
        "label", posexplode(VARIABLE_FEATURES).alias("position", "value")
    )
    stddevs = stddev_pop("value"), stddev_pop("label")
    correlation = try_divide(covar_pop("value", "label"), stddevs[0] * stddevs[1])
    stats = exploded.groupBy("position").agg(
        count("*").alias("train_rows"),
        when(least(*stddevs) >= MIN_STDDEV, correlation).alias("correlation"),
    )
    return variables.join(stats, "position", "left").select(
        *variables.columns, zeroifnull("train_rows").alias("train_rows"), "correlation"
    )


def _preprocess_variables(
    person_rows: pa.Table, cells: pa.Table, width: int, config: VariablePreprocessing
) -> np.ndarray:
    """Return a matrix with `width` features for each of `person_rows`, using NaN for null.

    Only the person's observed variables are processed; all others share one all-NaN input series.
    """
    observed_positions, column_indices = np.unique(
        cells["position"].to_numpy(), return_inverse=True
    )
    output_periods = person_rows["period"].to_numpy()
    observed_periods = cells["period"].to_numpy()
    periods = np.union1d(output_periods, observed_periods)
    series = np.full((len(periods), len(observed_positions) + 1), np.nan)
    series[periods.searchsorted(observed_periods), column_indices] = cells[
        "value_sum"
    ].to_numpy()

    with np.errstate(all="ignore"):
        values = _impute_series(series, periods, config)[
            periods.searchsorted(output_periods)
        ]
        if config.zero_in_history:
            values[
                np.isnan(values) & (person_rows["split"].to_numpy() != PRED)[:, None]
            ] = 0
        if config.scaled:
            values = _standardize_values(
                values, values[person_rows["split"].to_numpy() == TRAIN]
            )
    source_indices = np.full(width, len(observed_positions))
    source_indices[observed_positions] = np.arange(len(observed_positions))
    return values.take(source_indices, axis=1)


def _impute_series(
    series: np.ndarray, periods: np.ndarray, config: VariablePreprocessing
) -> np.ndarray:
    is_observed = ~np.isnan(series)
    zero_filled = np.where(is_observed, series, 0)
    if not config.technique.fills_every_series:
        return zero_filled
    last_observed_idx = np.maximum.accumulate(
        np.where(is_observed, np.arange(len(series))[:, None], -1)
    )
    fill_idx = np.where(
        last_observed_idx < 0, is_observed.argmax(axis=0), last_observed_idx
    )
    filled = np.take_along_axis(series, fill_idx, axis=0)
    if config.technique is Technique.CARRY:
        return filled
    mean = zero_filled.sum(axis=0) / is_observed.sum(axis=0)
    elapsed = periods[:, None] - periods[fill_idx]
    decay_weight = np.where(
        last_observed_idx < 0, 0, (1.0 - config.decay_rate) ** elapsed
    )
    return np.where(is_observed, series, mean + (filled - mean) * decay_weight)


def _standardize_values(values: np.ndarray, train_values: np.ndarray) -> np.ndarray:
    mean = train_values.mean(axis=0)
    stddev = np.sqrt(
        np.square(train_values - mean).sum(axis=0) / (len(train_values) - 1)
    )
    is_constant = stddev < STDDEV_TOLERANCE * np.maximum(1, np.abs(mean))
    return (values - mean) / np.where(is_constant, 1, stddev)
