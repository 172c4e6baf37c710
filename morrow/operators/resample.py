"""Resampling of irregular readings to one row per person and period.

Every operator here starts with a hash aggregation, which Spark applies within each input partition
before the shuffle. This limits skew: an id with a third of the log's rows shuffles about as many
rows as any other, and downstream operators see at most one row per id and period.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline_outer,
    isnotnull,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from morrow.functions.intervals import DAY, Interval
from morrow.functions.numeric import finite_or_null
from morrow.functions.series import time_ordered_window, expanding_window, zero_fill
from morrow.operators.joins import LookupTable
from morrow.operators.ordering import build_dense_index
from morrow.spec import PanelSpec

# Up to this many variables, conditional aggregation is cheaper than a second shuffle.
SMALL_VARIABLE_COUNT = 64


def select_series(
    log: DataFrame, variables: Sequence[str], ids: Sequence | None = None
) -> DataFrame:
    """Filter raw readings by `variables` and optionally `ids`. Non-finite values become null."""
    readings = log.filter(col("variable").isin(list(variables)))
    if ids is not None:
        readings = readings.filter(col("id").isin(list(ids)))
    return readings.withColumn("value", finite_or_null(col("value")))


def assign_periods(log: DataFrame, interval: Interval = DAY) -> DataFrame:
    """Add each reading's period as ``date``, dropping rows with a null id, time or variable.

    Non-finite values become null.
    """
    has_keys = isnotnull("id") & isnotnull("time") & isnotnull("variable")
    return log.filter(has_keys).withColumns(
        {"date": interval.floor(col("time")), "value": finite_or_null(col("value"))}
    )


def sum_readings(readings: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count and sum readings per id, date and variable. All-null groups sum to 0."""
    return readings.groupBy("id", "date", "variable", *extra_group_cols).agg(
        count("*").alias("row_count"),
        count("value").alias("value_count"),
        coalesce(F.sum("value"), lit(0.0)).alias("value_sum"),
    )


def resample_long(log: DataFrame, interval: Interval = DAY) -> DataFrame:
    """Compute counts, sum and mean per id, period and variable, including undeclared variables."""
    sums_df = sum_readings(assign_periods(log, interval))
    return sums_df.withColumn("value_mean", try_divide("value_sum", "value_count"))


def period_value(spec: PanelSpec) -> Column:
    """Return the mean for averaged variables and the sum for others, from `sum_readings` output."""
    is_averaged = col("variable").isin(*spec.averaged)
    mean = try_divide("value_sum", "value_count")
    return when(is_averaged, mean).otherwise(col("value_sum"))


def observed_daily_means(log: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the daily mean ``value`` of `variables` per id, omitting days with no valid value."""
    readings = assign_periods(log.filter(col("variable").isin(*variables)))
    valid_df = readings.filter(isnotnull("value"))
    return valid_df.groupBy("id", "variable", "date").agg(avg("value").alias("value"))


def build_wide_panel(
    log: DataFrame, spec: PanelSpec, interval: Interval = DAY
) -> DataFrame:
    """Pivot the log to one row per id and observed period, with a column per declared variable.

    A cell is null if the variable has no readings. All-null readings give a null mean but a sum
    of 0. Supports streaming, and needs one shuffle where ``pivot`` would need two.
    """
    agg_exprs = [
        _aggregate_variable(variable, spec).alias(column)
        for variable, column in spec.columns.items()
    ]
    return assign_periods(log, interval).groupBy("id", "date").agg(*agg_exprs)


def build_array_panel(
    log: DataFrame, spec: PanelSpec, interval: Interval = DAY
) -> tuple[DataFrame, DataFrame]:
    """Build a panel of all variables, for logs whose variable names are unsuitable as column names.

    Returns:
        The panel, with an array ``values`` per id and observed period, and a table mapping each
        ``variable`` to its ``position`` in that array.
    """
    readings = assign_periods(log, interval)
    variable_index = LookupTable(
        build_dense_index(readings, "variable", "position"), ["variable"]
    )
    if variable_index.is_small and variable_index.count <= SMALL_VARIABLE_COUNT:
        agg_expr = array(
            *(
                _aggregate_variable(name, spec)
                for name, _ in sorted(variable_index.rows.collect())
            )
        )
        values = agg_expr.cast("array<double>").alias("values")
        return readings.groupBy("id", "date").agg(values), variable_index.rows

    agg_expr = map_from_entries(collect_list(struct("position", period_value(spec))))
    periods_df = (
        variable_index.join(sum_readings(readings))
        .groupBy("id", "date")
        .agg(agg_expr.alias("cells"))
    )
    positions = sequence(lit(0).cast("long"), lit(variable_index.count - 1))
    values = transform(positions, lambda position: try_element_at("cells", position))
    return periods_df.select("id", "date", values.alias("values")), variable_index.rows


def fill_gaps(panel: DataFrame, interval: Interval = DAY) -> DataFrame:
    """Insert rows for the missing periods between each id's first and last period.

    Each row generates the empty rows up to the next one, which avoids a calendar table join. Adds
    ``is_added``, and ``step``, the number of periods since the id's first.
    """
    period = interval.number(col("date"))
    gaps_df = panel.withColumns(
        {
            "_first": first(period).over(expanding_window()),
            "_gap": coalesce(
                lead(period).over(time_ordered_window()) - period - 1, lit(0)
            ),
        }
    )
    offset = col("_offset")
    is_observed = offset == 0
    value_cols = [name for name in panel.columns if name not in ("id", "date")]
    return gaps_df.withColumn("_offset", explode(sequence(lit(0), "_gap"))).select(
        "id",
        interval.start(period + offset).alias("date"),
        (period + offset - col("_first")).alias("step"),
        (~is_observed).alias("is_added"),
        *(when(is_observed, col(name)).alias(name) for name in value_cols),
    )


def build_dense_panel(
    log: DataFrame, spec: PanelSpec, interval: Interval = DAY
) -> DataFrame:
    return fill_gaps(build_wide_panel(log, spec, interval), interval)


def unpivot_panel(
    panel: DataFrame,
    spec: PanelSpec,
    build_measures: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Unpivot to one row per id, date and variable, with its ``observed`` value and measures.

    `build_measures` returns the measures for a column. They are evaluated before unpivoting, so
    windows sort one row per day, not one per cell.
    """
    variable_structs = [
        struct(
            lit(variable).alias("variable"),
            col(column).alias("observed"),
            *(measure.alias(name) for name, measure in build_measures(column).items()),
        )
        for variable, column in spec.columns.items()
    ]
    nested_df = panel.select("id", "date", array(*variable_structs).alias("cells"))
    return nested_df.select("id", "date", inline_outer("cells"))


def _aggregate_variable(variable: str, spec: PanelSpec) -> Column:
    """Aggregate a variable's readings by mean if it is averaged, otherwise by sum."""
    matches_variable = col("variable") == variable
    if variable in spec.averaged:
        return avg(when(matches_variable, col("value")))
    return F.sum(when(matches_variable, zero_fill("value")))
