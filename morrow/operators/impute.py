"""Missing value imputation for a gap-free panel."""

import warnings
from collections.abc import Callable, Sequence
from enum import StrEnum, auto
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from morrow.functions import series
from morrow.operators.ordering import preceding_values
from morrow.sources.workspace import checkpoint


class Technique(StrEnum):
    """Strategy for imputing missing periods.

    Attributes:
        INTERPOLATE: Linearly interpolate levels, using the nearest value at the edges, and fill
            missing totals with 0. Interpolation uses the next known target, which is that row's
            label, so target leakage inflates model scores.
        DECAY: Decay every series from its last known value toward the person's mean.
        CARRY: Forward-fill every series, then backward-fill any leading nulls.
        CAUSAL: Forward-fill levels and fill missing totals with 0, with no look-ahead.
    """

    INTERPOLATE = auto()
    DECAY = auto()
    CARRY = auto()
    CAUSAL = auto()

    @classmethod
    def parse(cls, value: int | str) -> Self:
        """Parse a technique name or number (1 to 3). Warn and use INTERPOLATE if it is unknown."""
        by_number = {"1": cls.INTERPOLATE, "2": cls.DECAY, "3": cls.CARRY}
        try:
            return by_number.get(str(value)) or cls(value)
        except ValueError:
            warnings.warn(
                f"unknown filling technique {value!r}; interpolating", stacklevel=2
            )
            return cls.INTERPOLATE

    @property
    def fills_every_series(self) -> bool:
        """Whether totals and the target are imputed like levels, not zero-filled or left null."""
        return self in (Technique.DECAY, Technique.CARRY)


def impute(
    panel: DataFrame,
    levels: Sequence[str],
    totals: Sequence[str],
    technique: Technique = Technique.INTERPOLATE,
    decay_rate: float = series.DECAY_RATE,
    across_ids: bool = False,
) -> DataFrame:
    """Impute the `levels` and `totals` columns of a gap-free panel, preserving known values.

    With `across_ids`, INTERPOLATE and CARRY may forward- or backward-fill values from an adjacent
    person; see `carry_across_ids`.
    """
    if technique.fills_every_series:
        levels, totals = [*levels, *totals], []
    panel = panel.withColumns({name: series.zero_fill(name) for name in totals})
    if across_ids and technique in (Technique.INTERPOLATE, Technique.CARRY):
        if technique is Technique.INTERPOLATE:
            panel = panel.withColumns(
                {name: series.interpolate_linear(name) for name in levels}
            )
        filled_cols = {name: col(f"{name}_carried.value") for name in levels}
        return (
            carry_across_ids(panel, levels)
            .withColumns(filled_cols)
            .select(panel.columns)
        )
    return panel.withColumns(
        {name: impute_column(name, technique, decay_rate) for name in levels}
    )


def impute_column(
    name: str, technique: Technique, decay_rate: float = series.DECAY_RATE
) -> Column:
    """Return the level column `name` with missing values imputed within each id."""
    match technique:
        case Technique.INTERPOLATE:
            return coalesce(
                series.interpolate_linear(name), series.forward_backward_fill(name)
            )
        case Technique.DECAY:
            return series.decay_fill(name, decay_rate)
        case Technique.CARRY:
            return series.forward_backward_fill(name)
        case Technique.CAUSAL:
            return series.forward_fill(name)


def carry_across_ids(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill, then backward-fill, the sorted panel across id boundaries.

    A person's leading nulls are filled with an earlier person's last value. That is rarely
    meaningful, but it reproduces results from filling a sorted table without grouping by id. Only
    one row per person is included in the global sort.

    Adds ``<column>_carried`` for each column: a struct of the ``value`` and its source ``id``.
    """

    def fill_column(name: str) -> Column:
        return coalesce(
            _value_with_source(col("id"), series.forward_fill(name)), f"{name}_carried"
        )

    panel = checkpoint(panel)
    joined_df = panel.join(_initial_fill_values(panel, columns).hint("merge"), "id")
    return joined_df.withColumns(
        {f"{name}_carried": fill_column(name) for name in columns}
    )


def _initial_fill_values(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``<column>_carried`` values used to fill each id's leading nulls."""

    def get_boundary_values(agg_func: Callable[[str, Column], Column]) -> DataFrame:
        values = {
            name: agg_func(name, when(isnotnull(name), col("date"))) for name in columns
        }
        return panel.groupBy("id").agg(
            *(
                _value_with_source(col("id"), values[name]).alias(f"{name}_carried")
                for name in columns
            )
        )

    carried_cols = [f"{name}_carried" for name in columns]
    # Ids with no preceding value are all backward-filled from the panel's first non-null value.
    first_values = (min_by(name, f"{name}.id").alias(name) for name in carried_cols)
    fallbacks = {
        name: coalesce(name, _value_with_source(lit(first.id), lit(first.value)))
        for name, first in get_boundary_values(min_by)
        .agg(*first_values)
        .first()
        .asDict()
        .items()
        if first is not None
    }
    return preceding_values(
        get_boundary_values(max_by), ["id"], carried_cols
    ).withColumns(fallbacks)


def _value_with_source(source_id: Column, value: Column) -> Column:
    return when(value.isNotNull(), struct(source_id.alias("id"), value.alias("value")))
