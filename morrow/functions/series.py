"""Window expressions over each person's time series in a gap-free panel.

The input needs the ``id``, ``date`` and ``step`` columns from `morrow.operators.resample.fill_gaps`.
Each window partition has one row per period, regardless of the number of readings. All windows
share one sort order and run in linear time, so any number of them require only a single shuffle.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from morrow.functions.templates import apply_template

DECAY_RATE = 0.1

# Select {y} from the nearest row where {x} is non-null: at or before the current row, or after it.
# Use `lead` to look ahead, as `first` over an unbounded following frame takes quadratic time.
_IGNORE_NULLS_SQL = "(IF({x} IS NULL, NULL, {y})) IGNORE NULLS"
_LAST_KNOWN_SQL = f"last{_IGNORE_NULLS_SQL} OVER (PARTITION BY id ORDER BY date ROWS UNBOUNDED PRECEDING)"
_NEXT_KNOWN_SQL = f"lead{_IGNORE_NULLS_SQL} OVER (PARTITION BY id ORDER BY date)"


def person_window() -> WindowSpec:
    return Window.partitionBy("id")


def time_ordered_window() -> WindowSpec:
    return person_window().orderBy("date")


def expanding_window() -> WindowSpec:
    return time_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def unbounded_window() -> WindowSpec:
    """Return a full-partition window, ordered so Spark evaluates it with the other windows."""
    return time_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def zero_fill(col_name: str) -> Column:
    return apply_template("coalesce({x}, 0)", col_name)


def forward_fill(col_name: str) -> Column:
    """Fill nulls with the last non-null value, with no limit on gap length."""
    return _at_last_known(col_name, col_name)


def backward_fill(col_name: str) -> Column:
    """Fill nulls with the next non-null value, with no limit on gap length."""
    return coalesce(col_name, _at_next_known(col_name, col_name))


def forward_backward_fill(col_name: str) -> Column:
    """Forward-fill nulls, then backward-fill any leading nulls."""
    return coalesce(forward_fill(col_name), _at_next_known(col_name, col_name))


def interpolate_linear(col_name: str) -> Column:
    """Fill nulls by linear interpolation, leaving leading and trailing nulls unfilled."""
    prev_value = forward_fill(col_name)
    prev_step = _at_last_known(col_name, "step")
    next_value = _at_next_known(col_name, col_name)
    next_step = _at_next_known(col_name, "step")
    return coalesce(
        col_name,
        lerp(prev_value, next_value, col("step") - prev_step, next_step - prev_step),
    )


def decay_fill(col_name: str, rate: float = DECAY_RATE) -> Column:
    """Forward-fill nulls, decaying toward the person's mean by `rate` per missing period."""
    mean = avg(col_name).over(unbounded_window())
    elapsed = col("step") - _at_last_known(col_name, "step")
    return coalesce(col_name, decay(forward_fill(col_name), mean, elapsed, rate), mean)


def lerp(start: Column, end: Column, elapsed: Column, span: Column) -> Column:
    """Linearly interpolate from `start` to `end` at `elapsed` out of `span` periods."""
    return start + (end - start) * elapsed / span


def decay(
    start: Column, target: Column, elapsed: Column, rate: float = DECAY_RATE
) -> Column:
    """Compute `elapsed` steps of ``value = (1 - rate) * value + rate * target`` in closed form."""
    return target + (start - target) * F.pow(lit(1.0 - rate), elapsed)


def trailing_sum(value: Column, periods: int) -> Column:
    """Return the rolling sum of `periods` values ending at the current row; null if any is missing."""
    if periods < 1:
        raise ValueError("a trailing window needs at least one period")
    window = time_ordered_window().rowsBetween(1 - periods, Window.currentRow)
    return when(count(value).over(window) == periods, F.sum(value).over(window))


def trailing_mean(value: Column, periods: int) -> Column:
    return trailing_sum(value, periods) / periods


def _at_last_known(non_null_col: str, value_col: str) -> Column:
    return apply_template(_LAST_KNOWN_SQL, non_null_col, y=value_col)


def _at_next_known(non_null_col: str, value_col: str) -> Column:
    return apply_template(_NEXT_KNOWN_SQL, non_null_col, y=value_col)
