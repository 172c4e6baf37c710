"""Ordinal class helpers: discretization, logit decoding and label smoothing."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    rint,
    sequence,
    transform,
    when,
)

from morrow.functions.numeric import is_finite

CLASS_STEP = 0.5
SMOOTHING = 0.1


def to_class(value: Column, step: float = CLASS_STEP) -> Column:
    """Return the class index ``value / step``, rounded half to even."""
    if not step > 0:
        raise ValueError("the class step must be positive")
    return rint(value / step).cast("int")


def from_class(label: Column, step: float = CLASS_STEP) -> Column:
    return label * float(step)


def are_valid_logits(logits: Column) -> Column:
    """Return whether `logits` is non-empty and contains only finite values."""
    is_bounded = is_finite(array_min(logits)) & is_finite(array_max(logits))
    # array_contains returns null instead of false when there is no match and an element is null.
    return coalesce(is_bounded & ~array_contains(logits, math.nan), lit(False))


def argmax_class(logits: Column) -> Column:
    """Return the index of the largest logit (first on ties), or null if the logits are invalid."""
    index = array_position(logits, array_max(logits)) - 1
    return when(are_valid_logits(logits), index.cast("int"))


def soft_label_weight(
    class_id: Column, label: Column, num_classes: Column, alpha: float = SMOOTHING
) -> Column:
    """Return ``exp(-alpha * (class_id - label)**2)``, scaled so the nearest class has weight 1.

    Scaling prevents all weights from underflowing to 0 when the label is far out of range.
    """
    centre = label.cast("double")
    nearest = greatest(lit(0.0), least(centre, num_classes - 1))
    return exp(-alpha * (class_id - nearest) * (class_id + nearest - 2 * centre))


def soft_label(label: Column, num_classes: Column, alpha: float = SMOOTHING) -> Column:
    """Return smoothed class probabilities for `label`, proportional to `soft_label_weight`."""

    def normalize(values: Column) -> Column:
        sum_expr = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return _evaluate_once(
            sum_expr, lambda total: transform(values, lambda value: value / total)
        )

    class_ids = sequence(lit(0), num_classes - 1)
    weights = transform(
        class_ids,
        lambda class_id: soft_label_weight(class_id, label, num_classes, alpha),
    )
    return _evaluate_once(weights, normalize)


def _evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row; inside a lambda, Spark would recompute it per element."""
    return transform(array(value), function)[0]
