"""Column helpers for numeric and other scalar values."""

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    explode_outer,
    expr,
    lit,
    try_divide,
    try_element_at,
    when,
)

from morrow.functions.templates import apply_template_to_columns

# The only array-typed feature column, and the column metadata key that stores its length.
VARIABLE_FEATURES = "variable_features"
WIDTH = "width"


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def translate(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small dictionary, returning null if it is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


def feature_vector(
    features: Sequence[str], element_type: str = "double", each: str = "{x}"
) -> Column:
    """Assemble the features into one array, applying the SQL template `each` to every element.

    `VARIABLE_FEATURES` comes first. Null features are preserved as null elements.
    """
    scalars = apply_template_to_columns(
        each, (name for name in features if name != VARIABLE_FEATURES)
    )
    parts = [array(*scalars.values())]
    if VARIABLE_FEATURES in features:
        parts.insert(
            0, expr(f"transform({VARIABLE_FEATURES}, v -> {each.format(x='v')})")
        )
    return concat(*(part.cast(f"array<{element_type}>") for part in parts))


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through `value`, so downstream filters reference it by name.

    The optimizer inlines a column's expression into every filter on it, which slows planning and
    execution for large expressions. It does not inline through a generator, even a single-row one.
    """
    return explode_outer(array(value))
