"""Specifications of a log's variables and the features derived from them."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal, Self

CALENDAR_FEATURES = ("day_of_week", "timepoint", "is_weekend")
_RESERVED_COLUMNS = (
    *(
        "id",
        "date",
        "step",
        "is_added",
        "label",
        "split",
        "fold",
        "days_since_last_obs",
        "extreme",
    ),
    *("history_days", "vector", "outputs", "predicted", "_first", "_gap", "_offset"),
    "variable_features",
)
_MAX_COLUMN_NAME_LENGTH = 64


@dataclass(frozen=True)
class TrailingFeature:
    """A trailing-window feature: the rolling mean or sum of the per-period total of `variables`."""

    name: str
    variables: tuple[str, ...]
    how: Literal["mean", "sum"] = "mean"

    def __post_init__(self) -> None:
        if self.how not in ("mean", "sum") or not self.variables:
            raise ValueError(
                f"{self.name} must be the mean or the sum of at least one variable"
            )


@dataclass(frozen=True)
class PanelSpec:
    """The roles of a log's variables.

    Attributes:
        target: The variable to forecast. Its readings are averaged per period.
        levels: Other variables that describe a state, such as a rating. They are also averaged.
        totals: Additive variables, such as seconds of use. They are summed per period, as is any
            variable not declared in the spec.
        trailing: Features computed over the last `window` periods.
        window: Size of the trailing window in periods, including the current one.
        weekend_start: First ISO weekday that counts as weekend. Defaults to Friday, because a row's
            features describe the day before the forecast date.
    """

    target: str
    levels: tuple[str, ...] = ()
    totals: tuple[str, ...] = ()
    trailing: tuple[TrailingFeature, ...] = ()
    window: int = 3
    weekend_start: int = 5

    def __post_init__(self) -> None:
        declared = (*self.averaged, *self.totals)
        if len(set(declared)) < len(declared):
            raise ValueError("each variable may be declared only once")
        if undeclared := set(self.required) - set(declared):
            raise ValueError(
                f"trailing features use undeclared variables: {sorted(undeclared)}"
            )

    @classmethod
    def from_dict(cls, config: Mapping) -> Self:
        """Build a spec from parsed JSON. Fields with defaults may be omitted."""
        tuple_fields = {
            name: tuple(config.get(name, ())) for name in ("levels", "totals")
        }
        trailing = (
            TrailingFeature(**{**feature, "variables": tuple(feature["variables"])})
            for feature in config.get("trailing", ())
        )
        return cls(**{**config, **tuple_fields, "trailing": tuple(trailing)})

    @property
    def averaged(self) -> tuple[str, ...]:
        return (self.target, *self.levels)

    @property
    def required(self) -> list[str]:
        """The variables needed to compute the label and the trailing features."""
        return sorted(
            {self.target}.union(*(feature.variables for feature in self.trailing))
        )

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping from each variable to its panel column name, sorted by variable name.

        Spark treats dots as field access and is case-insensitive, so names are sanitized to
        letters, digits and underscores, and collisions are resolved with a numeric suffix.
        """
        derived_cols = (self.lagged_column, *CALENDAR_FEATURES, *self.trailing_columns)
        used_names = {name.lower() for name in (*_RESERVED_COLUMNS, *derived_cols)}
        columns = {}
        for variable in (*self.averaged, *self.totals):
            name, suffix = _sanitize_column_name(variable), 1
            while name.lower() in used_names:
                suffix += 1
                name = f"{_sanitize_column_name(variable)}_{suffix}"
            used_names.add(name.lower())
            columns[variable] = name
        return dict(sorted(columns.items()))

    @property
    def target_column(self) -> str:
        return self.columns[self.target]

    @property
    def level_columns(self) -> list[str]:
        return [self.columns[variable] for variable in self.levels]

    @property
    def total_columns(self) -> list[str]:
        return [self.columns[variable] for variable in self.totals]

    @property
    def lagged_column(self) -> str:
        """Name of the feature holding the target's current value, one period before the label."""
        return f"lagged_{_sanitize_column_name(self.target)}"

    @property
    def trailing_columns(self) -> dict[str, TrailingFeature]:
        return {f"{feature.name}_{self.window}d": feature for feature in self.trailing}

    def including(self, variables: Iterable[str]) -> Self:
        """Return a copy of this spec with any undeclared `variables` added to `totals`."""
        return replace(
            self, totals=(*self.totals, *sorted(set(variables) - set(self.columns)))
        )


def _sanitize_column_name(variable: str) -> str:
    return re.sub(r"\W", "_", variable, flags=re.ASCII)[:_MAX_COLUMN_NAME_LENGTH] or "_"


# Smartphone mood study variables: self-reported ratings, activity, and phone and app usage.
MOOD_STUDY = PanelSpec(
    target="mood",
    levels=("activity", "circumplex.arousal", "circumplex.valence"),
    totals=(
        "app.chat",
        "app.games",
        "app.maps",
        "app.music",
        "app.news",
        "app.shop",
        "app.video",
        "app.work",
        "call",
        "screen",
        "sms",
    ),
    trailing=(
        TrailingFeature("avg_mood", ("mood",)),
        TrailingFeature("avg_arousal", ("circumplex.arousal",)),
        TrailingFeature("avg_valence", ("circumplex.valence",)),
        TrailingFeature("avg_activity", ("activity",)),
        TrailingFeature("avg_screen", ("screen",)),
        TrailingFeature("comm_count", ("call", "sms"), "sum"),
    ),
)

# E-commerce event types, for forecasting next-day purchase value.
PRODUCT_EVENTS = PanelSpec(
    target="purchase",
    levels=("view",),
    totals=("click", "error", "signup"),
    trailing=(
        TrailingFeature("avg_purchase", ("purchase",)),
        TrailingFeature("avg_view", ("view",)),
        TrailingFeature("avg_click", ("click",)),
        TrailingFeature("signup_error", ("signup", "error"), "sum"),
    ),
)
