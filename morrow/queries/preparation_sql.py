"""DuckDB SQL equivalents of the queries in `morrow.queries.preparation`."""

from morrow.queries.common_sql import (
    carry_across_ids_sql,
    format_each,
    filled_series_sql,
    sql_literals,
    period_values_sql,
)
from morrow.spec import (
    CALENDAR_FEATURES,
    MOOD_STUDY,
    PRODUCT_EVENTS,
    PanelSpec,
    TrailingFeature,
)

TABULAR_FEATURES = [
    *(column for column in MOOD_STUDY.columns.values() if column != "mood"),
    "lagged_mood",
    *CALENDAR_FEATURES,
    *MOOD_STUDY.trailing_columns,
]
SEQUENTIAL_FEATURES = [*TABULAR_FEATURES, "days_since_last_obs"]


def supervised_sql(
    log_table: str = "observations",
    spec: PanelSpec = MOOD_STUDY,
    level: str = "coalesce(linear, forward, backward)",
    total: str = "coalesce(observed, 0)",
    label: str = "observed",
    classes: bool = False,
) -> str:
    """Build SQL for the supervised feature table.

    `level`, `total` and `label` are SQL expressions over `filled_series_sql`. They supply the
    values of averaged variables, summed variables and the target, respectively.
    """
    is_target = f"variable = '{spec.target}'"
    values_sql = period_values_sql(log_table, spec=spec)
    if classes:
        values_sql = f"""
            SELECT * REPLACE (if({is_target}, round_even(value / 0.5, 0), value) AS value)
            FROM ({values_sql})"""
    columns = spec.columns | {spec.target: spec.lagged_column}
    pivot_exprs = ", ".join(
        f"max(filled) FILTER (variable = '{v}') AS {c}" for v, c in columns.items()
    )

    def trailing_feature_sql(col_name: str, feature: TrailingFeature) -> str:
        daily_sum = " + ".join(columns[variable] for variable in feature.variables)
        divisor = 3 if feature.how == "mean" else 1
        return f"(lag({daily_sum}, 2) OVER w + lag({daily_sum}) OVER w + ({daily_sum})) / {divisor} AS {col_name}"

    return f"""
        WITH series AS (
            SELECT *, if(variable IN ({sql_literals(spec.averaged)}), {level}, {total}) AS filled
            FROM ({filled_series_sql(values_sql, spec.columns)})),
        panel AS (
            SELECT id, date, max({label}) FILTER ({is_target}) AS target, {pivot_exprs}
            FROM series GROUP BY id, date)
        SELECT id, date, (lead(target) OVER w)::{"INTEGER" if classes else "DOUBLE"} AS label,
               {", ".join(c for v, c in columns.items() if v != spec.target)}, {spec.lagged_column},
               isodow(date)::INTEGER AS day_of_week, row_number() OVER w + 1 AS timepoint,
               (isodow(date) >= 5)::INTEGER AS is_weekend,
               {", ".join(trailing_feature_sql(*item) for item in spec.trailing_columns.items())}
        FROM panel WINDOW w AS (PARTITION BY id ORDER BY date)"""


def _train_pred_split_sql(source_sql: str) -> str:
    return f"""
        SELECT *, if(date = max(date) OVER (PARTITION BY id), 'pred', 'train') AS split
        FROM ({source_sql}) QUALIFY split = 'pred' OR label IS NOT NULL"""


def _train_val_pred_split_sql(source_sql: str) -> str:
    zero_fill_template = "if(t.split = 'pred', {0}, coalesce({0}, 0)) AS {0}"
    return f"""
        SELECT id, date,
               CASE WHEN t.split = 'pred' THEN 'pred'
                    WHEN row_number() OVER w <= 4 * count(label) OVER (PARTITION BY id) // 5
                    THEN 'train' ELSE 'val' END AS split,
               label, {format_each(zero_fill_template, TABULAR_FEATURES)},
               coalesce(date - lag(date) OVER w, if(t.split = 'pred', NULL, 0))::INTEGER
                   AS days_since_last_obs
        FROM ({_train_pred_split_sql(source_sql)}) t WINDOW w AS (PARTITION BY id ORDER BY date)"""


_SAFE_STDDEV = (
    "if(stddev_samp({0}) < 1e-12 * greatest(1, abs(avg({0}))), 1, stddev_samp({0}))"
)


def _standardize_sql(source_sql: str, feature_cols: list[str]) -> str:
    return f"""
        WITH unscaled AS ({source_sql}),
        scales AS (
            SELECT id, {format_each("avg({0}) AS m_{0}, " + _SAFE_STDDEV + " AS d_{0}", feature_cols)}
            FROM unscaled WHERE split = 'train' GROUP BY id)
        SELECT id, date, split, label, {format_each("({0} - m_{0}) / d_{0} AS {0}", feature_cols)}
        FROM unscaled JOIN scales USING (id)"""


def _prepared_sets_sql(source_sql: str, feature_cols: list[str]) -> str:
    return f"""
        SELECT * FROM ({_standardize_sql(source_sql, feature_cols)})
        WHERE split <> 'train' OR ({format_each("{0} BETWEEN -6 AND 6", feature_cols, " AND ")})"""


def tabular_sets_sql(source_sql: str) -> str:
    return _prepared_sets_sql(_train_pred_split_sql(source_sql), TABULAR_FEATURES)


def sequential_sets_sql(source_sql: str) -> str:
    return _prepared_sets_sql(
        _train_val_pred_split_sql(source_sql), SEQUENTIAL_FEATURES
    )


def all_variable_sets_sql(log_table: str = "observations") -> str:
    derived_cols = [
        name for name in SEQUENTIAL_FEATURES if name not in MOOD_STUDY.columns.values()
    ]
    return f"""
        WITH daily AS ({period_values_sql(log_table)}),
        days AS ({_train_val_pred_split_sql(supervised_sql(log_table))}),
        cells AS (
            SELECT id, date, split, variable,
                   CASE variable WHEN 'activity' THEN activity
                                 WHEN 'circumplex.arousal' THEN circumplex_arousal
                                 WHEN 'circumplex.valence' THEN circumplex_valence
                                 ELSE coalesce(value, 0) END AS x
            FROM (SELECT *, unnest((SELECT list(DISTINCT variable) FROM daily)) AS variable
                  FROM days)
            LEFT JOIN daily USING (id, date, variable) WHERE variable <> 'mood'),
        scales AS (
            SELECT id, variable, avg(x) AS mean, {_SAFE_STDDEV.format("x")} AS deviation
            FROM cells WHERE split = 'train' GROUP BY id, variable),
        vectors AS (
            SELECT id, date, list((x - mean) / deviation ORDER BY variable) AS variable_features,
                   max(abs((x - mean) / deviation)) AS extreme
            FROM cells JOIN scales USING (id, variable) GROUP BY id, date)
        SELECT id, date, split, label, variable_features,
               {", ".join(derived_cols)}
        FROM ({sequential_sets_sql(supervised_sql(log_table))}) JOIN vectors USING (id, date)
        WHERE split <> 'train' OR extreme <= 6"""


_FORWARD_BACKWARD_FILL = "coalesce(forward, backward)"
_EVENTS = (
    "(SELECT user_id AS id, ts AS time, event_type AS variable, value FROM events)"
)

SUPERVISED_FEATURES = supervised_sql()
SUPERVISED_FEATURES_DECAY = supervised_sql(
    level="decayed", total="decayed", label="filled"
)
SUPERVISED_FEATURES_CARRY = supervised_sql(
    level=_FORWARD_BACKWARD_FILL, total=_FORWARD_BACKWARD_FILL, label="filled"
)
SUPERVISED_FEATURES_CAUSAL = supervised_sql(level="forward")
SUPERVISED_FEATURES_ACROSS_IDS = supervised_sql(level=carry_across_ids_sql("linear"))
SUPERVISED_FEATURES_CARRY_ACROSS_IDS = supervised_sql(
    level=carry_across_ids_sql("observed"),
    total=carry_across_ids_sql("observed"),
    label="filled",
)

EVENTS_SUPERVISED_FEATURES = f"""
    SELECT id AS user_id, * EXCLUDE (id) FROM ({supervised_sql(_EVENTS, PRODUCT_EVENTS)})"""

TEMPORAL_SPLIT = f"""
    SELECT id, date, split, label, days_since_last_obs
    FROM ({_train_val_pred_split_sql(SUPERVISED_FEATURES)})"""

PREPARE_TABULAR_VALUES = tabular_sets_sql(SUPERVISED_FEATURES)
PREPARE_TABULAR_CLASSES = tabular_sets_sql(supervised_sql(classes=True))
PREPARE_SEQUENTIAL_VALUES = sequential_sets_sql(SUPERVISED_FEATURES)
PREPARE_SEQUENTIAL_CLASSES = sequential_sets_sql(supervised_sql(classes=True))
PREPARE_ALL_VARIABLES = all_variable_sets_sql()

SCALER_STATISTICS = f"""
    SELECT id, feature, count(x) AS value_count, avg(x) AS mean,
           {_SAFE_STDDEV.format("x")} AS deviation
    FROM (SELECT id, unnest([{sql_literals(TABULAR_FEATURES)}]) AS feature,
                 unnest([{", ".join(TABULAR_FEATURES)}]) AS x
          FROM ({SUPERVISED_FEATURES}) WHERE label IS NOT NULL)
    GROUP BY id, feature"""

OUTLIER_REPORT = f"""
    SELECT count(*) AS rows_before, count(*) FILTER (has_null) AS rows_with_null,
           count(*) FILTER (NOT has_null AND is_far) AS rows_beyond_limit,
           count(*) FILTER (has_null OR is_far) AS rows_removed,
           count(*) FILTER (has_null OR is_far) / nullif(count(*), 0) AS share_removed
    FROM (SELECT {format_each("{0} IS NULL", TABULAR_FEATURES, " OR ")} AS has_null,
                 {format_each("abs({0}) > 6", TABULAR_FEATURES, " OR ")} AS is_far
          FROM ({_standardize_sql(_train_pred_split_sql(SUPERVISED_FEATURES), TABULAR_FEATURES)})
          WHERE split = 'train')"""

ASSEMBLE_MODEL_INPUTS = f"""
    WITH prepared AS ({PREPARE_SEQUENTIAL_CLASSES}),
    people AS (
        SELECT id, row_number() OVER (ORDER BY id) - 1 AS id_index
        FROM (SELECT DISTINCT id FROM prepared WHERE split = 'train'))
    SELECT id, date, split, id_index, [{", ".join(SEQUENTIAL_FEATURES)}]::FLOAT[] AS x,
           label::BIGINT AS y
    FROM prepared LEFT JOIN people USING (id)"""
