"""DuckDB SQL equivalents of the queries in `morrow.queries.networks` that need no training."""

from morrow.queries.common_sql import format_each
from morrow.queries.preparation_sql import (
    PREPARE_SEQUENTIAL_CLASSES,
    PREPARE_SEQUENTIAL_VALUES,
    SEQUENTIAL_FEATURES,
)
from morrow.queries.uploads_sql import MERGE_LATE_UPLOADS


def _network_outputs_sql(prepared_sql: str, model_name: str) -> str:
    """Build forward-pass SQL returning one ``output`` per prepared day and head ``unit``."""
    return f"""
        WITH units AS (
            SELECT layer, unit, weights::DOUBLE[] AS weights, bias::DOUBLE AS bias,
                   state_bias::DOUBLE AS state_bias
            FROM network_weights WHERE model = '{model_name}'),
        days AS (
            SELECT id, date, split, label AS actual,
                   [{format_each("coalesce({0}, 0)", SEQUENTIAL_FEATURES)}]
                   || coalesce({model_name}_vector, [0, 0, 0, 0, 0, 0, 0, 0])::DOUBLE[] AS u,
                   unnest(['reset', 'update', 'candidate']) AS layer
            FROM ({prepared_sql}) LEFT JOIN id_embeddings USING (id)),
        gates AS (
            SELECT id, date, split, actual, unit,
                   1 / (1 + exp(-max(a + state_bias) FILTER (layer = 'reset'))) AS r,
                   1 / (1 + exp(-max(a + state_bias) FILTER (layer = 'update'))) AS z,
                   max(a) FILTER (layer = 'candidate') AS n,
                   max(state_bias) FILTER (layer = 'candidate') AS n_bias
            FROM (SELECT * EXCLUDE (u, weights), list_dot_product(weights, u) + bias AS a
                  FROM days JOIN units USING (layer))
            GROUP BY id, date, split, actual, unit),
        states AS (
            SELECT id, date, split, actual, 'head' AS layer,
                   list((1 - z) * tanh(n + r * n_bias) ORDER BY unit) AS h
            FROM gates GROUP BY id, date, split, actual)
        SELECT id, date, split, actual, unit, list_dot_product(weights, h) + bias AS output
        FROM states JOIN units USING (layer)"""


SCORE_SAVED_CLASSIFIER = f"""
    SELECT id, date, split, actual, unit AS predicted, output AS top_logit,
           unit / 2 AS predicted_mood
    FROM ({_network_outputs_sql(PREPARE_SEQUENTIAL_CLASSES, "classifier")})
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY output DESC, unit) = 1"""

SCORE_SAVED_REGRESSOR = f"""
    SELECT id, date, split, actual, output AS predicted
    FROM ({_network_outputs_sql(PREPARE_SEQUENTIAL_VALUES, "regressor")})"""

SETTLE_FORECASTS = f"""
    WITH forecasts AS (
        SELECT id, date + 1 AS forecast_date, predicted
        FROM ({SCORE_SAVED_REGRESSOR}) WHERE split = 'pred'),
    ratings AS (
        SELECT id, time::DATE AS forecast_date, value
        FROM ({MERGE_LATE_UPLOADS}) WHERE variable = 'mood' AND isfinite(value))
    SELECT id, forecast_date, predicted, count(value) AS rating_count, avg(value) AS actual,
           actual - predicted AS error
    FROM forecasts LEFT JOIN ratings USING (id, forecast_date)
    GROUP BY id, forecast_date, predicted"""
