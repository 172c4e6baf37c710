"""DuckDB SQL equivalents of the queries in `morrow.queries.evaluation`."""

from morrow.queries.common_sql import RATED_DAYS

_SCORED = """(
    SELECT *, actual - predicted AS e FROM scored_days
    WHERE isfinite(actual) AND isfinite(predicted))"""

_HAS_VALID_LOGITS = (
    "len(logits) > 0 AND len([z FOR z IN logits IF isfinite(z)]) = len(logits)"
)
_TOP_CLASS = "(list_position(logits, list_max(logits)) - 1)::INTEGER"
_CLASSIFIED = f"""(
    SELECT *, {_TOP_CLASS} AS predicted FROM class_logits
    WHERE label IS NOT NULL AND {_HAS_VALID_LOGITS})"""

_MAE_AND_MSE = "avg(abs(e)) AS mae, avg(e * e) AS mse"
_MAPE = "100 * avg(abs(e / nullif(actual, 0))) AS mape"
_R2 = "CASE WHEN count(DISTINCT actual) > 1 THEN 1 - avg(e * e) / var_pop(actual) END AS r2"

REGRESSION_METRICS = f"""
    SELECT model, split, count(*) AS row_count, count(*) FILTER (actual = 0) AS zero_actuals,
           {_MAE_AND_MSE}, {_MAPE}, 100 * avg(e * e / nullif(actual, 0)) AS mspe, {_R2}
    FROM {_SCORED} GROUP BY model, split"""

DAILY_AVERAGE_ERROR = f"""
    SELECT model, split, count(*) AS date_count, sqrt(avg(e * e)) AS rmse, avg(e) AS mean_error
    FROM (SELECT model, split, avg(e) AS e FROM {_SCORED} GROUP BY model, split, date)
    GROUP BY model, split"""

PREDICTED_VS_ACTUAL = f"""
    WITH points AS (
        SELECT model, split, least(greatest(floor(2 * actual), 0), 20)::INTEGER AS actual_bin,
               least(greatest(floor(2 * predicted), 0), 20)::INTEGER AS predicted_bin,
               count(*) AS row_count
        FROM {_SCORED} GROUP BY ALL),
    ends AS (
        SELECT model, split, min(actual) AS line_min, max(actual) AS line_max
        FROM {_SCORED} GROUP BY ALL)
    SELECT * FROM points JOIN ends USING (model, split)"""

RANK_MODELS = f"""
    SELECT *, (row_number() OVER (ORDER BY round(val_loss, 9), model))::INTEGER AS place
    FROM (SELECT model, count(*) FILTER (split = 'val') AS val_rows,
                 avg(e * e) FILTER (split = 'val') AS val_loss,
                 avg(e * e) FILTER (split = 'train') AS train_loss
          FROM {_SCORED} GROUP BY model)
    WHERE val_rows > 0"""

PERSISTENCE_BASELINE = f"""
    WITH rated AS ({RATED_DAYS}),
    cases AS (
        SELECT b.mood AS actual, b.mood - a.mood AS e, a.mood_class = b.mood_class AS is_hit,
               if(row_number() OVER (PARTITION BY a.id ORDER BY a.date)
                  <= 4 * count(*) OVER (PARTITION BY a.id) // 5, 'train', 'val') AS split
        FROM rated a JOIN rated b ON a.id = b.id AND b.date = a.date + 1)
    SELECT split, count(*) AS row_count, {_MAE_AND_MSE}, {_R2}, avg(is_hit::INTEGER) AS accuracy
    FROM cases GROUP BY split"""

CLASSES_FROM_LOGITS = f"""
    SELECT score_id, model, id, date, CASE WHEN {_HAS_VALID_LOGITS} THEN {_TOP_CLASS} END AS predicted,
           predicted / 2 AS predicted_mood
    FROM class_logits"""

CLASSIFIER_METRICS = f"""
    SELECT model, split, count(*) AS row_count, avg((label = predicted)::INTEGER) AS accuracy,
           {_MAE_AND_MSE}, {_MAPE}, {_R2}
    FROM (SELECT *, label / 2 AS actual, label / 2 - predicted / 2 AS e FROM {_CLASSIFIED})
    GROUP BY model, split"""

CLASSIFICATION_REPORT = f"""
    WITH labeled AS (
        SELECT model, split, label AS mood_class, count(*) AS n,
               avg((label = predicted)::INTEGER) AS r
        FROM {_CLASSIFIED} GROUP BY ALL),
    guessed AS (
        SELECT model, split, predicted AS mood_class, avg((label = predicted)::INTEGER) AS p
        FROM {_CLASSIFIED} GROUP BY ALL),
    classes AS (
        SELECT model, split, 'class' AS kind, mood_class, coalesce(p, 0) AS precision,
               coalesce(r, 0) AS recall, if(p + r > 0, 2 * p * r / (p + r), 0) AS f1,
               coalesce(n, 0) AS support
        FROM labeled FULL JOIN guessed USING (model, split, mood_class))
    SELECT * FROM classes
    UNION ALL
    SELECT model, split, 'macro', NULL, avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY model, split
    UNION ALL
    SELECT model, split, 'weighted', NULL, weighted_avg(precision, support),
           weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
    FROM classes GROUP BY model, split"""


def _shares(relation: str) -> str:
    """Build SQL for the logit ``z`` and soft-label probability ``q`` per row and class ``c``."""
    return f"""
        WITH cells AS (
            SELECT score_id, model, split, label, unnest(range(len(logits))) AS c,
                   unnest(logits)::DOUBLE AS z
            FROM {relation} WHERE label IS NOT NULL),
        heights AS (
            SELECT *, exp(-0.1 * (pow(c - label, 2) - min(pow(c - label, 2)) OVER w)) AS height,
                   z - max(z) OVER w AS shifted
            FROM cells WINDOW w AS (PARTITION BY score_id))
        SELECT *, height / sum(height) OVER (PARTITION BY score_id) AS q FROM heights"""


ORDINAL_SOFT_LABELS = f"""
    SELECT score_id, label, list(q ORDER BY c) AS soft_label
    FROM ({_shares("class_logits")}) GROUP BY score_id, label"""

ORDINAL_LOSS = f"""
    SELECT model, split, count(*) AS row_count, avg(loss) AS loss
    FROM (SELECT model, split,
                 sum(CASE WHEN q > 0 THEN q * (ln(q) - shifted) END) + ln(sum(exp(shifted))) AS loss
          FROM ({_shares(_CLASSIFIED)}) GROUP BY model, split, score_id)
    GROUP BY model, split"""
