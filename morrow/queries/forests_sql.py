"""DuckDB SQL equivalents of the random forest queries, excluding model predictions."""

from morrow.queries.preparation_sql import SUPERVISED_FEATURES_CAUSAL

POOLED_BACKTEST_DAYS = f"""
    WITH days AS (
        SELECT *, date_trunc('month', date)::DATE AS month_start
        FROM ({SUPERVISED_FEATURES_CAUSAL}) WHERE label IS NOT NULL)
    SELECT id, date, month_start,
           count(*) OVER earlier AS train_rows, avg(label) OVER earlier AS train_mean,
           lagged_mood AS persistence, label AS actual
    FROM days
    WINDOW earlier AS (ORDER BY month_start RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
    QUALIFY train_rows > 0"""
