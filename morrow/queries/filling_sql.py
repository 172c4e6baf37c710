"""DuckDB SQL equivalents of the queries in `morrow.queries.filling`."""

from morrow.queries.common_sql import (
    RATED_DAYS,
    carry_across_ids_sql,
    filled_series_sql,
    sql_literals,
    period_values_sql,
)
from morrow.spec import MOOD_STUDY

_IS_AVERAGED = f"variable IN ({sql_literals(MOOD_STUDY.averaged)})"
_SERIES = filled_series_sql(
    period_values_sql(), [*MOOD_STUDY.averaged, "call", "screen", "sms"]
)

IMPUTE_INTERPOLATE = f"""
    SELECT id, date, variable, observed, CASE WHEN {_IS_AVERAGED} THEN s.linear END AS linear,
           CASE WHEN {_IS_AVERAGED} THEN coalesce(s.linear, forward, backward)
                ELSE coalesce(observed, 0) END AS filled
    FROM ({_SERIES}) s"""

IMPUTE_DECAY = (
    f"SELECT id, date, variable, observed, decayed AS filled FROM ({_SERIES})"
)

IMPUTE_CARRY = f"""
    SELECT id, date, variable, observed, forward, backward, coalesce(forward, backward) AS filled
    FROM ({_SERIES})"""

IMPUTE_CARRY_ACROSS_IDS = f"""
    SELECT id, date, variable, observed, {carry_across_ids_sql("observed")} AS filled,
           {carry_across_ids_sql("CASE WHEN observed IS NOT NULL THEN id END")} AS source_id
    FROM ({_SERIES})"""

COMPARE_IMPUTATIONS = f"""
    SELECT id, date, variable, observed,
           CASE WHEN variable = 'mood' THEN observed
                ELSE coalesce(linear, forward, backward) END AS interpolated,
           decayed, interpolated - decayed AS difference
    FROM ({_SERIES}) WHERE {_IS_AVERAGED}"""

ROLLING_FEATURES = f"""
    SELECT *, rolling_sum / 3 AS rolling_mean FROM (
        SELECT id, date, variable, observed,
               lag(observed, 2) OVER w + lag(observed) OVER w + observed AS rolling_sum
        FROM ({_SERIES}) WINDOW w AS (PARTITION BY id, variable ORDER BY date))"""

IMPUTATION_HOLDOUT_ERROR = f"""
    WITH hidden AS (
        SELECT variable, value, lag(value) OVER w AS p, lead(value) OVER w AS n,
               date - lag(date) OVER w AS gap, lead(date) OVER w - lag(date) OVER w AS span,
               avg(value) OVER (PARTITION BY id, variable ORDER BY date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                                EXCLUDE CURRENT ROW) AS m
        FROM ({period_values_sql()}) WHERE {_IS_AVERAGED} AND value IS NOT NULL
        WINDOW w AS (PARTITION BY id, variable ORDER BY date)),
    estimates AS (
        SELECT variable, value, unnest(['carry', 'interpolate', 'decay']) AS technique,
               unnest([p, p + (n - p) * gap / span, m + (p - m) * pow(0.9::DOUBLE, gap)]) AS guess
        FROM hidden WHERE span IS NOT NULL)
    SELECT variable, technique, count(*) AS day_count, avg(abs(value - guess)) AS mae,
           sqrt(avg(pow(value - guess, 2))) AS rmse
    FROM estimates GROUP BY variable, technique"""

LABEL_LEAK_CHECK = f"""
    WITH steps AS (
        SELECT mood AS label, lag(mood) OVER w AS p, date - lag(date) OVER w AS gap
        FROM ({RATED_DAYS}) WINDOW w AS (PARTITION BY id ORDER BY date)),
    pairs AS (
        SELECT 'observed' AS source, label, p AS feature FROM steps WHERE gap = 1
        UNION ALL SELECT 'carried', label, p FROM steps WHERE gap > 1
        UNION ALL SELECT 'interpolated', label, p + (label - p) * (gap - 1) / gap
                  FROM steps WHERE gap > 1)
    SELECT source, count(*) AS pair_count, avg(abs(label - feature)) AS mae,
           CASE WHEN stddev_pop(feature) >= 1e-9 AND stddev_pop(label) >= 1e-9
                THEN corr(feature, label) END AS correlation
    FROM pairs GROUP BY source"""
