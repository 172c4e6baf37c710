"""DuckDB SQL equivalents of the queries in `morrow.queries.panels`."""

from morrow.queries.common_sql import period_values_sql, readings_sql
from morrow.spec import MOOD_STUDY

_COLUMNS = ", ".join(MOOD_STUDY.columns.values())


def _panel_sql(period_expr: str) -> str:
    pivot_exprs = ", ".join(
        f"max(value) FILTER (variable = '{variable}') AS {column}"
        for variable, column in MOOD_STUDY.columns.items()
    )
    return f"SELECT id, date, {pivot_exprs} FROM ({period_values_sql(period=period_expr)}) GROUP BY id, date"


def _fill_gaps_sql(source_sql: str, step_days: int) -> str:
    return f"""
        WITH panel AS (SELECT *, true AS is_observed FROM ({source_sql})),
        calendar AS (
            SELECT id,
                   unnest(generate_series(min(date), max(date), INTERVAL {step_days} DAY))::DATE AS date
            FROM panel GROUP BY id)
        SELECT id, date, is_observed IS NULL AS is_added, {_COLUMNS}
        FROM calendar LEFT JOIN panel USING (id, date)"""


RESAMPLE_LONG = f"""
    SELECT id, date, variable, count(*) AS row_count, count(value) AS value_count,
           coalesce(sum(value), 0) AS value_sum, avg(value) AS value_mean
    FROM ({readings_sql()}) GROUP BY id, date, variable"""

DAILY_PANEL = _panel_sql("time::DATE")

DAILY_PANEL_ALL_VARIABLES = f"""
    WITH daily AS ({period_values_sql()}),
    cells AS (
        SELECT id, date, unnest((SELECT list(DISTINCT variable) FROM daily)) AS variable
        FROM (SELECT DISTINCT id, date FROM daily))
    SELECT id, date, list(value ORDER BY variable) AS daily_values
    FROM cells LEFT JOIN daily USING (id, date, variable) GROUP BY id, date"""

HOURLY_PANEL = f"""
    SELECT id, date AS bucket_start, {_COLUMNS} FROM ({_panel_sql("date_trunc('hour', time)")})"""

WEEKLY_PANEL = f"""
    SELECT id, date AS week_start, {_COLUMNS}
    FROM ({_fill_gaps_sql(_panel_sql("date_trunc('week', time)::DATE"), 7)})"""

FILL_DATE_GAPS = _fill_gaps_sql(DAILY_PANEL, 1)

LATEST_ROWS = f"""
    WITH panel AS ({DAILY_PANEL}),
    ends AS (SELECT id, max(date) AS date, count(*) - 1 AS history_days FROM panel GROUP BY id)
    SELECT id, date, history_days, {_COLUMNS} FROM ends JOIN panel USING (id, date)"""

HISTORY_ROWS = (
    f"SELECT * FROM ({DAILY_PANEL}) QUALIFY date < max(date) OVER (PARTITION BY id)"
)

SORTED_PANEL_EXPORT = f"""
    SELECT row_number() OVER (ORDER BY id, date) - 1 AS position, * FROM ({DAILY_PANEL})"""
