"""DuckDB SQL equivalents of the queries in `morrow.queries.profiling`."""

from morrow.queries.common_sql import sql_literals, period_values_sql
from morrow.spec import MOOD_STUDY

_CLEANED_LOG = "(SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM observations)"

PROFILE_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           CASE WHEN '{name}' <> 'value'
                THEN (SELECT count(*) FROM (SELECT DISTINCT {name} FROM {_CLEANED_LOG}))
           END AS distinct_count
    FROM {_CLEANED_LOG}""" for name in ("id", "time", "variable", "value"))

PERSON_SUMMARY = """
    SELECT id, count(*) AS row_count, min(time)::DATE AS first_date, max(time)::DATE AS last_date,
           (max(time)::DATE - min(time)::DATE + 1)::INTEGER AS span_days,
           count(DISTINCT time::DATE) AS observed_days
    FROM observations GROUP BY id"""

VARIABLE_SUMMARY = f"""
    SELECT variable, count(*) AS row_count, count(*) - count(value) AS null_count,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM {_CLEANED_LOG} GROUP BY variable"""

VARIABLES_WITH_NULLS = f"""
    SELECT variable, count(*) - count(value) AS null_count, count(*) AS row_count
    FROM {_CLEANED_LOG} GROUP BY variable HAVING count(value) < count(*)"""

NULL_VALUE_PAIRS = f"""
    SELECT id, variable, count(*) - count(value) AS null_count, count(*) AS row_count
    FROM {_CLEANED_LOG} GROUP BY id, variable HAVING count(value) < count(*)"""

_COVERAGE_CELLS = ", ".join(
    f"nullif(count(*) FILTER (variable = '{variable}'), 0) AS {column}"
    for variable, column in MOOD_STUDY.columns.items()
)

COVERAGE_MATRIX = f"""
    SELECT id, {_COVERAGE_CELLS},
           nullif(count(*) - count(*) FILTER (variable IN ({sql_literals(MOOD_STUDY.columns)})), 0)
               AS other_rows
    FROM observations GROUP BY id"""

VALUE_HISTOGRAMS = """
    WITH measured AS (
        SELECT variable, value FROM observations WHERE variable IS NOT NULL AND isfinite(value)),
    ranges AS (
        SELECT variable,
               min(value) - CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS lo,
               max(value) + CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS hi
        FROM measured GROUP BY variable),
    counts AS (
        SELECT variable, least(floor(20 * (value - lo) / (hi - lo)), 19) AS bin, count(*) AS n
        FROM measured JOIN ranges USING (variable) GROUP BY ALL),
    bins AS (SELECT variable, lo, hi, unnest(range(20)) AS bin FROM ranges)
    SELECT variable, bin::INTEGER AS bin, lo + bin * (hi - lo) / 20 AS lower_edge,
           lo + (bin + 1) * (hi - lo) / 20 AS upper_edge, coalesce(n, 0) AS row_count
    FROM bins LEFT JOIN counts USING (variable, bin)"""

CROSS_PERSON_TREND = f"""
    SELECT date, variable, count(*) AS id_count, avg(value) AS mean_value
    FROM ({period_values_sql()}) WHERE value IS NOT NULL GROUP BY date, variable"""

TRENDS_BY_INTERVAL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, date AS bucket_start, variable, count(*) AS id_count,
           avg(value) AS mean_value
    FROM ({period_values_sql(period=f"time_bucket(INTERVAL '{duration}', time)")})
    WHERE value IS NOT NULL GROUP BY date, variable"""
    for grain, duration in {"6h": "6 hours", "1w": "1 week", "1mo": "1 month"}.items()
)

MOOD_RATINGS = (
    f"SELECT row_no, id, time, value FROM {_CLEANED_LOG} WHERE variable = 'mood'"
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

VALIDATED_LINES = f"""
    WITH cut AS (
        SELECT file_name, line,
               regexp_full_match(line || ',', '(?:{_FIELD_PATTERN},){{5}}') AS is_record,
               [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] AS fields
        FROM export_lines),
    texts AS (SELECT *, [nullif(nullif(f, 'NA'), '') FOR f IN fields] AS t FROM cut)
    SELECT file_name, line, t[2] AS id, try_cast(t[3] AS TIMESTAMP) AS time, t[4] AS variable,
           try_cast(t[5] AS DOUBLE) AS value,
           CASE WHEN line = '' THEN 'ignored'
                WHEN NOT is_record THEN 'bad_shape'
                WHEN fields[2:5] = ['id', 'time', 'variable', 'value'] THEN 'ignored'
                WHEN t[3] IS NOT NULL
                     AND (NOT regexp_full_match(t[3], '{_TIMESTAMP_PATTERN}') OR time IS NULL OR year(time) < 1)
                     THEN 'bad_time'
                WHEN t[5] IS NOT NULL
                     AND (NOT regexp_full_match(t[5], '{_NUMBER_PATTERN}') OR isfinite(value) IS NOT TRUE)
                     THEN 'bad_value'
                ELSE 'accepted' END AS verdict
    FROM texts"""

CSV_REJECT_REPORT = f"""
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (verdict = 'ignored') AS ignored,
           count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
           count(*) FILTER (verdict = 'bad_time') AS bad_time,
           count(*) FILTER (verdict = 'bad_value') AS bad_value,
           count(*) FILTER (verdict = 'accepted') AS accepted
    FROM ({VALIDATED_LINES}) GROUP BY file_name"""

CSV_REJECTED_LINES = f"""
    SELECT file_name, line, verdict AS reason FROM ({VALIDATED_LINES})
    WHERE verdict NOT IN ('accepted', 'ignored')"""
