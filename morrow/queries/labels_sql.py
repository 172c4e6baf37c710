"""DuckDB SQL equivalents of the queries in `morrow.queries.labels`."""

from morrow.queries.common_sql import RATED_DAYS

MOOD_CLASSES = f"SELECT *, mood_class / 2 AS decoded_mood FROM ({RATED_DAYS})"

FILTER_RARE_CLASSES = f"""
    SELECT id, date, mood_class, count(*) OVER (PARTITION BY mood_class) AS class_days
    FROM ({RATED_DAYS}) QUALIFY class_days >= 2"""

CLASS_WEIGHTS = f"""
    SELECT DISTINCT id, mood_class,
           count(*) OVER own_class AS id_days,
           count(*) OVER own / (count(DISTINCT mood_class) OVER own * count(*) OVER own_class)
               AS id_weight,
           count(*) OVER pooled_class AS pooled_days,
           count(*) OVER () / (count(DISTINCT mood_class) OVER () * count(*) OVER pooled_class)
               AS pooled_weight
    FROM ({RATED_DAYS})
    WINDOW own AS (PARTITION BY id), own_class AS (PARTITION BY id, mood_class),
           pooled_class AS (PARTITION BY mood_class)"""

ENCODE_IDS = """
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS id_index
    FROM (SELECT DISTINCT id FROM observations WHERE id IS NOT NULL)"""

CONTIGUOUS_FOLDS = f"""
    SELECT id, date, row_number() OVER w - 1 AS position, (ntile(5) OVER w - 1)::INTEGER AS fold
    FROM ({RATED_DAYS}) WINDOW w AS (ORDER BY id, date)"""

STRATIFIED_FOLDS = f"""
    WITH ordered AS (SELECT *, row_number() OVER (ORDER BY id, date) AS n FROM ({RATED_DAYS})),
    days AS (
        SELECT *, min(n) OVER w AS first_seen, row_number() OVER w AS place
        FROM ordered WINDOW w AS (PARTITION BY mood_class ORDER BY n)),
    slots AS (
        SELECT mood_class, (row_number() OVER (ORDER BY first_seen, n) - 1) % 5 AS fold FROM days),
    quotas AS (
        SELECT *, row_number() OVER (PARTITION BY mood_class ORDER BY fold) AS place FROM slots)
    SELECT id, date, mood_class, fold::INTEGER AS fold
    FROM days JOIN quotas USING (mood_class, place)"""
