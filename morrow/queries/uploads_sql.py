"""DuckDB SQL equivalents of the queries in `morrow.queries.uploads`, each as a full refresh."""

from morrow.queries.common_sql import format_each, period_values_sql
from morrow.queries.preparation_sql import (
    SCALER_STATISTICS,
    TABULAR_FEATURES,
    supervised_sql,
)

MERGE_LATE_UPLOADS = """
    SELECT row_no, id, time, variable, value, batch_no
    FROM (SELECT * FROM observations UNION ALL BY NAME SELECT * FROM late_uploads)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY batch_no DESC NULLS LAST) = 1"""

DAILY_VALUES_UPSERT = f"""
    SELECT id, date, variable, row_count, value AS daily_value
    FROM ({period_values_sql(f"({MERGE_LATE_UPLOADS})")})"""

SUPERVISED_FEATURES_REFRESH = supervised_sql(f"({MERGE_LATE_UPLOADS})")

_SCALED_FEATURE_TEMPLATE = (
    "max(({0} - mean) / deviation) FILTER (feature = '{0}') AS {0}"
)

RESCALE_WITH_SAVED_STATISTICS = f"""
    SELECT id, date, {format_each(_SCALED_FEATURE_TEMPLATE, TABULAR_FEATURES)}
    FROM (FROM ({SUPERVISED_FEATURES_REFRESH}) QUALIFY date = max(date) OVER (PARTITION BY id))
    JOIN ({SCALER_STATISTICS}) USING (id)
    GROUP BY id, date"""
