"""Test the jobs that use a saved network: cold-start enrollment and forecast reconciliation."""

import pandas as pd
import pytest

from morrow.plans.prepare import Preparation
from morrow.plans.settlement import reconcile_forecast
from morrow.queries.networks_sql import SCORE_SAVED_REGRESSOR
from morrow.queries.uploads_sql import MERGE_LATE_UPLOADS
from morrow.sources.tables import LOG_SCHEMA
from tests.frames import create_df, collect_sorted_tuples
from tests.studies import make_timestamp, make_date


def build_cold_start_errors_sql(embeddings_sql: str, stage: str) -> str:
    """Build SQL for the MSE of each id without a saved embedding, scored with `embeddings_sql`."""
    scored_sql = SCORE_SAVED_REGRESSOR.replace(
        "observations", f"({MERGE_LATE_UPLOADS})"
    )
    return f"""
        SELECT id, count(*) FILTER (split = 'train') AS train_rows,
               count(*) FILTER (split = 'val') AS val_rows,
               avg((actual - predicted) ** 2) FILTER (split = 'train') AS train_mse_{stage},
               avg((actual - predicted) ** 2) FILTER (split = 'val') AS val_mse_{stage}
        FROM ({scored_sql.replace("id_embeddings", embeddings_sql)}) ANTI JOIN id_embeddings USING (id)
        GROUP BY id HAVING train_rows > 0"""


def test_class_forecasts_are_reconciled_with_finite_same_day_ratings(spark, output):
    rows = [
        ("rated", make_date(1), 12),
        ("blank", make_date(1), 12),
        ("late", make_date(1), 12),
        ("exact", make_date(2), 8),
    ]
    forecast_df = create_df(spark, "id string, forecast_date date, predicted int", rows)
    observations = [
        *(
            ("rated", make_timestamp(1), "mood", value)
            for value in (6, 9, 9, None, float("inf"))
        ),
        ("rated", make_timestamp(1), "Mood", 1),
        ("blank", make_timestamp(1), "mood", None),
        ("late", make_timestamp(2), "mood", 5),
        ("exact", make_timestamp(2), "mood", 4),
        ("unforecast", make_timestamp(1), "mood", 5),
    ]
    log_df = create_df(spark, LOG_SCHEMA, observations)
    reconciled_df = reconcile_forecast(
        forecast_df, log_df, output, Preparation(classes=True)
    )
    assert collect_sorted_tuples(
        reconciled_df, "id", "rating_count", "actual", "error"
    ) == [
        ("blank", 0, None, None),
        ("exact", 1, 4, 0),
        ("late", 0, None, None),
        ("rated", 3, 8, 2),
    ]
    assert list(pd.read_parquet(f"{output}/summary").iloc[0]) == pytest.approx(
        [4, 2, 1, 2, 0.5]
    )
