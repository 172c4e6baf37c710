"""Test that forecasting jobs score the expected rows and beat naive baselines on held-out days."""

import json
import os
from concurrent.futures import wait
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from morrow.models.gated.network import OrdinalLoss, SquaredLoss
from morrow.plans.forests import backtest, rescore
from morrow.queries.preparation_sql import (
    PREPARE_SEQUENTIAL_CLASSES,
    PREPARE_SEQUENTIAL_VALUES,
    PREPARE_TABULAR_CLASSES,
    PREPARE_TABULAR_VALUES,
    SUPERVISED_FEATURES_CAUSAL,
    TABULAR_FEATURES,
    sequential_sets_sql,
    supervised_sql,
    tabular_sets_sql,
)
from morrow.queries.uploads_sql import MERGE_LATE_UPLOADS
from morrow.sources.tables import read_observations
from tests.compare import assert_same_rows, run_sql
from tests.frames import create_log_df

ROW_COLUMNS = ["id", "date", "split", "actual"]


def build_validation_split_sql(sets_sql: str) -> str:
    return f"""
        SELECT id, date,
               CASE WHEN split = 'train' AND row_number() OVER (PARTITION BY id ORDER BY date)
                         > 4 * count(label) OVER (PARTITION BY id) // 5
                    THEN 'val' ELSE split END AS split,
               label AS actual
        FROM ({sets_sql})"""


def build_trained_people_sql(sets_sql: str) -> str:
    return f"FROM ({build_validation_split_sql(sets_sql)}) QUALIFY bool_or(split = 'train') OVER (PARTITION BY id)"


POOLED_ROWS_SQL = build_validation_split_sql(
    f"FROM ({PREPARE_TABULAR_CLASSES}) QUALIFY count(label) OVER (PARTITION BY label) <> 1"
)
AFFECTED_IDS_SQL = """
    SELECT unnest([u.id, o.id]) FROM late_uploads u LEFT JOIN observations o USING (row_no)"""


def get_model_name(query) -> str:
    return query.__name__.removeprefix("forecast_")


def split_train_val(scored_pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return (
        scored_pdf[scored_pdf.split == "train"],
        scored_pdf[scored_pdf.split == "val"],
    )


def to_mood_scale(scored_df) -> pd.DataFrame:
    scored_pdf = scored_df.toPandas()
    if dict(scored_df.dtypes)["predicted"] == "int":
        scored_pdf[["actual", "predicted"]] *= 0.5
    return scored_pdf


def mae(scored_pdf: pd.DataFrame, predicted) -> float:
    return (scored_pdf.actual - predicted).abs().mean()


def mse(scored_pdf: pd.DataFrame, predicted) -> float:
    return ((scored_pdf.actual - predicted) ** 2).mean()


def test_backtest_has_no_lookahead_bias(spark, output):
    moods = list(np.random.default_rng(0).uniform(1, 10, 45))
    log_df = create_log_df(
        spark, {("ann", "mood"): moods, ("twin", "mood"): [*moods[:31], *[1.0] * 14]}
    )
    predicted = (
        backtest(log_df, output).toPandas().pivot(index="date", columns="id").predicted
    )
    matches = list(predicted.ann == predicted.twin)
    assert all(matches[:-13]) and not all(matches[-13:])
