"""Imputation queries and diagnostics for the study's main variables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from morrow.functions import series
from morrow.operators import diagnostics
from morrow.operators.impute import Technique, carry_across_ids, impute_column
from morrow.operators.resample import (
    build_dense_panel,
    observed_daily_means,
    unpivot_panel,
)
from morrow.sources.tables import read_observations
from morrow.spec import MOOD_STUDY

_WITHOUT_APPS = replace(MOOD_STUDY, totals=("call", "screen", "sms"))
_AVERAGED_ONLY = replace(MOOD_STUDY, totals=(), trailing=())


def impute_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate ratings and activity, and fill missing usage with zero."""

    def build_measures(col_name: str) -> dict[str, Column]:
        if col_name in _WITHOUT_APPS.total_columns:
            return {
                "linear": lit(None).cast("double"),
                "filled": series.zero_fill(col_name),
            }
        return {
            "linear": series.interpolate_linear(col_name),
            "filled": impute_column(col_name, Technique.INTERPOLATE),
        }

    return unpivot_panel(
        _load_main_panel(spark, data_dir), _WITHOUT_APPS, build_measures
    )


def impute_decay(
    spark: SparkSession, data_dir: str, rate: float = series.DECAY_RATE
) -> DataFrame:
    """Impute missing days by decaying the last observed value toward the person's mean."""

    def build_measures(col_name: str) -> dict[str, Column]:
        return {"filled": series.decay_fill(col_name, rate)}

    return unpivot_panel(
        _load_main_panel(spark, data_dir), _WITHOUT_APPS, build_measures
    )


def impute_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward and backward fills, then coalesce them in that order."""

    def build_measures(col_name: str) -> dict[str, Column]:
        return {
            "forward": series.forward_fill(col_name),
            "backward": series.backward_fill(col_name),
        }

    long_df = unpivot_panel(
        _load_main_panel(spark, data_dir), _WITHOUT_APPS, build_measures
    )
    return long_df.withColumn("filled", coalesce("forward", "backward"))


def impute_carry_across_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls across id boundaries in the sorted panel and record each value's source id."""

    def build_measures(col_name: str) -> dict[str, Column]:
        return {
            "filled": col(f"{col_name}_carried.value"),
            "source_id": col(f"{col_name}_carried.id"),
        }

    panel_df = carry_across_ids(
        _load_main_panel(spark, data_dir), list(_WITHOUT_APPS.columns.values())
    )
    return unpivot_panel(panel_df, _WITHOUT_APPS, build_measures)


def compare_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare interpolation with decay imputation. As in preparation, mood is not interpolated."""

    def build_measures(col_name: str) -> dict[str, Column]:
        is_target = col_name == MOOD_STUDY.target_column
        return {
            "interpolated": (
                col(col_name)
                if is_target
                else impute_column(col_name, Technique.INTERPOLATE)
            ),
            "decayed": impute_column(col_name, Technique.DECAY),
        }

    long_df = unpivot_panel(
        build_dense_panel(read_observations(spark, data_dir), _AVERAGED_ONLY),
        _AVERAGED_ONLY,
        build_measures,
    )
    return long_df.withColumn("difference", col("interpolated") - col("decayed"))


def rolling_features(
    spark: SparkSession, data_dir: str, window_days: int = 3
) -> DataFrame:
    """Compute trailing sums and means of observed values, or null if the window has a gap."""

    def build_measures(col_name: str) -> dict[str, Column]:
        return {"rolling_sum": series.trailing_sum(col(col_name), window_days)}

    sums_df = unpivot_panel(
        _load_main_panel(spark, data_dir), _WITHOUT_APPS, build_measures
    )
    return sums_df.withColumn("rolling_mean", col("rolling_sum") / window_days)


def imputation_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each imputation technique's error on held-out observed days."""
    return diagnostics.compute_holdout_error(
        observed_daily_means(read_observations(spark, data_dir), MOOD_STUDY.averaged)
    )


def label_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the next-day mood label leaks into the interpolated mood feature."""
    return diagnostics.measure_label_leakage(
        observed_daily_means(read_observations(spark, data_dir), [MOOD_STUDY.target])
    )


def _load_main_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dense_panel(read_observations(spark, data_dir), _WITHOUT_APPS)
