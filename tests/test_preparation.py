from dataclasses import replace

import pytest
from pyspark.sql.functions import col, desc, when

from morrow.functions.intervals import WEEK
from morrow.operators import scaling, splits
from morrow.operators.features import feature_names
from morrow.operators.impute import Technique
from morrow.plans import prepare
from morrow.plans.prepare import Preparation, build_prepared_sets, supervised_table
from morrow.queries.preparation import outlier_report
from morrow.sources.tables import read_observations
from morrow.spec import PanelSpec, TrailingFeature
from tests.compare import assert_same_rows
from tests.frames import create_df, create_log_df, collect_series, collect_sorted_tuples
from tests.studies import make_date

SPEC = PanelSpec(
    "mood", totals=("x",), trailing=(TrailingFeature("sum_x", ("x",), "sum"),)
)
SIX_DAY_SERIES = {("a", "x"): [1, 2, 3, 4, 5, 6], ("a", "mood"): [5, 6, None, 7, 8, 9]}


def test_supervised_table_pairs_features_with_next_day_label(spark):
    series = collect_series(
        supervised_table(create_log_df(spark, SIX_DAY_SERIES), Preparation(SPEC))
    )
    assert series["a", "label"] == [6, None, 7, 8, 9, None]
    assert series["a", "lagged_mood"] == [5, 6, 6.5, 7, 8, 9]
    assert series["a", "sum_x_3d"] == [None, None, 6, 9, 12, 15]
    assert series["a", "timepoint"] == [2, 3, 4, 5, 6, 7]
    assert series["a", "day_of_week"] == [1, 2, 3, 4, 5, 6]
    assert series["a", "is_weekend"] == [0, 0, 0, 0, 1, 1]


def test_sequential_sets_are_scaled_with_training_statistics(spark):
    log_df = create_log_df(spark, SIX_DAY_SERIES | {("one label", "mood"): [5, 6]})
    prepared = collect_series(
        build_prepared_sets(log_df, Preparation(SPEC, sequential=True))
    )
    assert prepared["a", "date"] == [
        make_date(0),
        make_date(2),
        make_date(3),
        make_date(4),
        make_date(5),
    ]
    assert prepared["a", "split"] == ["train", "train", "train", "val", "pred"]
    assert prepared["a", "x"] == pytest.approx(
        [-1.0911, 0.2182, 0.8729, 1.5275, 2.1822], abs=1e-4
    )
    assert prepared["a", "days_since_last_obs"] == [-1, 1, 0, 0, 0]
    assert ("one label", "split") not in prepared


def test_tabular_sets_drop_days_with_incomplete_windows(spark):
    prepared_df = build_prepared_sets(
        create_log_df(spark, SIX_DAY_SERIES), Preparation(SPEC)
    )
    assert collect_sorted_tuples(prepared_df, "date") == [
        (make_date(2),),
        (make_date(3),),
        (make_date(4),),
        (make_date(5),),
    ]


def test_single_spike_is_an_outlier_only_with_at_least_38_days(spark):
    series = {}
    for num_days in (37, 38):
        series |= {
            (str(num_days), "x"): [1],
            (str(num_days), "mood"): [0.1] * (num_days + 1),
        }
    prepared = collect_series(
        build_prepared_sets(
            create_log_df(spark, series), Preparation(replace(SPEC, trailing=()))
        )
    )
    assert (prepared["37", "date"][0], prepared["38", "date"][0]) == (
        make_date(0),
        make_date(1),
    )
    assert prepared["37", "lagged_mood"] == pytest.approx([0] * 38)


@pytest.mark.parametrize(("fraction", "train_rows"), [(0, 90), (0.2, 72), (0.3, 62)])
def test_validation_split_holds_out_latest_days(spark, fraction, train_rows):
    days_df = create_df(
        spark,
        "id int, date date, split string",
        [(1, make_date(n), "train") for n in range(90)],
    )
    split = collect_series(splits.assign_validation_split(days_df, fraction))[
        1, "split"
    ]
    assert split == ["train"] * train_rows + ["val"] * (90 - train_rows)


@pytest.mark.parametrize(("fill_labels", "second_label"), [(True, 6), (False, None)])
def test_forward_fill_imputes_labels_only_when_enabled(
    spark, fill_labels, second_label
):
    config = Preparation(SPEC, technique=Technique.CARRY, fill_labels=fill_labels)
    series = collect_series(
        supervised_table(create_log_df(spark, SIX_DAY_SERIES), config)
    )
    assert series["a", "label"][1] == second_label


def test_interval_window_and_class_step_are_configurable(spark):
    log_df = create_log_df(
        spark, {("a", "mood"): [3] * 7 + [None] * 7 + [9], ("a", "x"): [1] * 15}
    )
    config = Preparation(replace(SPEC, window=2), WEEK, classes=True, class_step=2)
    rows = collect_sorted_tuples(
        supervised_table(log_df, config), "date", "label", "lagged_mood", "sum_x_2d"
    )
    assert rows == [
        (make_date(0), None, 2, None),
        (make_date(7), 4, 3, 14),
        (make_date(14), None, 4, 8),
    ]


def test_causal_features_ignore_future_observations(spark, awkward_dir):
    log_df = read_observations(spark, awkward_dir)
    config = Preparation(technique=Technique.CAUSAL)
    is_future = col("time").cast("date") > make_date(10)
    modified_df = log_df.withColumn(
        "value", when(is_future, 2.0).otherwise(col("value"))
    )
    before_df, after_df = (
        supervised_table(df, config).filter(col("date") <= make_date(10)).drop("label")
        for df in (log_df, modified_df)
    )
    assert_same_rows(after_df, before_df)


def test_preparation_is_independent_of_other_ids_and_row_order(spark, awkward_dir):
    log_df = read_observations(spark, awkward_dir)
    config = prepare.SEQUENTIAL_CLASSES
    single_id_df = (
        log_df.filter("id = 'ann'").repartition(5).sortWithinPartitions(desc("row_no"))
    )
    expected_df = build_prepared_sets(log_df, config).checkpoint().filter("id = 'ann'")
    assert_same_rows(build_prepared_sets(single_id_df, config), expected_df)


def test_store_prepared_sets_writes_partitions_and_outlier_report(
    spark, awkward_dir, tmp_path
):
    prepare.store_prepared_sets(
        read_observations(spark, awkward_dir), str(tmp_path), prepare.TABULAR_VALUES
    )
    assert {path.name for path in tmp_path.glob("sets/split=*")} == {
        "split=train",
        "split=pred",
    }
    report_df = spark.read.parquet(f"{tmp_path}/outlier_report")
    assert_same_rows(report_df, outlier_report(spark, awkward_dir))


def test_apply_scaler_statistics_matches_standardize(spark, awkward_dir):
    df = splits.assign_prediction_split(
        supervised_table(read_observations(spark, awkward_dir))
    ).checkpoint()
    features = feature_names(df)
    statistics = scaling.scaler_statistics(df.filter("split = 'train'"), features)
    scaled_df = scaling.apply_scaler_statistics(df, statistics, features)
    assert_same_rows(scaled_df, scaling.standardize(df, features))


def test_preparation_config_can_be_saved_and_loaded(spark, output):
    config = Preparation(SPEC, WEEK, classes=True, technique=Technique.DECAY)
    config.save(spark, output)
    loaded = Preparation.load(spark, output)
    assert loaded == config
    assert loaded.technique is Technique.DECAY
