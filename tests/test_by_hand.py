"""Small test cases with expected results computed by hand, independently of any SQL."""

import math

import pytest

from morrow.queries import filling, labels, panels, profiling
from tests.frames import collect_sorted_tuples
from tests.studies import make_timestamp, make_date, write_study


@pytest.fixture
def study(tmp_path):
    def create_study(readings=(), **tables) -> str:
        observations = [(row_no, *reading) for row_no, reading in enumerate(readings)]
        return write_study(tmp_path, observations=observations, **tables)

    return create_study


def make_mood_readings(
    person: str, moods_by_day: dict[int, float] | list[float]
) -> list[tuple]:
    day_mood_pairs = (
        moods_by_day.items()
        if isinstance(moods_by_day, dict)
        else enumerate(moods_by_day)
    )
    return [(person, make_timestamp(day), "mood", mood) for day, mood in day_mood_pairs]


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert actual == [pytest.approx(row) for row in expected]


def test_profiles_and_trends(spark, study):
    data_dir = study(
        [
            *make_mood_readings("ann", {0: 4, 3: 9}),
            ("ann", make_timestamp(0, 18), "mood", 6),
            ("bob", make_timestamp(0), "mood", 8),
            ("bob", make_timestamp(0), "sms", math.nan),
            ("bob", None, "steps", 100),
            (None, make_timestamp(0), None, 1),
        ]
    )
    assert collect_sorted_tuples(profiling.profile_columns(spark, data_dir)) == [
        ("id", 7, 1, 3),
        ("time", 7, 1, 4),
        ("value", 7, 1, None),
        ("variable", 7, 1, 4),
    ]
    assert collect_sorted_tuples(profiling.person_summary(spark, data_dir))[1:] == [
        ("ann", 3, make_date(0), make_date(3), 4, 2),
        ("bob", 3, make_date(0), make_date(0), 1, 1),
    ]
    assert collect_sorted_tuples(profiling.variable_summary(spark, data_dir))[1:3] == [
        ("mood", 4, 0, 6.75, 4, 9),
        ("sms", 1, 1, None, None, None),
    ]
    assert collect_sorted_tuples(
        profiling.coverage_matrix(spark, data_dir), "id", "mood", "sms", "other_rows"
    ) == [
        (None, None, None, 1),
        ("ann", 3, None, None),
        ("bob", 1, 1, 1),
    ]
    assert collect_sorted_tuples(profiling.cross_person_trend(spark, data_dir)) == [
        (make_date(0), "mood", 2, 6.5),
        (make_date(0), "sms", 1, 0),
        (make_date(3), "mood", 1, 9),
    ]
    weekly_df = profiling.trends_by_interval(spark, data_dir, ["1w"])
    assert_close(
        collect_sorted_tuples(weekly_df, "variable", "mean_value"),
        [("mood", (19 / 3 + 8) / 2), ("sms", 0)],
    )


def test_histogram_bin_edges(spark, study):
    data_dir = study(
        [
            *make_mood_readings("ann", [0, 0.49, 0.5, 9.5, 10]),
            ("ann", make_timestamp(0), "sms", 1),
        ]
    )
    bins_df = profiling.value_histograms(spark, data_dir)
    assert bins_df.count() == 40
    assert_close(
        collect_sorted_tuples(bins_df.filter("row_count > 0")),
        [
            ("mood", 0, 0, 0.5, 2),
            ("mood", 1, 0.5, 1, 1),
            ("mood", 19, 9.5, 10, 2),
            ("sms", 10, 1, 1.05, 1),
        ],
    )


def test_stratified_fold_allocation(spark, study):
    """Class 16 appears first and takes positions 0-2; class 8 takes 3-9, so it has two rows each in folds 3 and 4."""
    data_dir = study(
        [
            *make_mood_readings("bob", [4, 8, 4, 4, 4]),
            *make_mood_readings("ann", [8, 4, 4, 8, 4]),
        ]
    )
    folds = collect_sorted_tuples(labels.stratified_folds(spark, data_dir))
    assert [fold for *_, fold in folds] == [0, 0, 1, 1, 2, 3, 2, 3, 4, 4]


def test_contiguous_folds_assign_remainder_to_first_folds(spark, study):
    data_dir = study(
        [*make_mood_readings("bob", [5] * 4), *make_mood_readings("ann", [5] * 3)]
    )
    folds = collect_sorted_tuples(labels.contiguous_folds(spark, data_dir))
    assert [row[2:] for row in folds] == list(enumerate([0, 0, 1, 1, 2, 3, 4]))


def test_imputation_errors_and_label_leakage(spark, study):
    data_dir = study(make_mood_readings("ann", {0: 2, 2: 5, 3: 8}))
    errors = collect_sorted_tuples(
        filling.imputation_holdout_error(spark, data_dir), "technique", "mae", "rmse"
    )
    assert_close(
        errors, [("carry", 3, 3), ("decay", 2.43, 2.43), ("interpolate", 1, 1)]
    )
    assert collect_sorted_tuples(filling.label_leak_check(spark, data_dir)) == [
        ("carried", 1, 3, None),
        ("interpolated", 1, 1.5, None),
        ("observed", 1, 3, None),
    ]


def test_latest_rows_writes_earlier_rows_to_history(spark, study, output):
    data_dir = study(
        [
            *make_mood_readings("ann", {0: 4, 2: 5, 3: 6}),
            *make_mood_readings("bob", [7]),
        ]
    )
    latest_df = panels.latest_rows(spark, data_dir, output)
    assert collect_sorted_tuples(latest_df, "id", "history_days", "mood") == [
        ("ann", 2, 6),
        ("bob", 0, 7),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/history"), "id", "mood"
    ) == [("ann", 4), ("ann", 5)]
