from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from morrow.functions.intervals import Interval
from morrow.operators.resample import build_dense_panel
from morrow.sources.tables import LOG_SCHEMA
from morrow.spec import PanelSpec
from tests.frames import create_df, collect_sorted_tuples
from tests.studies import make_timestamp

# This time does not exist in the session time zone because it falls in the DST gap.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 44, 59, 999999)
BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 500000)


@pytest.mark.parametrize(
    ("interval", "time", "start", "following"),
    [
        (
            "15m",
            DST_GAP_TIMESTAMP,
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 10, 2, 45),
        ),
        ("6h", DST_GAP_TIMESTAMP, datetime(2024, 3, 10, 0), datetime(2024, 3, 10, 6)),
        ("1d", DST_GAP_TIMESTAMP, date(2024, 3, 10), date(2024, 3, 11)),
        ("1w", DST_GAP_TIMESTAMP, date(2024, 3, 4), date(2024, 3, 11)),
        ("1mo", DST_GAP_TIMESTAMP, date(2024, 3, 1), date(2024, 4, 1)),
        ("1q", DST_GAP_TIMESTAMP, date(2024, 1, 1), date(2024, 4, 1)),
        ("1s", BEFORE_1970, datetime(1969, 12, 31, 23, 59, 59), datetime(1970, 1, 1)),
        ("1w", BEFORE_1970, date(1969, 12, 29), date(1970, 1, 5)),
        ("1y", BEFORE_1970, date(1969, 1, 1), date(1970, 1, 1)),
    ],
)
def test_period_bounds_use_wall_clock_time(spark, interval, time, start, following):
    period = Interval.parse(interval)
    times_df = create_df(spark, "time timestamp_ntz", [(time,)])
    bounds_df = times_df.select(
        period.floor(col("time")), period.following(col("time"))
    )
    assert tuple(bounds_df.first()) == (start, following)


@pytest.mark.parametrize("text", ["", "d", "0d", "-1d", "1.5h", "1 day", "3x"])
def test_parse_rejects_malformed_intervals(text):
    with pytest.raises(ValueError, match="is not a count"):
        Interval.parse(text)


def test_hourly_gaps_are_filled_across_dst_transition(spark):
    log_df = create_df(
        spark,
        LOG_SCHEMA,
        [
            ("a", make_timestamp(6, 1.5), "mood", 4),
            ("a", make_timestamp(6, 3), "mood", 6),
        ],
    )
    panel_df = build_dense_panel(log_df, PanelSpec("mood"), Interval.parse("1h"))
    assert collect_sorted_tuples(panel_df, "date", "step", "is_added", "mood") == [
        (make_timestamp(6, 1), 0, False, 4),
        (make_timestamp(6, 2), 1, True, None),
        (make_timestamp(6, 3), 2, False, 6),
    ]
