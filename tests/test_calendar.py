"""Check validity range operators against a day-by-day reference implementation."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from railstar.operators import calendar
from railstar.sources.inline import create_local_dataframe
from tests.samples import BAD_DATES, WEEKDAY_MASKS, day
from tests.support import assert_rows

VALIDITY_COLUMNS = ("start", "end", "mask")
SCHEMA = "id int, start string, end string, mask string"


def generate_date_ranges():
    """Yield ranges with their expected run dates, covering all week alignments and invalid bounds."""
    rng = random.Random(1)
    for range_id in range(300):
        start = rng.randrange(-70, 10)
        end = start + rng.randrange(-2, 25)
        mask = rng.choice([f"{rng.randrange(128):07b}", rng.choice(WEEKDAY_MASKS)])
        run_offsets = [
            n for n in range(start, end + 1) if (mask or "").ljust(7)[n % 7] == "1"
        ]
        yield (range_id, str(day(start)), str(day(end)), mask), [
            day(n) for n in run_offsets
        ]
    for i, bad_date in enumerate(BAD_DATES):
        yield (1000 + i, bad_date, "2025-12-31", "1111111"), []
        yield (2000 + i, "2025-01-01", bad_date, "1111111"), []


RANGES = dict(generate_date_ranges())
EXPECTED_RUNS = [
    (row[0], run_date) for row, days in RANGES.items() for run_date in days
]


@pytest.fixture
def ranges(spark):
    return create_local_dataframe(spark, RANGES, SCHEMA).repartition(2)


def test_expands_range_to_dates_matching_weekday_mask(ranges):
    assert_rows(
        calendar.expand_calendar(ranges, *VALIDITY_COLUMNS, "day"), EXPECTED_RUNS
    )


def test_filters_by_run_date_without_expanding(ranges):
    running_df = ranges.filter(
        calendar.runs_on(F.lit(day(-1)), *VALIDITY_COLUMNS)
    ).select("id")
    assert_rows(
        running_df,
        [(range_id,) for range_id, run_date in EXPECTED_RUNS if run_date == day(-1)],
    )


def test_counts_run_dates_without_expanding(ranges):
    expected = [
        (row[0], len(days), min(days, default=None), max(days, default=None))
        for row, days in RANGES.items()
    ]
    assert_rows(calendar.with_running_span(ranges, *VALIDITY_COLUMNS), expected)


def test_aggregating_weekly_rows_matches_daily_aggregation(ranges):
    weeks_df = calendar.expand_weeks(calendar.with_validity(ranges, *VALIDITY_COLUMNS))
    counts_df = calendar.count_per_day(
        weeks_df.withColumn("odd", F.col("id") % 2),
        ["odd"],
        "day",
        "ranges",
        last=lambda weekday: F.max(F.when(calendar.has_weekday(weekday), F.col("id"))),
    )
    sizes = Counter((range_id % 2, run_date) for range_id, run_date in EXPECTED_RUNS)
    max_ids = {
        (range_id % 2, run_date): range_id for range_id, run_date in EXPECTED_RUNS
    }
    assert_rows(
        counts_df, [(*group, size, max_ids[group]) for group, size in sizes.items()]
    )


def test_clips_ranges_to_date_span(spark, ranges):
    unbounded_df = create_local_dataframe(
        spark, [(-1, "0001-01-01", "9999-12-31", "0100000")], SCHEMA
    )
    clipped_df = calendar.with_validity(
        ranges.union(unbounded_df), *VALIDITY_COLUMNS, within=(day(-4), day(2))
    )
    expected = [
        (-1, day(1)),
        *(run for run in EXPECTED_RUNS if day(-4) <= run[1] <= day(2)),
    ]
    assert_rows(
        calendar.expand_days(calendar.expand_weeks(clipped_df), "day"), expected
    )


def test_empty_date_span_yields_no_rows(spark, ranges):
    span = calendar.date_span(
        create_local_dataframe(spark, [[None]], "day date"), "day"
    )
    assert calendar.expand_weeks(
        calendar.with_validity(ranges, *VALIDITY_COLUMNS, within=span)
    ).isEmpty()


def test_calendar_has_no_gaps(spark):
    bounds_df = create_local_dataframe(spark, [[day(0)], [None], [day(-3)]], "day date")
    february = date(2025, 2, 1)
    march = date(2025, 3, 1)
    assert_rows(
        calendar.build_calendar(bounds_df),
        [
            (day(-3), "Friday", 5, "2025-W09", february, False),
            (day(-2), "Saturday", 6, "2025-W09", march, True),
            (day(-1), "Sunday", 7, "2025-W09", march, True),
            (day(0), "Monday", 1, "2025-W10", march, False),
        ],
    )
