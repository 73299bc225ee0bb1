"""Tests for column expressions. The malformed dates, times and JSON are synthetic."""

import hashlib
import json
import uuid
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from railstar.functions import dates
from railstar.functions.columns import (
    all_null,
    any_not_null,
    with_pushdown_barrier,
    matching_labels,
)
from railstar.functions.json import parse_strict_json, may_have_key
from railstar.functions.keys import content_digest, deterministic_key
from railstar.schemas import FEED_RECORD_SCHEMAS, LOCATION_TYPE, record
from railstar.sources.inline import create_local_dataframe
from tests.samples import BAD_DATES, schedule, schedule_line, stop
from tests.support import get_physical_plan, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a function that evaluates an expression on a ``value`` column, with ANSI on and off."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_local_dataframe(
            spark, [[value] for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_parse_strict_date_accepts_only_valid_iso_dates(evaluate):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31"]
    invalid = [
        *BAD_DATES,
        "2025-02-29",
        "0000-01-01",
        "2025-03-04\n",
        "+2025-03-04",
        "２０２５-03-04",
    ]
    parsed = evaluate(dates.parse_strict_date("value"), valid + invalid)
    assert parsed == [*map(date.fromisoformat, valid), *[None] * len(invalid)]


def test_minute_of_day_accepts_only_valid_hhmm_times(evaluate):
    inputs = [f"{number:04}" for number in range(2500)]
    valid = {f"{minute // 60:02}{minute % 60:02}": minute for minute in range(1440)}
    inputs += ["", "930", " 930", "+930", "09:3", "0930\n", "0930H", "٠٩٣٠", None]
    assert evaluate(dates.minute_of_day("value"), inputs) == [
        valid.get(text) for text in inputs
    ]
    assert evaluate(dates.format_clock_time("value"), valid.values(), "int") == list(
        valid
    )


def test_parse_working_time_supports_half_minute_suffix(evaluate):
    inputs = ["0930", "0930H", "2359H", "0930h", "0930HH", "2400H", None]
    assert evaluate(dates.parse_working_time("value"), inputs) == [
        570,
        570.5,
        1439.5,
        *[None] * 4,
    ]


def test_weeks_follow_iso_calendar_across_year_boundary(evaluate):
    days = [
        date(year, 12, 27) + timedelta(n)
        for year in range(2019, 2028)
        for n in range(10)
    ]
    value = F.col("value")
    expression = F.struct(
        dates.iso_week(value), dates.iso_weekday(value), dates.week_start(value)
    )
    expected = [
        (f"{d:%G-W%V}", d.isoweekday(), d - timedelta(d.weekday())) for d in days
    ]
    assert evaluate(expression, days, "date") == expected


def test_null_checks_over_column_lists(evaluate):
    pairs = [["", None], [None, "x"], [None, None]]
    columns = [F.col("value")[0], F.col("value")[1]]
    expression = F.array(
        any_not_null(columns), all_null(columns), any_not_null([]), all_null([])
    )
    with_value = [True, False, False, True]
    only_nulls = [False, True, False, True]
    assert evaluate(expression, pairs, "array<string>") == [
        with_value,
        with_value,
        only_nulls,
    ]


def test_matching_labels_preserves_order_and_skips_null_conditions(evaluate):
    labels = matching_labels(
        {"positive": F.col("value") > 0, "even": F.col("value") % 2 == 0}
    )
    assert evaluate(labels, [2, -2, None], "int") == [
        ["positive", "even"],
        ["even"],
        [],
    ]


def test_pushdown_barrier_prevents_recomputation_in_filter(spark):
    digests_df = spark.range(3).select(
        with_pushdown_barrier(digest=F.md5(F.col("id").cast("string")))
    )
    assert (
        get_physical_plan(digests_df.filter("digest > 'a' AND digest < 'd'")).count(
            "md5("
        )
        == 1
    )


@pytest.mark.parametrize(
    "shape", [record(*FEED_RECORD_SCHEMAS), record(**FEED_RECORD_SCHEMAS)]
)
def test_parse_strict_json_rejects_truncated_lines(evaluate, shape):
    line = schedule_line(
        schedule("T1", [stop("A", None, "0600"), None, stop("B]", "0610")])
    )
    prefixes = [line[:length] for length in range(len(line) + 1)]
    well_formed = evaluate(parse_strict_json("value", shape).isNotNull(), prefixes)
    assert well_formed == [False] * len(line) + [True]


def test_parse_strict_json_allows_only_whitespace_around_value(evaluate):
    valid = '{"a": "1"}'
    invalid = [
        valid + suffix
        for suffix in (valid, f",{valid}", ",", "]", "] x", "}", " x", ",null]")
    ]
    invalid += [f"[{valid}]", "{'a': '1'}", '{"a": NaN}', "1", "null", ""]
    actual = evaluate(
        parse_strict_json("value", record("a"))["a"], [valid, f" {valid}\t", *invalid]
    )
    assert actual == ["1", "1", *[None] * len(invalid)]


def test_type_mismatch_nulls_only_the_affected_field(evaluate):
    line = schedule_line(
        schedule("T1", [], schedule_segment="none") | {"transaction_type": "New"}
    )
    [parsed] = evaluate(
        parse_strict_json("value", record(**FEED_RECORD_SCHEMAS))["JsonScheduleV1"],
        [line],
    )
    assert (parsed.CIF_train_uid, parsed.transaction_type) == ("T1", "New")
    assert parsed.schedule_segment is None


def test_may_have_key_matches_unicode_escaped_keys(evaluate):
    lines = [json.dumps({LOCATION_TYPE: {}}), '{"Tiploc\\u00561": {}}', '{"EOF": true}']
    assert evaluate(may_have_key("value", LOCATION_TYPE), lines) == [True, True, False]


def test_deterministic_key_is_md5_of_length_prefixed_parts(evaluate):
    parts = [["a|b", "c"], ["a", "b|c"], ["", None], [None, ""], ["-", "é🚆"]]
    serialized = ["3:a|b|1:c", "1:a|3:b|c", "0:|-", "-|0:", "1:-|2:é🚆"]
    keys = evaluate(
        deterministic_key(F.col("value")[0], F.col("value")[1]), parts, "array<string>"
    )
    assert keys == [
        str(uuid.UUID(hashlib.md5(text.encode()).hexdigest())) for text in serialized
    ]


def test_content_digest_distinguishes_null_from_empty_and_is_order_sensitive(evaluate):
    x, y = {"a": "x"}, {"a": "y"}
    arrays = [None, [], [None], [{"a": None}], [{"a": ""}], [x, y], [y, x]]
    digests = evaluate(
        F.hex(content_digest("value")), arrays * 2, "array<struct<a: string>>"
    )
    assert len(set(digests)) == len(arrays)
