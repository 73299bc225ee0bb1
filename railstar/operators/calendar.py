"""Operators for calendars and validity ranges with weekday masks.

Ranges are expanded in two steps. ``expand_weeks`` produces one row per week, with its running days
as a 7-bit mask; ``expand_days`` explodes that mask into dates. Shuffling between the steps moves
up to seven times fewer rows than shuffling afterwards, and ``count_per_day`` works on weekly rows.

Bounds are inclusive ``yyyy-MM-dd`` strings. A mask has one flag per weekday, Monday first, and
only ``1`` means running. Null, invalid or reversed bounds produce no dates rather than an error.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar.functions.columns import ColumnOrName, as_column, quoted
from railstar.functions.dates import iso_week, iso_weekday, parse_strict_date

VALIDITY_COLUMNS = ("_first", "_last", "_weekdays")
WEEK_COLUMNS = ("week_start", "running_days")


def _is_weekday_set(mask: ColumnOrName, weekday: Column | int) -> Column:
    return F.substring(mask, weekday, 1) == "1"


def runs_on(
    day: Column, start: ColumnOrName, end: ColumnOrName, mask: ColumnOrName
) -> Column:
    """Return whether ``day`` is within the range and its weekday is set in ``mask``."""
    return day.between(
        parse_strict_date(start), parse_strict_date(end)
    ) & _is_weekday_set(mask, iso_weekday(day))


def with_running_span(df: DataFrame, start: str, end: str, mask: str) -> DataFrame:
    """Replace the range and mask with the count (``runs``) and bounds of the running dates.

    ``first_date`` and ``last_date`` are null if there are no running dates. Dates are counted per
    weekday without being enumerated, so an open-ended range costs no more than a short one.
    """
    first, last = F.col("_first"), F.col("_last")
    first_week = F.transform(
        F.sequence(F.lit(0), F.lit(6)), lambda n: F.date_add(first, n)
    )
    first_runs = F.filter(
        first_week, lambda day: (day <= last) & _is_weekday_set(mask, iso_weekday(day))
    )

    def count_remaining_weeks(day: Column) -> Column:
        return (F.datediff(last, day) / 7).cast("int")

    last_runs = F.transform(
        "_openings", lambda day: F.date_add(day, count_remaining_weeks(day) * 7)
    )
    return (
        df.withColumns(
            {"_first": parse_strict_date(start), "_last": parse_strict_date(end)}
        )
        .withColumn("_openings", first_runs)
        .withColumns(
            {
                "runs": F.aggregate(
                    "_openings",
                    F.lit(0),
                    lambda acc, day: acc + count_remaining_weeks(day) + 1,
                ),
                "first_date": F.array_min("_openings"),
                "last_date": F.array_max(last_runs),
            }
        )
        .drop(start, end, mask, "_first", "_last", "_openings")
    )


def with_validity(
    df: DataFrame,
    start: str,
    end: str,
    mask: str,
    *,
    within: tuple[date, date] | None = None,
) -> DataFrame:
    """Parse the range and mask strings into the ``VALIDITY_COLUMNS`` used by ``expand_weeks``.

    Call this before any step that multiplies rows. Ranges are clipped to ``within``, so a range
    ending in 9999 is only expanded as far as needed.
    """
    first = parse_strict_date(start)
    last = parse_strict_date(end)
    if within is not None:
        earliest, latest = (F.lit(day.isoformat()).cast("date") for day in within)
        first = F.when(first < earliest, earliest).otherwise(first)
        last = F.when(last > latest, latest).otherwise(last)
    flags = (
        f"if(substr({quoted(mask)}, {bit + 1}, 1) = '1', {1 << bit}, 0)"
        for bit in range(7)
    )
    parsed = {"_first": first, "_last": last, "_weekdays": F.expr(" + ".join(flags))}
    return df.withColumns(parsed).drop(start, end, mask)


def expand_weeks(ranges: DataFrame) -> DataFrame:
    """Explode the output of ``with_validity`` into one row per week that has a running date.

    ``week_start`` is the Monday. In ``running_days``, bit 0 is Monday and bit 6 is Sunday.
    """
    mondays = "sequence(unix_date(_first) - weekday(_first), unix_date(_last), 7)"
    end_bit_exclusive = "shiftleft(2, least(unix_date(_last) - _monday, 6))"
    start_bit = "shiftleft(1, greatest(unix_date(_first) - _monday, 0))"
    return (
        ranges.selectExpr(
            "*", f"explode(if(_first <= _last, {mondays}, NULL)) AS _monday"
        )
        .selectExpr(
            "*",
            "date_from_unix_date(_monday) AS week_start",
            f"({end_bit_exclusive} - {start_bit}) & _weekdays AS running_days",
        )
        .filter("running_days != 0")
        .drop(*VALIDITY_COLUMNS, "_monday")
    )


def expand_days(weeks: DataFrame, date_col: str) -> DataFrame:
    """Explode the output of ``expand_weeks`` into one row per running date, in ``date_col``."""
    return (
        weeks.selectExpr("*", "explode(array(0, 1, 2, 3, 4, 5, 6)) AS _weekday")
        .filter("getbit(running_days, _weekday) = 1")
        .withColumn(date_col, F.expr("date_add(week_start, _weekday)"))
        .drop(*WEEK_COLUMNS, "_weekday")
    )


def has_weekday(weekday: int, bitmask_col: str = "running_days") -> Column:
    """Return whether the bit for ``weekday`` (0 for Monday) is set in ``bitmask_col``."""
    return F.expr(f"getbit({quoted(bitmask_col)}, {weekday}) = 1")


def count_per_day(
    weeks: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    count_as: str,
    **extra_aggs: Callable[[int], Column],
) -> DataFrame:
    """Count the output rows of ``expand_weeks`` by ``group_cols`` and running date (``date_col``).

    All seven weekdays are aggregated in one pass, and only the results are exploded into dates.
    Each of ``extra_aggs`` maps a weekday to an aggregate; use ``has_weekday`` to filter its rows.
    """
    measures = {
        count_as: lambda weekday: F.count_if(has_weekday(weekday)),
        **extra_aggs,
    }

    def aggregate_weekday(weekday: int) -> Column:
        values = (measure(weekday).alias(name) for name, measure in measures.items())
        return F.struct(F.date_add("week_start", weekday).alias(date_col), *values)

    totals = weeks.groupBy(*group_cols, "week_start").agg(
        F.array(*map(aggregate_weekday, range(7))).alias("_days")
    )
    return totals.select(*group_cols, F.inline("_days")).filter(F.col(count_as) > 0)


def expand_calendar(
    df: DataFrame, start: str, end: str, mask: str, date_col: str
) -> DataFrame:
    """Replace each row's range and mask with one row per running date, in ``date_col``."""
    return expand_days(expand_weeks(with_validity(df, start, end, mask)), date_col)


def build_calendar(dates: DataFrame) -> DataFrame:
    """Build a date dimension from the earliest to the latest date of a single-column DataFrame."""
    bounds = dates.toDF("day").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    # Open-ended schedules run to the year 9999, so repartition by year before exploding into days.
    years = bounds.withColumn(
        "first", F.explode(F.expr("sequence(first, last, INTERVAL 366 DAYS)"))
    )
    repartitioned = years.repartition(
        dates.sparkSession.sparkContext.defaultParallelism, "first"
    )
    year_dates = F.sequence("first", F.least(F.date_add("first", 365), "last"))
    day = F.col("calendar_date")
    return repartitioned.select(F.explode(year_dates).alias("calendar_date")).select(
        day,
        F.date_format(day, "EEEE").alias("day_name"),
        iso_weekday(day).alias("weekday"),
        iso_week(day).alias("iso_week"),
        F.trunc(day, "month").alias("month_start"),
        (iso_weekday(day) >= 6).alias("is_weekend"),
    )


def number_days(df: DataFrame, date_col: str) -> DataFrame:
    """Return a column's distinct dates with ``day_number``, ``previous_day`` and ``next_day``.

    The result has at most 366 small rows per year, so it is safe to broadcast.
    """
    dates = (
        df.select(date_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(date_col)).alias("days"))
    )
    day_number = F.col("day_number")
    return dates.select(
        "days", F.posexplode("days").alias("day_number", date_col)
    ).select(
        date_col,
        day_number,
        F.get("days", day_number - 1).alias("previous_day"),
        F.get("days", day_number + 1).alias("next_day"),
    )


def distinct_days(df: DataFrame, date_col: ColumnOrName) -> list[date]:
    """Collect the distinct non-null dates in ascending order. Their cardinality is bounded."""
    dates = df.select(as_column(date_col).alias("day")).dropna().distinct()
    return sorted(row.day for row in dates.collect())


def date_span(df: DataFrame, date_col: ColumnOrName) -> tuple[date, date]:
    """Return a column's min and max dates, or a reversed (empty) range if it has none."""
    first, last = df.agg(F.min(date_col), F.max(date_col)).first()
    return (date.max, date.min) if first is None else (first, last)
