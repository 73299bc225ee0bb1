"""Helpers for fault injection and for comparing Spark results with Python values and DuckDB."""

import itertools
import math
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from railstar.sources.exports import EXPORT_SCHEMAS, export_path

UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


class Stop(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(owner, name, call=1, *, after=False):
    """Temporarily patch ``owner.name`` to raise ``Stop`` before or after its ``call``-th call."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        yield


@contextmanager
def settings(spark, changes):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan, which is the final AQE plan once an action has run on ``df``."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(directory):
    """Return the Parquet files under a local directory. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def collect_row_counts(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_rows(df, expected):
    assert collect_row_counts(df) == Counter(expected)


def run_sql(sql, data_dir):
    """Run a DuckDB query over a directory of exported tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in EXPORT_SCHEMAS:
            path = Path(export_path(data_dir, name))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM '{pattern}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the reference SQL, which may omit only a random surrogate key."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    if "surrogate_key" in set(actual.column_names) - set(expected.column_names):
        assert_valid_surrogate_keys(actual.to_pylist())
        actual = actual.drop_columns("surrogate_key")
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_same, actual_rows, expected_rows)
    ):
        unexpected = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
            f"{missing.total()} missing rows, such as {list(missing)[:3]}"
        )


def assert_valid_surrogate_keys(rows):
    """Assert that surrogate keys are unique UUIDs and that existing rows keep their stored keys."""
    keys = [row["surrogate_key"] for row in rows if row.get("key_origin") != "none"]
    assert all(key and UUID_PATTERN.fullmatch(key) for key in keys)
    assert len(set(keys)) == len(keys)
    assert all(row.get("stored_key") in (None, row["surrogate_key"]) for row in rows)


def _sorted_rows(table):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same(actual, expected):
    return actual == expected or all(
        (
            math.isclose(a, e, rel_tol=1e-9)
            if isinstance(a, float) and e is not None
            else a == e
        )
        for a, e in zip(actual, expected)
    )
