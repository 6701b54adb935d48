"""Helpers for running jobs on a directory of tables and comparing their output with expected rows."""

import math
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rowsieve.plans.limits import BROADCAST_SETTING, TASK_ROWS_SETTING
from rowsieve.plans.shaping import create_small_df


@contextmanager
def large_input_plans(spark, enabled=True, task_rows=64):
    """Force large-input query plans on small test data by disabling broadcasts and lowering the per-task row limit."""
    settings = (
        {BROADCAST_SETTING: "-1", TASK_ROWS_SETTING: str(task_rows)} if enabled else {}
    )
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@dataclass
class Portal:
    spark: SparkSession
    folder: Path

    def table(self, name) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def rows(self, name) -> list[dict]:
        """Return a table's rows sorted by its first column."""
        table = self.table(name)
        return table.sort_by(table.column_names[0]).to_pylist()

    def run(self, job, **options) -> list[tuple]:
        return collect_rows(job(self.spark, str(self.folder), **options))

    def check(self, job, expected, **options) -> None:
        assert_same_rows(self.run(job, **options), expected)

    def copy(self, folder: Path, *names, **overrides) -> "Portal":
        """Create a portal in ``folder`` with copies of the named tables, adding or replacing those in ``overrides``."""
        folder.mkdir(parents=True, exist_ok=True)
        for name, table in (
            {name: self.table(name) for name in names} | overrides
        ).items():
            pq.write_table(table, folder / f"{name}.parquet")
        return Portal(self.spark, folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order. Floats are compared with a tolerance, all other values exactly."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert is_same(
            actual_row, expected_row
        ), f"found {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def is_same(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(is_same, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row):
    return [
        (isinstance(value, str), value)
        for value in map(_exact_part, row)
        if value is not None
    ]


def _exact_part(value):
    if value is None or isinstance(value, (float, list, tuple)):
        return None
    return int(value) if hasattr(value, "__index__") else str(value)


def make_points_df(spark: SparkSession, points: dict) -> DataFrame:
    """Convert a dict from id to vector into a DataFrame with ``id`` and ``features`` columns."""
    rows = [
        (id_, vector and [float(value) for value in vector])
        for id_, vector in points.items()
    ]
    return create_small_df(spark, rows, "id bigint, features array<double>")
