"""Compare each job that has an equivalent SQL statement with the result of running that statement in DuckDB."""

import os
from importlib.resources import files
from pathlib import Path

import duckdb
import pytest

from rowsieve.cli import discover_jobs
from rowsieve.jobs import sql
from tests.support.harness import assert_same_rows

SQL_JOBS = [
    name for name in discover_jobs() if files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(spark, name):
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(sql.load_statement(name))
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    result_df = discover_jobs()[name](spark, str(data_dir))
    assert result_df.columns == columns and expected
    assert_same_rows(result_df, expected)
