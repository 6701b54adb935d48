"""Preprocessing steps shared by the outlier detection jobs to convert a raw export into valid points."""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.operators.cleaning import Cleaning
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.storage import Stored
from rowsieve.sources import datasets
from rowsieve.sources.outputs import Outputs


def index_valid_points(
    outputs: Outputs, points: Stored, invalid_rows: DataFrame
) -> PointIndex:
    """Write the rows that cannot be scored to ``set_aside``, and build an index over the valid points."""
    outputs.write_table("set_aside", invalid_rows)
    return PointIndex(points)


def cleaned_points(
    spark: SparkSession, source: str, table: str, output: str | None
) -> PointIndex:
    """Read an export, drop its header rows, then clean and index it. Rows with infinite values go to ``set_aside``."""
    rows = datasets.read_repartitioned_rows(spark, source, table, output)
    return index_valid_points(
        Outputs(spark, output), *Cleaning.fit(rows).split_usable(rows, datasets.ROW_ID)
    )
