"""Helpers for building query plans from SQL expressions."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowsieve.functions import sql
from rowsieve.plans import limits

# Below this many input bytes per core, a scan tends to have fewer splits than there are cores.
SMALL_SCAN_BYTES_PER_CORE = 16 << 20
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the SQL expressions ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def top_n_per_group(
    df: DataFrame, per: Sequence[str], order_by: str, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group by the SQL ``order_by``, with a 1-based rank in ``rank_column``.

    No task receives all rows of a skewed group. For ``n`` up to 1000, Spark applies the limit in each input partition
    before the shuffle. For larger ``n``, each group is first salted across many tasks, which each keep their top rows.
    """

    def take_top_n(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
        return rows.selectExpr(
            "*", f"row_number() OVER ({window}) AS {rank_column}"
        ).where(f"{rank_column} <= {n}")

    if n > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        hash_columns = ", ".join(
            sql.quote(name) for name, dtype in df.dtypes if "map<" not in dtype
        )
        df = take_top_n(
            df,
            [
                *per,
                f"pmod(xxhash64({hash_columns}), {limits.max_partitions(df.sparkSession)})",
            ],
        ).drop(rank_column)
    return take_top_n(df, per)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores by a unique key. A large scan has enough splits and is not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return (
        df.repartition(n_cores, sql.quote(key))
        if n_bytes < n_cores * SMALL_SCAN_BYTES_PER_CORE
        else df
    )


def evaluate_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column that is evaluated only once, even if later filters and projections reuse it.

    The optimizer inlines an ordinary projection into every filter it pushes down, but never inlines a generator.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def filter_with_optimizer_barrier(df: DataFrame, condition: str) -> DataFrame:
    """Apply a filter that is opaque to the optimizer, by adding a non-deterministic term that is always false.

    This stops later casts from being pushed below the filter. It also prevents constraint propagation, where Spark
    doubles the constraint for each of its columns that is later renamed, until planning a wide table runs out of memory.
    """
    return df.where(f"({condition}) OR spark_partition_id() < 0")


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as fitted centres, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
