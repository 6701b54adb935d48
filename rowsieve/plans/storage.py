"""Reliable checkpointing of intermediate results, so that they survive executor loss.

Everything is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from rowsieve.errors import ConfigurationError
from rowsieve.functions import sql
from rowsieve.plans import limits

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="rowsieve-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def unique_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, which also truncates its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class Stored:
    """A materialized DataFrame with its size statistics and any other metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    metrics: dict[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        return limits.fits_broadcast(self.rows.sparkSession, self.n_bytes)

    @property
    def row_bytes(self) -> int:
        return max(1, self.n_bytes // max(self.n_rows, 1))

    def drop(self, *columns: str) -> "Stored":
        """Drop columns without rewriting the data. The recorded size is kept as an upper bound."""
        return replace(self, rows=self.rows.drop(*columns))


def materialize_with_stats(df: DataFrame, **aggregates: str) -> Stored:
    """Materialize ``df``, computing its size and the named SQL aggregates in the same pass."""
    metric_exprs = {
        "n_rows": "count(*)",
        "n_bytes": _total_bytes_expr(df),
        **aggregates,
    }
    observation = Observation()
    rows = materialize(
        df.observe(
            observation,
            *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()),
        )
    )
    metrics = dict(observation.get)
    return Stored(rows, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics)


def materialize_with_subset(df: DataFrame, condition: str) -> tuple[DataFrame, Stored]:
    """Materialize ``df`` and return all rows, plus the subset matching ``condition`` with its size statistics."""
    stored = materialize_with_stats(
        df,
        part_rows=f"count_if({condition})",
        part_bytes=_total_bytes_expr(df, condition),
    )
    return stored.rows, Stored(
        stored.rows.where(condition),
        stored.metrics["part_rows"],
        stored.metrics["part_bytes"],
    )


def measure_table(df: DataFrame) -> Stored:
    """Compute size statistics for a table that is already in reliable storage, without rewriting it."""
    return Stored(df, *df.selectExpr("count(*)", _total_bytes_expr(df)).first())


def _total_bytes_expr(df: DataFrame, condition: str = "true") -> str:
    row_bytes = " + ".join(["8L", *map(_column_bytes_expr, df.schema.fields)])
    return f"coalesce(sum(IF({condition}, {row_bytes}, 0)), 0)"


def _column_bytes_expr(column: StructField) -> str:
    name = sql.quote(column.name)
    dtype = column.dataType
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"coalesce(16 + 8L * array_size({name}), 8)"
    if isinstance(dtype, (StringType, BinaryType, ArrayType, MapType, StructType)):
        return f"coalesce(8 + octet_length(string({name})), 8)"
    return "8"
