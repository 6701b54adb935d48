"""Size thresholds and partition counts, derived from the session config, for choosing an execution plan."""

import math
import re

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.rowsieve.taskRows"
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULT_TASK_ROWS = 1 << 18
MAX_HASH_TABLE_BYTES = 64 << 20

_BYTE_UNITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one key, group or cell that a single task should process. Anything larger is split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Check whether ``n_bytes`` is within the session's broadcast join threshold."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(BROADCAST_SETTING).strip().lower()
    ).groups()
    return n_bytes <= int(amount) << _BYTE_UNITS[unit]


def fits_hash_join(spark: SparkSession, n_bytes: int) -> bool:
    """Check whether each shuffle partition fits in a hash table, assuming the data is evenly distributed."""
    return n_bytes <= MAX_HASH_TABLE_BYTES * int(spark.conf.get(PARTITIONS_SETTING))


def max_partitions(spark: SparkSession) -> int:
    """Return the cap on shuffle partitions: the session setting or a few per core, whichever is larger."""
    return max(
        int(spark.conf.get(PARTITIONS_SETTING)),
        8 * spark.sparkContext.defaultParallelism,
    )


def shuffle_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and keeps tasks near the row limit, up to ``max_partitions``."""
    return min(bounded_partitions(spark, n_rows), max_partitions(spark))


def bounded_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that keeps tasks near the row limit, ignoring the shuffle partitions setting."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / max_task_rows(spark))
    )


def sort_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that bounds the narrow rows sorted per task, ignoring the shuffle partitions setting."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / (4 * max_task_rows(spark))),
    )
