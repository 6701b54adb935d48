"""Skew-resistant joins against a lookup table with one row per join key."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.plans import limits
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import Stored, materialize, materialize_with_stats

# Only this many of the most frequent keys are salted. Any other key holds too small a fraction of the rows to need it.
MAX_HOT_KEYS = 10_000
# Key frequencies in a stream are not known in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 32


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Stored,
    on: list[str],
    *,
    unique: str,
    how: str = "inner",
) -> DataFrame:
    """Measure the size of ``lookup``, then inner or left join ``rows`` to it using ``LookupJoin``."""
    materialized = (
        lookup if isinstance(lookup, Stored) else materialize_with_stats(lookup)
    )
    return LookupJoin(rows, on, unique).to(materialized.rows, materialized.n_bytes, how)


class LookupJoin:
    """Join the same ``rows`` to one or more lookup tables of known size.

    A small lookup is broadcast to avoid shuffling the rows. Otherwise both sides are shuffled, and each hot key is
    salted by a hash of the ``unique`` column into as many buckets as its row count requires.
    """

    def __init__(self, rows: DataFrame, on: list[str], unique: str):
        self.rows, self.on, self.unique = rows, on, unique

    def to(self, lookup: DataFrame, n_bytes: int, how: str = "inner") -> DataFrame:
        spark = self.rows.sparkSession
        if limits.fits_broadcast(spark, n_bytes):
            return self.rows.join(F.broadcast(lookup), self.on, how)
        left = self._salted(self.rows, f"pmod(xxhash64({self.unique}), _salts)")
        right = self._salted(lookup, "explode(sequence(0L, _salts - 1))")
        strategy = "shuffle_hash" if limits.fits_hash_join(spark, n_bytes) else "merge"
        return left.join(right.hint(strategy), [*self.on, "_salt"], how).drop("_salt")

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self.rows.isStreaming:
            with_salt_counts = df.selectExpr("*", f"{STREAM_SALT_BUCKETS}L AS _salts")
        else:
            with_salt_counts = df.join(
                F.broadcast(self._hot_keys), self.on, "left"
            ).fillna({"_salts": 1})
        return with_salt_counts.selectExpr("*", f"{salt_expr} AS _salt").drop("_salts")

    @cached_property
    def _hot_keys(self) -> DataFrame:
        salt_counts = aggregate(
            self.rows,
            self.on,
            _salts=f"ceil(count(*) / {limits.max_task_rows(self.rows.sparkSession)})",
        )
        return materialize(
            salt_counts.where("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )
