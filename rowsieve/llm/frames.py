"""Spark helpers shared by the text operators: batched text UDFs, row keys and corpus counts."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from rowsieve.functions import sql
from rowsieve.plans import limits

# Approximate amount of text a task processes at a time. A single longer text is not split.
SLICE_BYTES = 2 << 20
# Broadcast join keys up to this size to avoid shuffling the much larger texts they select.
MAX_BROADCAST_KEY_BYTES = 32 << 20


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(sql.quote(name))


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a name based on ``base_name`` that does not collide with any column of ``df``."""
    return sql.make_unique_names([base_name], df.columns)[0]


def row_key(id_column: str, text_column: str, seed: int = 0) -> Column:
    """Return a hash that identifies a row across scans, even if its id is null or shared with a different text."""
    return F.xxhash64(F.lit(seed), column(id_column), sanitize_text(text_column))


def uniform(hash_column: Column) -> Column:
    """Map a 64-bit hash to a number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_column, 12) + 0.5) / float(1 << 52)


def fields(struct: Column) -> Column:
    """Expand an expensive struct into columns. Spark never inlines generators into filters, so it is computed once."""
    return F.inline(F.array(struct))


def with_join_hint(keys: DataFrame, n_bytes: int) -> DataFrame:
    """Add a join hint to ``keys`` by size: broadcast if small, otherwise prefer a shuffle hash join to avoid a sort."""
    can_broadcast = limits.fits_broadcast(keys.sparkSession, 0)
    if can_broadcast and n_bytes <= MAX_BROADCAST_KEY_BYTES:
        return F.broadcast(keys)
    return keys.hint(
        "shuffle_hash" if limits.fits_hash_join(keys.sparkSession, n_bytes) else "merge"
    )


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Split rows into consecutive slices of about ``SLICE_BYTES`` of text each."""
    slice_ids = (
        np.cumsum(np.asarray(pc.binary_length(texts)), dtype=np.int64) // SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def apply_text_udf(
    func: Callable[[pa.Array], dict], schema: str, text_column: str
) -> Column:
    """Compute a struct per text with an Arrow UDF. ``func`` maps a bounded slice of texts to each field's values."""
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    def process_slice(texts: pa.Array) -> pa.StructArray:
        result = func(texts)
        return pa.StructArray.from_arrays(
            [pa.array(result[f.name], f.type) for f in arrow_fields],
            fields=arrow_fields,
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_slice(texts[rows].cast(pa.string()))
                for rows in slice_by_bytes(texts)
            ]
        )

    return F.arrow_udf(process_batch, struct_type)(sanitize_text(text_column))


def count_buckets_by_label(
    docs: DataFrame,
    label: Column,
    text_column: str,
    count: Callable[[pa.Array], np.ndarray],
) -> DataFrame:
    """Sum the histograms that ``count`` computes from the texts by label, and return ``(label, bucket, n)``.

    Each task pre-aggregates its partition, so it shuffles at most one row per label and bucket.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for name in pc.unique(batch["label"]):
                texts = batch["text"].filter(pc.equal(batch["label"], name))
                totals[name] += sum(
                    count(texts[rows].cast(pa.string()))
                    for rows in slice_by_bytes(texts)
                )
        for name, total in totals.items():
            buckets = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "label": pa.repeat(name, len(buckets)),
                    "bucket": buckets,
                    "n": total[buckets],
                }
            )

    df = docs.select(
        label.cast("string").alias("label"), sanitize_text(text_column).alias("text")
    )
    partial = df.where("label IS NOT NULL").mapInArrow(
        aggregate_partition, "label string, bucket bigint, n bigint"
    )
    return partial.groupBy("label", "bucket").agg(F.sum("n").alias("n"))
