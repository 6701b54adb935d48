"""Idempotent, order-independent merging of a corrections feed into a stored table.

Each message has a ``msg_id``, a target ``row_id``, a ``change_kind`` and an ``edited_at`` timestamp. The table tracks
the latest message applied to each row and keeps deleted rows as tombstones, so stale messages are never applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowsieve.functions import sql
from rowsieve.operators.gaps import with_blank_count
from rowsieve.plans.shaping import top_n_per_group

IS_VALID_MESSAGE = "row_id IS NOT NULL AND edited_at IS NOT NULL AND coalesce(change_kind IN ('put', 'delete'), false)"


def build_initial_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert rows to the stored table's schema, with no corrections applied yet."""
    default_metadata = (
        "bigint(NULL) AS msg_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS edited_at",
        "false AS is_deleted",
    )
    return with_blank_count(
        df.selectExpr("row_id", *default_metadata, *map(sql.quote, columns)), columns
    )


def get_latest_changes(
    target_df: DataFrame, messages: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert: each row's latest valid message, if it is newer than the one already applied."""
    latest = top_n_per_group(
        messages.where(IS_VALID_MESSAGE),
        ["row_id"],
        "edited_at DESC, msg_id DESC",
        1,
        "recency",
    )
    applied = target_df.where("msg_id IS NOT NULL").selectExpr(
        "row_id", "struct(edited_at, msg_id) AS applied"
    )
    newer = latest.join(applied, "row_id", "left").where(
        "applied IS NULL OR struct(edited_at, msg_id) > applied"
    )
    upserts = newer.selectExpr(
        "row_id",
        "msg_id",
        "edited_at",
        "change_kind = 'delete' AS is_deleted",
        *map(sql.quote, columns)
    )
    return with_blank_count(upserts, columns)
