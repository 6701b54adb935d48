"""Streaming data quality jobs that monitor missing values and values that the cleaning model cannot encode."""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions import cells
from rowsieve.operators import gaps
from rowsieve.operators.cleaning import Cleaning
from rowsieve.operators.files import with_cells
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import measure_table
from rowsieve.sources import datasets
from rowsieve.sources.datasets import CRASH_COLUMNS
from rowsieve.sources.outputs import Outputs
from rowsieve.sources.tables import read_stream
from rowsieve.streaming.runner import run_available_now, stream_to_table


def stream_file_blank_counts(
    spark: SparkSession,
    source: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain blank cell counts per file and column position in ``blank_counts`` as raw file lines arrive."""
    lines_df = read_stream(
        spark, source, "export_lines", datasets.EXPORT_LINES_SCHEMA, files_per_batch
    )
    parsed_df = with_cells(lines_df, datasets.read_export_catalog(spark, source))
    counts_df = aggregate(
        parsed_df.selectExpr(
            "file_id", "line_id", "posexplode(cells) AS (place, cell)"
        ),
        ["file_id", "place + 1 AS col_no"],
        n_cells="count(*)",
        n_blank=f"count_if({cells.is_blank('cell')})",
        first_blank_line_id=f"min(IF({cells.is_blank('cell')}, line_id, NULL))",
    )
    return _upsert_totals(
        counts_df, Outputs(spark, output), "blank_counts", ["file_id", "col_no"]
    )


def stream_null_rows(
    spark: SparkSession,
    source: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append each incoming crash report that has a blank cell to the ``review`` table, exactly once."""
    outputs = Outputs(spark, output)
    incomplete_df = gaps.filter_rows_with_missing(
        _read_put_messages(spark, source, files_per_batch), CRASH_COLUMNS
    )
    flagged_df = gaps.with_missing_column_names(incomplete_df, CRASH_COLUMNS).select(
        "msg_id", "row_id", "blank_columns"
    )
    path = f"{outputs.root}/review"
    run_available_now(
        flagged_df.dropDuplicates(["msg_id"])
        .writeStream.format("parquet")
        .option("path", path),
        outputs,
    )
    return spark.read.schema(flagged_df.schema).parquet(path)


def stream_daily_missing_rates(
    spark: SparkSession,
    source: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain missing-value rates per column and edit date in ``daily_rates``, flagging days that are too sparse."""
    messages_df = (
        _read_put_messages(spark, source, files_per_batch)
        .where("edited_at IS NOT NULL")
        .dropDuplicates(["msg_id"])
    )
    rates_df = gaps.compute_missing_rates(
        messages_df, CRASH_COLUMNS, {"edit_day": "date(edited_at)"}
    )
    return _upsert_totals(
        rates_df, Outputs(spark, output), "daily_rates", ["edit_day", "column_name"]
    )


def stream_unseen_categories(
    spark: SparkSession,
    source: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain in ``unseen`` the counts of incoming values that the cleaning model cannot encode.

    The first run fits the model on the stored crash reports and saves it as ``classes`` and ``levels``.
    """
    outputs = Outputs(spark, output)
    crashes_df = datasets.read_repartitioned_rows(spark, source, "crashes")
    cleaning_model = Cleaning(
        outputs.saved("classes", lambda: Cleaning.fit(crashes_df).classes)
    )
    levels_df = outputs.stage(
        "levels", lambda: cleaning_model.texts(crashes_df, ["categorical"]).distinct()
    )
    known_levels = measure_table(
        levels_df.selectExpr("column_name", "cell_text", "true AS is_level")
    )
    values_df = cleaning_model.texts(
        _read_put_messages(spark, source, files_per_batch),
        ["numeric", "categorical"],
        "msg_id",
    )
    candidates_df = values_df.where(
        f"column_class = 'categorical' OR {cells.is_non_number('cell_text')}"
    )
    unseen_df = join_lookup(
        candidates_df,
        known_levels,
        ["column_name", "cell_text"],
        unique="msg_id",
        how="left",
    ).where("is_level IS NULL")
    counts_df = aggregate(
        unseen_df.dropDuplicates(["msg_id", "column_name"]),
        ["column_name", "cell_text", "column_class"],
        n_messages="count(*)",
        first_msg_id="min(msg_id)",
    )
    return _upsert_totals(counts_df, outputs, "unseen", ["column_name", "cell_text"])


def _read_put_messages(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> DataFrame:
    return read_stream(
        spark, source, "crash_feed", datasets.CRASH_FEED_SCHEMA, files_per_batch
    ).where("change_kind = 'put'")


def _upsert_totals(
    totals_df: DataFrame, outputs: Outputs, name: str, keys: list[str]
) -> DataFrame:
    return stream_to_table(
        totals_df,
        outputs,
        outputs.keyed_table(name, keys, totals_df.schema.toNullable().toDDL()),
    )
