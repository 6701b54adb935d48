"""Jobs that encode raw tables as numeric features and analyze those features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions import cells
from rowsieve.operators import encoding
from rowsieve.operators.cleaning import Cleaning, FileCleaning
from rowsieve.operators.encoding import Encoder
from rowsieve.operators.files import COLUMN_KEYS
from rowsieve.operators.points import feature_distance_contributions
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import materialize_with_stats
from rowsieve.sources import datasets
from rowsieve.sources.datasets import ROW_ID
from rowsieve.sources.outputs import Outputs
from rowsieve.sources.tables import read_with_schema


def clean_and_encode(
    spark: SparkSession,
    source: str,
    *,
    compact: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Clean the raw crash reports and encode them as numeric features.

    Drops sparse and free-text columns, encodes categorical columns and fills missing values with 0.

    Returns the rows in compact form. Writes the ``encoded`` table, with one column per feature regardless of width,
    and its ``layout``. If ``compact`` is set, writes the compact rows to ``encoded_compactly`` instead.
    """
    crashes = datasets.read_repartitioned_rows(spark, source, "crashes", output)
    outputs = Outputs(spark, output)
    cleaning = Cleaning.fit(crashes)
    compact_df = cleaning.encode_compactly(crashes, ROW_ID)
    if compact:
        return outputs.write_table("encoded_compactly", compact_df)
    encoder = cleaning.encoder(crashes)
    _write_encoded_table(outputs, encoder, encoder.encode(crashes, [ROW_ID]), [ROW_ID])
    return compact_df


def one_hot_columns(
    spark: SparkSession,
    source: str,
    *,
    columns: Sequence[str] = ("office_code", "schedule", "pay_method"),
    output: str | None = None,
) -> DataFrame:
    """One-hot encode the given columns of the donations table, keeping every level, including blank.

    Writes the ``encoded`` table, in which indicator columns replace the source columns, and its ``layout``.
    """
    donations = datasets.read_data_rows(spark, source, "donations", output)
    encoder = encoding.fit_one_hot(donations, columns)
    passthrough_columns = [name for name in donations.columns if name not in columns]
    _write_encoded_table(
        Outputs(spark, output),
        encoder,
        encoder.encode(donations, passthrough_columns),
        passthrough_columns,
    )
    indicators_expr = f"CAST({encoder.features(donations)} AS ARRAY<INT>) AS indicators"
    return encoder.with_indicators(donations).selectExpr(
        ROW_ID, indicators_expr, "_names AS indicators_set"
    )


def encode_typed_strings(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Encode the exam results for clustering: binary-encode two-valued string columns and one-hot encode the others.

    Writes the ``encoded`` table, with one named column per feature, and its ``layout``.
    """
    exam_results = datasets.exam_results(spark, source, output)
    encoder = encoding.fit_typed_encoder(exam_results, ROW_ID)
    df = encoder.with_indicators(exam_results)
    features_expr = encoder.features(exam_results)
    _write_encoded_table(
        Outputs(spark, output),
        encoder,
        encoder.unpack(df, features_expr, [ROW_ID]),
        [ROW_ID],
    )
    return df.selectExpr(
        ROW_ID, f"{features_expr} AS features", "_names AS indicators_set"
    )


def apply_saved_encoder(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Encode the crash feed with the encoder fitted on the stored crashes, listing each row's incompatible columns.

    The encoder is saved as ``encoder`` and the ``levels`` table. Fitting is skipped if both exist in ``output``.
    """
    outputs = Outputs(spark, output)

    def fit_encoder() -> dict:
        crashes = datasets.read_repartitioned_rows(spark, source, "crashes", output)
        fitted_encoder = Cleaning.fit(crashes).encoder(crashes)
        outputs.write_table("levels", fitted_encoder.levels)
        return fitted_encoder.to_dict()

    encoder = Encoder.from_dict(
        outputs.saved("encoder", fit_encoder), outputs.read_table("levels")
    )
    feed = read_with_schema(
        spark, source, "crash_feed", datasets.CRASH_FEED_SCHEMA, output
    ).where("change_kind = 'put'")
    upserts = feed.select(
        "msg_id", *(name for name in feed.columns if name in encoder.source_columns)
    ).distinct()
    incompatible_expr = f"{encoder.unfit_columns(upserts)} AS unfit_columns"
    return encoder.with_indicators(upserts).selectExpr(
        "msg_id", f"{encoder.features(upserts)} AS features", incompatible_expr
    )


def clean_every_file(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Clean and encode all portal files in a single run, using each file's own column profile.

    Writes the ``encoded`` lines, each file's ``feature_names`` by position, and its ``dropped_columns``.
    """
    files = datasets.export_files(spark, source)
    outputs = Outputs(spark, output)
    cleaning = FileCleaning(files)
    encoded_df, indicators = cleaning.encode()
    column_classes = materialize_with_stats(
        files.for_every_column(cleaning.classes, column_class="numeric")
    )
    numeric_features = column_classes.rows.where("column_class = 'numeric'").selectExpr(
        *COLUMN_KEYS,
        "'number' AS kind",
        "row_number() OVER (PARTITION BY file_id ORDER BY col_no) - 1L AS position",
        "column_name AS feature_name",
    )
    indicator_features = join_lookup(
        indicators, column_classes, COLUMN_KEYS, unique="indicator"
    ).selectExpr(
        *COLUMN_KEYS, "'indicator'", "indicator", "concat(column_name, '_', level)"
    )
    outputs.write_table("feature_names", numeric_features.union(indicator_features))
    outputs.write_table(
        "dropped_columns",
        column_classes.rows.where("column_class IN ('sparse', 'text')"),
    )
    return outputs.write_table("encoded", encoded_df)


def feature_distance_share(spark: SparkSession, source: str) -> DataFrame:
    """Report how much each feature of the cleaned valuations contributes to unscaled distances."""
    valuations = datasets.read_repartitioned_rows(spark, source, "valuations")
    cleaning = Cleaning.fit(valuations)
    return feature_distance_contributions(
        cleaning.apply(valuations, ROW_ID),
        cleaning.columns("numeric"),
        cleaning.columns("categorical"),
    )


def duplicate_point_groups(
    spark: SparkSession, source: str, *, k: int = 20
) -> DataFrame:
    """Find donations that are duplicates after cleaning. Groups larger than ``k`` have infinite density at that k."""
    donations = datasets.read_repartitioned_rows(spark, source, "donations")
    points = (
        Cleaning.fit(donations)
        .apply(donations, ROW_ID)
        .where(cells.all_finite("features"))
    )
    groups = aggregate(
        points,
        ["features", "labels"],
        first_row_id="min(id)",
        last_row_id="max(id)",
        n_rows="count(*)",
    )
    return groups.where("n_rows > 1").selectExpr(
        "first_row_id", "last_row_id", "n_rows", f"n_rows > {k} AS infinite_density"
    )


def _write_encoded_table(
    outputs: Outputs, encoder: Encoder, encoded_df: DataFrame, kept: Sequence[str]
) -> None:
    """Write an encoded table and its feature-to-column mapping. Colliding column names are suffixed."""
    outputs.write_table("encoded", encoded_df)
    outputs.write_json(
        "layout",
        {"features": encoder.feature_names, "columns": encoder.column_names(kept)},
    )
