"""The data sets of the open-data portal: their columns, and how the jobs load them.

``source`` is a folder that holds each table as Parquet or delimited text under its name. A job that reads a single
table also takes the path of any table of that shape. Lines of text that do not fit it are set aside in ``output``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.errors import InputError
from rowsieve.functions import cells, sql
from rowsieve.operators.centers import Centers
from rowsieve.operators.column_types import with_inferred_types
from rowsieve.operators.files import DelimitedFiles
from rowsieve.operators.points import to_points
from rowsieve.operators.rows import (
    cast_to_strings,
    drop_header_rows,
    get_string_columns,
)
from rowsieve.plans.shaping import evaluate_once, create_small_df, repartition_if_small
from rowsieve.sources.delimited import read_lines
from rowsieve.sources.tables import (
    find_table,
    read_with_schema,
    read_raw,
    require_columns,
)

ROW_ID = "row_id"

EXPORT_LINES_SCHEMA = "line_id bigint, file_id bigint, line string"
EXPORT_FILES_SCHEMA = "file_id bigint, dataset_code string, publisher string, file_format string, exported_at timestamp_ntz"

MEASURE_COLUMNS = (
    "east_ft",
    "north_ft",
    "ground_ft",
    "depth_ft",
    "casing_ft",
    "flow_gpm",
)
_MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURE_COLUMNS)
WELLS_SCHEMA = f"well_id bigint, field_id bigint, lease_id bigint, {_MEASURE_FIELDS}"
NEW_WELLS_SCHEMA = f"well_id bigint, field_id bigint, {_MEASURE_FIELDS}, filed_at timestamp_ntz, sent_at timestamp_ntz"
WELL_CENTERS_SCHEMA = f"center_id bigint, {_MEASURE_FIELDS}"

CRASH_COLUMNS = (
    "crash_date",
    "crash_time",
    "district",
    "postal_code",
    "x_feet",
    "y_feet",
    "on_street",
    "injured",
    "killed",
    "speed_limit",
    "vehicles",
    "surface",
    "factor",
    "vehicle_type",
    "damage_cost",
    "narrative",
)
CRASH_FEED_SCHEMA = (
    "msg_id bigint, row_id bigint, change_kind string, edited_at timestamp_ntz, sent_at timestamp_ntz, "
    + (", ".join(f"{name} string" for name in CRASH_COLUMNS))
)

# A valuation describes a condominium and two comparable rentals with the same fields.
_BUILDING_FIELDS = {
    "string": ("address", "neighborhood", "block_lot", "building_class"),
    "bigint": ("units", "year_built", "gross_sqft", "gross_income", "market_value"),
    "double": ("income_per_sqft", "value_per_sqft"),
}
VALUATION_TYPES = {
    f"{building}_{name}": kind
    for building in ("condo", "comp1", "comp2")
    for kind, names in _BUILDING_FIELDS.items()
    for name in names
} | {"condo_section": "string", "comp1_miles": "double", "comp2_miles": "double"}


def is_portal(spark: SparkSession, source: str) -> bool:
    """Whether ``source`` holds many files as the tables ``export_lines`` and ``export_files``."""
    return find_table(spark, source, "export_lines") is not None


def export_files(
    spark: SparkSession, source: str, dataset_code: str | None = None
) -> DelimitedFiles:
    """The files of a portal, or else the text files at that path, which all get the given ``dataset_code``."""
    if is_portal(spark, source):
        return DelimitedFiles(
            read_with_schema(spark, source, "export_lines", EXPORT_LINES_SCHEMA),
            read_export_catalog(spark, source),
        )
    lines, files = read_lines(spark, source)
    unknown = (
        f"string({'NULL' if dataset_code is None else sql.text(dataset_code)}) AS dataset_code",
        "string(NULL) AS publisher",
        "CAST(NULL AS TIMESTAMP_NTZ) AS exported_at",
    )
    return DelimitedFiles(lines, files.selectExpr("*", *unknown))


def read_lines_and_headers(
    spark: SparkSession, source: str, id_column: str | None, output: str | None
) -> tuple[DataFrame, DataFrame]:
    """``(line_id, file_id, cells)`` and ``(file_id, column_names)`` of a portal's files, or of any one table as file 0.

    The lines of one table are identified by its ``id_column``, or else by their position.
    """
    if is_portal(spark, source):
        if id_column:
            raise InputError(
                "an id column can be named for one table, but not for all files of a portal"
            )
        files = export_files(spark, source)
        headers = files.catalog.join(files.headers.rows, "file_id", "full")
        return files.data_lines, headers.select("file_id", "column_names")
    key = id_column or "_position"
    table = cast_to_strings(
        read_raw(spark, source, "export_lines", key, output, own_ids=bool(id_column)),
        key,
    )
    names = [name for name in table.columns if name != key]
    identity = f"bigint({sql.quote(key)}) AS line_id"
    lines = repartition_if_small(table, key).selectExpr(
        identity, "0L AS file_id", f"{sql.cell_array(names)} AS cells"
    )
    return lines, create_small_df(
        spark, [(0, names)], "file_id bigint, column_names array<string>"
    )


def read_export_catalog(spark: SparkSession, source: str) -> DataFrame:
    """One row per exported file."""
    return read_with_schema(spark, source, "export_files", EXPORT_FILES_SCHEMA)


def read_data_rows(
    spark: SparkSession, source: str, name: str, output: str | None = None
) -> DataFrame:
    """A raw export, ``row_id`` and string cells, without the rows that repeat its header."""
    return drop_header_rows(
        cast_to_strings(read_raw(spark, source, name, ROW_ID, output), ROW_ID)
    )


def read_repartitioned_rows(
    spark: SparkSession, source: str, name: str, output: str | None = None
) -> DataFrame:
    """The ``data_rows`` of an export, spread over all cores for work that parses every cell."""
    return repartition_if_small(read_data_rows(spark, source, name, output), ROW_ID)


def valuation_numeric_columns(valuations: DataFrame) -> list[str]:
    """The columns of the valuations that hold figures, in table order."""
    return [
        name
        for name in valuations.columns
        if VALUATION_TYPES.get(name, "string") != "string"
    ]


def valuations_to_points(
    valuations: DataFrame, *extra: str, gap: float = 0.0
) -> DataFrame:
    """Every valuation as a point of its figures, with ``gap`` for each that is not a finite number."""
    figures = cells.fill_non_finite(
        cells.numbers(valuation_numeric_columns(valuations)), gap
    )
    return valuations.selectExpr(f"{ROW_ID} AS id", f"{figures} AS features", *extra)


def meter_reads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """The numeric export that has no header."""
    return repartition_if_small(
        cast_to_strings(
            read_raw(spark, source, "meter_reads", ROW_ID, output, header=False), ROW_ID
        ),
        ROW_ID,
    )


def read_meter_points(spark: SparkSession, source: str) -> DataFrame:
    """The meter reads whose cells are all finite numbers, as points."""
    reads = meter_reads(spark, source)
    parsed = evaluate_once(reads, "features", cells.numbers(get_string_columns(reads)))
    return parsed.where(cells.all_finite("features")).selectExpr(
        f"{ROW_ID} AS id", "features"
    )


def exam_results(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """The exam results with inferred types, and NA tokens as null."""
    return with_inferred_types(
        repartition_if_small(
            read_raw(spark, source, "exam_results", ROW_ID, output), ROW_ID
        )
    )


def read_wells(spark: SparkSession, source: str) -> DataFrame:
    """The register of wells."""
    return read_with_schema(spark, source, "wells", WELLS_SCHEMA, id_column="well_id")


def read_numeric_table(
    spark: SparkSession,
    source: str,
    id_column: str,
    measures: Sequence[str],
    output: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """Any table, by default the wells, with its ``measures`` as numbers, and their names. None means all but the id."""
    raw = read_raw(spark, source, "wells", id_column, output)
    measures = list(measures) or [name for name in raw.columns if name != id_column]
    require_columns(raw, measures, source)
    parsed = {
        name: F.expr(cells.number(sql.quote(name)))
        for name in get_string_columns(raw)
        if name in measures
    }
    return raw.withColumns(parsed), measures


def numeric_points(
    spark: SparkSession,
    source: str,
    id_column: str,
    measures: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """The rows of a ``numeric_table`` whose measures are all finite, as points spread over all cores."""
    table, measures = read_numeric_table(spark, source, id_column, measures, output)
    return to_points(repartition_if_small(table, id_column), id_column, measures)


def read_well_points(spark: SparkSession, source: str, *extra: str) -> DataFrame:
    """The wells whose measures are all finite, as points spread over all cores."""
    return to_points(
        repartition_if_small(read_wells(spark, source), "well_id"),
        "well_id",
        MEASURE_COLUMNS,
        *extra,
    )


def read_filings(spark: SparkSession, source: str) -> DataFrame:
    """The measures of each well filed since the register was drawn up, once even if delivered again."""
    return (
        read_with_schema(spark, source, "new_wells", NEW_WELLS_SCHEMA)
        .select("well_id", *MEASURE_COLUMNS)
        .distinct()
    )


def read_filing_points(spark: SparkSession, source: str) -> DataFrame:
    """The ``filings`` whose measures are all finite, as points."""
    return to_points(read_filings(spark, source), "well_id", MEASURE_COLUMNS)


def read_center_points(spark: SparkSession, source: str) -> DataFrame:
    """The centres that analysts have set by hand, as points."""
    return to_points(
        read_with_schema(spark, source, "well_centers", WELL_CENTERS_SCHEMA),
        "center_id",
        MEASURE_COLUMNS,
    )


def well_centers(spark: SparkSession, source: str) -> Centers:
    """The ``center_points`` as a model."""
    return Centers.collect(read_center_points(spark, source))
