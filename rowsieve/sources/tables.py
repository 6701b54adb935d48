"""Locate and read a job's input tables, stored as Parquet or delimited text.

Two session settings control text parsing: ``SEPARATOR_SETTING`` overrides the delimiter inferred from the file, and
``MULTILINE_SETTING`` allows line breaks in quoted cells. Malformed lines are written to ``output``.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from rowsieve.errors import InputError
from rowsieve.functions import cells, sql
from rowsieve.functions.lines import COMMA, TAB
from rowsieve.operators.rows import with_row_id
from rowsieve.sources.delimited import (
    read_delimited,
    read_positional,
    require_unique_ids,
)
from rowsieve.sources.filesystem import Location
from rowsieve.sources.versioned import VersionedFolder

SEPARATOR_SETTING = "spark.rowsieve.text.sep"
MULTILINE_SETTING = "spark.rowsieve.text.multiline"

# A directory containing any of these holds multiple tables. Any other directory holds the part files of one table.
PORTAL_TABLES = frozenset(
    "crash_feed crashes donations embeddings exam_results export_files export_lines meter_reads new_wells valuations "
    "well_centers wells".split()
)

_TABLE_SUFFIX = re.compile(
    r"\.(parquet|tsv|csv|txt)(\.(gz|bz2|zst))?/?$", re.IGNORECASE
)


def find_table(spark: SparkSession, directory: str, name: str) -> str | None:
    """Return the path of the ``name.{parquet,tsv,csv}`` file or part-file directory, if any, preferring Parquet."""
    matches = Location(spark, directory).names(f"{name}.{{parquet,tsv,csv}}")
    return (
        f"{directory.rstrip('/')}/{min(matches, key=lambda entry: not entry.endswith('.parquet'))}"
        if matches
        else None
    )


def locate(spark: SparkSession, source: str, name: str) -> str:
    """Resolve the path of table ``name`` in ``source``, which may itself be a file, part-file directory or output."""
    if _TABLE_SUFFIX.search(source):
        return source
    if path := find_table(spark, source, name):
        return path
    if versions := VersionedFolder(spark, source).versions():
        if versions[-1].kind != "full":
            raise InputError(
                f"the latest version in {source} holds changes, not a whole table"
            )
        return versions[-1].path
    stems = {
        _TABLE_SUFFIX.sub("", entry) for entry in _list_visible_entries(spark, source)
    }
    if Location(spark, source).is_file() or (stems and stems.isdisjoint(PORTAL_TABLES)):
        return source
    raise InputError(
        f"{source} is neither a table nor a folder with {name}.parquet, {name}.tsv or {name}.csv"
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    return _detect_format(spark, path) == "parquet"


def read_raw(
    spark: SparkSession,
    source: str,
    name: str,
    id_column: str,
    output: str | None = None,
    *,
    header: bool = True,
    own_ids: bool = False,
) -> DataFrame:
    """Read a table without a declared schema, with ``id_column`` as a bigint, generated from row positions if missing.

    With ``own_ids``, the column must already exist and is checked for uniqueness, even for Parquet input.
    """
    path = locate(spark, source, name)
    generated_id_column = None if own_ids else id_column
    if is_parquet(spark, path):
        df = spark.read.parquet(path)
        df = (
            df
            if own_ids or id_column in df.columns
            else with_row_id(df, name=id_column)
        )
    else:
        read_fn = read_delimited if header else read_positional
        df = read_fn(
            spark,
            path,
            id_column=generated_id_column,
            output=output,
            **_text_options(spark, path),
        )
    if own_ids:
        require_columns(df, [id_column], path)
        require_unique_ids(df, id_column, path)
    other_columns = (sql.quote(column) for column in df.columns if column != id_column)
    return df.selectExpr(
        f"bigint({sql.quote(id_column)}) AS {sql.quote(id_column)}", *other_columns
    )


def read_with_schema(
    spark: SparkSession,
    source: str,
    name: str,
    schema: str,
    output: str | None = None,
    *,
    id_column: str | None = None,
) -> DataFrame:
    """Read a table with a declared schema. For text input, cells that fail to cast are null and IDs must be unique."""
    path = locate(spark, source, name)
    if is_parquet(spark, path):
        return spark.read.schema(schema).parquet(path)
    df = read_delimited(
        spark, path, id_column=id_column, output=output, **_text_options(spark, path)
    )
    declared_schema = StructType.fromDDL(schema)
    require_columns(df, declared_schema.names, path)
    return df.selectExpr(
        *(
            f"{_parse_field_expr(field)} AS {sql.quote(field.name)}"
            for field in declared_schema
        )
    )


def read_stream(
    spark: SparkSession,
    source: str,
    name: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Read a Parquet table as a file stream, including files that are added later."""
    path = locate(spark, source, name)
    if not is_parquet(spark, path):
        raise InputError(f"only Parquet can be read as a stream, not {path}")
    if Location(spark, path).is_file():
        # The file stream source accepts a directory or a glob, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def require_columns(df: DataFrame, columns: list[str], path: str) -> None:
    """Raise ``InputError`` if any of ``columns`` is missing from ``df``."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise InputError(f"{path} lacks the columns {', '.join(missing_columns)}")


def _list_visible_entries(spark: SparkSession, directory: str) -> list[str]:
    """List the entries of a directory, excluding those that Spark treats as hidden."""
    return Location(spark, directory).names("[!_.]*")


def _detect_format(spark: SparkSession, path: str) -> str | None:
    """Detect the file format from the extension of the path, falling back to that of its first part file."""
    suffix_match = _TABLE_SUFFIX.search(path) or _TABLE_SUFFIX.search(
        min(_list_visible_entries(spark, path), default="")
    )
    return suffix_match and suffix_match.group(1).lower()


def _text_options(spark: SparkSession, path: str) -> dict:
    multiline = spark.conf.get(MULTILINE_SETTING, "false").lower() == "true"
    return {
        "sep": spark.conf.get(SEPARATOR_SETTING, None)
        or _detect_separator(spark, path),
        "multiline": multiline,
    }


def _detect_separator(spark: SparkSession, path: str) -> str:
    """Return a comma for ``.csv`` files unless the first line is tab-separated, and a tab otherwise."""
    if _detect_format(spark, path) != "csv":
        return TAB
    first_line = spark.read.text(path).head()
    return (
        TAB
        if first_line and TAB in first_line.value and COMMA not in first_line.value
        else COMMA
    )


def _parse_field_expr(field: StructField) -> str:
    column = sql.quote(field.name)
    if isinstance(field.dataType, DoubleType):
        return cells.number(column)
    return f"try_cast({column} AS {field.dataType.simpleString()})"
