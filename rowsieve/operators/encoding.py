"""Feature encoding: numeric columns first, then 0/1 indicators for the levels of categorical columns.

A single non-numeric value makes its whole column categorical, so cardinality can grow with the row count. Levels are
therefore kept in a DataFrame and joined to the rows. Their names are collected to the driver only to build the schema
of a result with one column per indicator.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame

from rowsieve.errors import TooLargeError
from rowsieve.functions import cells, sql
from rowsieve.functions.distances import unit_vector
from rowsieve.operators.profile import Cells
from rowsieve.operators.rows import get_string_columns
from rowsieve.plans.joins import LookupJoin
from rowsieve.plans.ordering import number_rows
from rowsieve.plans.shaping import evaluate_once
from rowsieve.plans.storage import materialize, materialize_with_stats


@dataclass(frozen=True)
class CategoricalColumn:
    """A column with ``n_levels`` levels totaling about ``n_bytes``. The first ``n_indicators`` have an indicator."""

    column: str
    n_levels: int
    n_indicators: int
    n_bytes: int


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder whose layout stays fixed when applied to new data.

    ``levels`` has one row per indicator: ``column_name``, ``level``, ``place`` (zero-based index within the column)
    and ``name``. Null is treated as the empty string. The SQL expressions below apply to the output of
    ``with_indicators``.
    """

    numeric: list[str]
    categorical: list[CategoricalColumn]
    levels: DataFrame

    def to_dict(self) -> dict[str, Any]:
        """Serialize every field except ``levels``, which is saved as a table."""
        return {
            "numeric": self.numeric,
            "categorical": [asdict(spec) for spec in self.categorical],
        }

    @classmethod
    def from_dict(cls, data: dict[str, Any], levels: DataFrame) -> "Encoder":
        return cls(
            data["numeric"],
            [CategoricalColumn(**spec) for spec in data["categorical"]],
            levels,
        )

    @property
    def source_columns(self) -> list[str]:
        return self.numeric + [spec.column for spec in self.categorical]

    @property
    def n_indicators(self) -> int:
        return sum(spec.n_indicators for spec in self.categorical)

    @cached_property
    def feature_names(self) -> list[str]:
        names = {
            (row.column_name, row.place): row.name
            for row in self.levels.drop("level").collect()
        }
        return self.numeric + [
            names[spec.column, i]
            for spec in self.categorical
            for i in range(spec.n_indicators)
        ]

    def column_names(self, keep_columns: Sequence[str] = ()) -> list[str]:
        """Return the feature names, made case-insensitively distinct from each other and from ``keep_columns``."""
        return sql.make_unique_names(self.feature_names, taken=keep_columns)

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add ``_indicators``, the global indicator index of each categorical value (-1 if none), and ``_names``."""
        row_key = ", ".join(
            sql.quote(name) for name, dtype in df.dtypes if "map<" not in dtype
        )
        joined, index_exprs, name_columns = df, [], []
        for i, (spec, offset) in enumerate(zip(self.categorical, self._firsts)):
            lookup_df = self.levels.where(f"column_name = {sql.text(spec.column)}")
            lookup_df = lookup_df.selectExpr(
                "level AS _level", f"place AS _place{i}", f"name AS _name{i}"
            )
            keyed = joined.selectExpr(
                "*", f"{cells.null_to_empty(sql.quote(spec.column))} AS _level"
            )
            joined = (
                LookupJoin(keyed, ["_level"], row_key)
                .to(lookup_df, spec.n_bytes, "left")
                .drop("_level")
            )
            index_exprs.append(f"coalesce({offset} + _place{i}, -1)")
            name_columns.append(f"_name{i}")
        return joined.selectExpr(
            *map(sql.quote, df.columns),
            f"{sql.array(index_exprs, 'INT')} AS _indicators",
            f"array_compact({sql.array(name_columns, 'STRING')}) AS _names",
        )

    def numbers(self, df: DataFrame) -> str:
        """Build the numeric feature array expression. Missing and non-numeric values become 0; infinities are kept."""
        if set(self.numeric) <= set(get_string_columns(df)):
            return cells.to_numbers_or_zero(sql.cell_array(self.numeric))
        return sql.array(
            (
                f"nanvl(coalesce(double({sql.quote(name)}), 0D), 0D)"
                for name in self.numeric
            ),
            "DOUBLE",
        )

    def vector(self, numeric_expr: str, indicators: str = "_indicators") -> str:
        """Build an expression that appends a 0 or 1 for every indicator to the ``numeric_expr`` array."""
        one_hot_exprs = (
            unit_vector(
                f"greatest(get({indicators}, {i}) - {offset - 1}, 0)", spec.n_indicators
            )
            for i, (spec, offset) in enumerate(zip(self.categorical, self._firsts))
        )
        return f"concat({', '.join([numeric_expr, *one_hot_exprs])})"

    def features(self, df: DataFrame) -> str:
        """Build the full feature vector expression, with infinities also replaced by 0."""
        return self.vector(cells.fill_non_finite(self.numbers(df), 0))

    def unfit_columns(self, df: DataFrame) -> str:
        """Build an expression listing, in schema order, the columns whose value in a row cannot be encoded.

        These are non-numeric or infinite values in numeric columns, and categorical values without an indicator.
        """
        is_invalid = {
            sql.quote(spec.column): f"_indicators[{i}] < 0"
            for i, spec in enumerate(self.categorical)
        }
        for cell in map(sql.quote, self.numeric):
            is_invalid[cell] = (
                f"NOT {cells.is_missing(cell)} AND NOT {cells.is_finite(cells.number(cell))}"
            )
        return cells.matching_column_names(
            [name for name in df.columns if name in self.source_columns], is_invalid.get
        )

    def points(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return ``id``, finite numeric ``features`` and ``indicators``. Row size does not grow with cardinality."""
        encoded = evaluate_once(
            self.with_indicators(df),
            "_numbers",
            cells.fill_non_finite(self.numbers(df), 0),
        )
        return encoded.selectExpr(
            f"{sql.quote(id_column)} AS id",
            "_numbers AS features",
            "_indicators AS indicators",
        )

    def encode(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` followed by one column per feature. Numeric features may be infinite."""
        return self.unpack(
            self.with_indicators(df), self.vector(self.numbers(df)), keep_columns
        )

    def unpack(
        self, df: DataFrame, vector_expr: str, keep_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_columns`` and ``vector_expr`` expanded into ``column_names``, with indicators as integers."""
        dtypes = ["double"] * len(self.numeric) + ["int"] * self.n_indicators
        feature_exprs = (
            f"{dtype}(get(_vector, {position})) AS {sql.quote(name)}"
            for position, (dtype, name) in enumerate(
                zip(dtypes, self.column_names(keep_columns))
            )
        )
        return evaluate_once(df, "_vector", vector_expr).selectExpr(
            *map(sql.quote, keep_columns), *feature_exprs
        )

    @property
    def _firsts(self) -> list[int]:
        return list(
            accumulate((spec.n_indicators for spec in self.categorical), initial=0)
        )


def fit_one_hot(df: DataFrame, columns: Sequence[str], separator: str = "_") -> Encoder:
    """Fit an encoder with a ``<column><separator><level>`` indicator per level of ``columns``, in code point order."""
    distinct_levels = (
        Cells.of_table(df, columns)
        .rows.selectExpr("col_no", "coalesce(cell, '') AS level")
        .distinct()
    )
    named = distinct_levels.selectExpr(
        "col_no", f"{sql.string_array(columns)}[col_no - 1] AS column_name", "level"
    )
    named = named.selectExpr(
        "*", f"concat(column_name, {sql.text(separator)}, level) AS name"
    )

    def sum_per_column(expr: str) -> str:
        return sql.array(
            (
                f"coalesce(sum(IF(col_no = {i + 1}, {expr}, 0)), 0)"
                for i in range(len(columns))
            ),
            "BIGINT",
        )

    stored = materialize_with_stats(
        named,
        n_levels=sum_per_column("1"),
        sizes=sum_per_column("32 + 2 * octet_length(name)"),
    )
    n_levels = list(stored.metrics["n_levels"])
    sizes = list(stored.metrics["sizes"])
    # Coalesce a small levels table to one partition to avoid a shuffle here and many tiny tasks on every later use.
    rows = stored.rows.coalesce(1) if stored.fits_broadcast else stored.rows
    indexed = number_rows(
        rows, ["level"], "place", per=["col_no"], largest_group=max(n_levels, default=0)
    )
    levels = materialize(
        indexed.selectExpr("column_name", "level", "int(place) AS place", "name")
    )
    return Encoder(
        [],
        [
            CategoricalColumn(name, n, n, size)
            for name, n, size in zip(columns, n_levels, sizes)
            if n
        ],
        levels,
    )


def fit_typed_encoder(df: DataFrame, id_column: str) -> Encoder:
    """Fit a compact encoder for clustering a typed table.

    Numeric columns pass through. A string column is dropped if it is constant, gets one indicator if it has two
    values, and is one-hot encoded otherwise.
    """
    numeric_types = (
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "float",
        "double",
        "decimal",
    )
    numeric = [
        name
        for name, dtype in df.dtypes
        if name != id_column and dtype.split("(")[0] in numeric_types
    ]
    one_hot = fit_one_hot(
        df, [name for name in get_string_columns(df) if name != id_column], separator=""
    )
    non_constant = [spec for spec in one_hot.categorical if spec.n_levels > 1]
    return _with_binary_indicators(Encoder(numeric, non_constant, one_hot.levels))


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], separator: str = "_"
) -> DataFrame:
    """Replace the given columns with an appended 0/1 column ``<column><separator><level>`` for every level."""
    return fit_one_hot(df, columns, separator).encode(
        df, [name for name in df.columns if name not in columns]
    )


def binary_encode(df: DataFrame, column: str) -> DataFrame:
    """Replace a two-valued column with an appended ``bin<column>`` that is 1 for the smaller value."""
    encoder = _with_binary_indicators(fit_one_hot(df, [column]))
    if encoder.n_indicators > 1:
        raise TooLargeError(
            f"the column {column} has {encoder.n_indicators} values, not two"
        )
    if not encoder.categorical:
        return df.drop(column).selectExpr("*", f"0 AS {sql.quote(f'bin{column}')}")
    return encoder.encode(df, [name for name in df.columns if name != column])


def encode_strings(df: DataFrame, id_column: str) -> DataFrame:
    """Encode a typed table using ``fit_typed_encoder``, replacing null and non-finite numbers with 0."""
    encoder = fit_typed_encoder(df, id_column)
    return encoder.unpack(
        encoder.with_indicators(df), encoder.features(df), [id_column]
    )


def _with_binary_indicators(encoder: Encoder) -> Encoder:
    """Reduce each column with at most two levels to a single ``bin<column>`` indicator for its first level."""
    binary_columns = [spec.column for spec in encoder.categorical if spec.n_levels <= 2]
    is_binary = f"array_contains({sql.string_array(binary_columns)}, column_name)"
    levels = encoder.levels.where(f"place = 0 OR NOT {is_binary}").selectExpr(
        "column_name",
        "level",
        "place",
        f"IF({is_binary}, 'bin' || column_name, name) AS name",
    )
    categorical = [
        replace(spec, n_indicators=1) if spec.column in binary_columns else spec
        for spec in encoder.categorical
    ]
    return Encoder(encoder.numeric, categorical, levels)
