"""Pure-Python reference implementations of cell parsing, line parsing and cleaning, used to verify the Spark jobs."""

import math
import re
from dataclasses import dataclass, field

NUMBER_PATTERN = re.compile(
    r"\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)\s*",
    re.IGNORECASE | re.ASCII,
)
NA_TOKENS = set(
    "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a|nan|null".split(
        "|"
    )
)


def number(cell):
    return float(cell) + 0.0 if cell and NUMBER_PATTERN.fullmatch(cell) else None


def finite(cell):
    value = number(cell)
    return value if value is not None and math.isfinite(value) else None


def is_blank(cell):
    return cell in (None, "", '""')


def is_missing(cell):
    return not cell or (number(cell) is not None and math.isnan(number(cell)))


def is_na(cell):
    return (cell or "") in NA_TOKENS


def distinct_non_numeric_values(cells):
    return {cell for cell in cells if cell and number(cell) is None}


def column_class(cells):
    if 10 * sum(map(is_missing, cells)) > len(cells):
        return "sparse"
    count = len(distinct_non_numeric_values(cells))
    return "numeric" if count == 0 else "categorical" if count <= 10 else "text"


def split_line(line, sep):
    """Split a delimited line into cells. Return None if the line is empty or malformed."""
    if not line:
        return None
    cells, state = [""], "start"
    for char in line:
        if char == sep and state != "quoted":
            cells, state = [*cells, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            cells[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else cells


@dataclass
class TableModel:
    """In-memory model of a table or file: its column names and its data rows keyed by id."""

    names: list[str] = field(default_factory=list)
    rows: dict[int, list] = field(default_factory=dict)

    @classmethod
    def of_table(cls, portal, name):
        names = portal.table(name).column_names[1:]
        rows = {
            row["row_id"]: [row[name] for name in names] for row in portal.rows(name)
        }
        return cls(names, {id_: cells for id_, cells in rows.items() if cells != names})

    def columns(self):
        """Return ``(col_no, name, cells)`` for each column."""
        return [
            (index + 1, name, [cells[index] for cells in self.rows.values()])
            for index, name in enumerate(self.names)
        ]

    def records(self):
        return {id_: dict(zip(self.names, cells)) for id_, cells in self.rows.items()}

    def layout(self):
        """Return the numeric column indices and ``(column index, level)`` for each one-hot indicator."""
        classes = {
            col_no - 1: (column_class(cells), cells)
            for col_no, _, cells in self.columns()
        }
        numeric = [
            index for index, (col_class, _) in classes.items() if col_class == "numeric"
        ]
        categorical = {
            index: cells
            for index, (col_class, cells) in classes.items()
            if col_class == "categorical"
        }
        return numeric, [
            (index, level)
            for index, cells in categorical.items()
            for level in sorted({cell or "" for cell in cells})
        ]

    def feature_names(self):
        numeric, indicators = self.layout()
        return [self.names[index] for index in numeric] + [
            f"{self.names[index]}_{level}" for index, level in indicators
        ]

    def encoded(self):
        """Return each row as a dense vector of its numeric values followed by all one-hot indicators."""
        numeric, indicators = self.layout()
        return {
            id_: [
                0.0 if is_missing(cells[index]) else number(cells[index])
                for index in numeric
            ]
            + [float((cells[index] or "") == level) for index, level in indicators]
            for id_, cells in self.rows.items()
        }

    def cleaned_points(self):
        return {
            id_: vector
            for id_, vector in self.encoded().items()
            if all(map(math.isfinite, vector))
        }

    def numeric_points(self, names=None):
        """Return vectors for the rows that have only finite numbers in the named columns (all columns by default)."""
        vectors = {
            id_: [finite(record[name]) for name in names or self.names]
            for id_, record in self.records().items()
        }
        return {id_: vector for id_, vector in vectors.items() if None not in vector}

    def typed_encoding(self):
        """Return the feature names, the numeric feature count and each row's feature vector for clustering."""
        numeric, indicators = [], []
        for _, name, cells in self.columns():
            values = ["" if is_na(cell) else cell for cell in cells]
            levels = sorted(set(values))
            if not distinct_non_numeric_values(values):
                numeric.append((name, [finite(value) or 0.0 for value in values]))
            elif len(levels) == 2:
                indicators.append(
                    (f"bin{name}", [float(value == levels[0]) for value in values])
                )
            elif len(levels) > 2:
                indicators += [
                    (name + level, [float(value == level) for value in values])
                    for level in levels
                ]
        names, columns = zip(*numeric, *indicators)
        return list(names), len(numeric), dict(zip(self.rows, map(list, zip(*columns))))


@dataclass
class FileModel(TableModel):
    sep: str = "\t"
    listing: dict = field(default_factory=dict)
    lines: dict[int, str] = field(default_factory=dict)
    statuses: dict[int, str] = field(default_factory=dict)

    def add(self, line_id, line):
        cells = split_line(line, self.sep)
        if cells is None:
            status = "broken" if line else "empty"
        elif not self.names:
            status, self.names = "header", cells
        elif len(cells) != len(self.names):
            status = "short" if len(cells) < len(self.names) else "long"
        elif cells == self.names:
            status = "header_repeat"
        else:
            status, self.rows[line_id] = "data", cells
        self.lines[line_id], self.statuses[line_id] = line, status


def parse_portal_files(portal) -> dict[int, FileModel]:
    files = {
        catalog_row["file_id"]: FileModel(
            sep="," if catalog_row["file_format"] == "csv" else "\t",
            listing=catalog_row,
        )
        for catalog_row in portal.rows("export_files")
    }
    for row in portal.rows("export_lines"):
        files.setdefault(row["file_id"], FileModel()).add(row["line_id"], row["line"])
    return files


def file_columns(portal):
    """Return ``(file_id, col_no, name, cells)`` for every column of every file."""
    return [
        (file_id, *column)
        for file_id, file in parse_portal_files(portal).items()
        for column in file.columns()
    ]


def valuation_numeric_values(portal, gap=0.0):
    """Return the numeric column names and each valuation's values, filling missing or non-finite ones with ``gap``."""
    table = TableModel.of_table(portal, "valuations")
    names = [
        name
        for name in table.names
        if not name.endswith(("address", "neighborhood", "lot", "class", "section"))
    ]
    vectors = {
        id_: [finite(record[name]) for name in names]
        for id_, record in table.records().items()
    }
    return names, {
        id_: [gap if value is None else value for value in values]
        for id_, values in vectors.items()
    }
