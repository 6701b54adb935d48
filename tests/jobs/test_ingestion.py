from collections import Counter

import pytest

from rowsieve.jobs import ingestion
from rowsieve.sources.outputs import Outputs
from tests.support.harness import assert_same_rows
from tests.support.text_model import (
    TableModel,
    parse_portal_files,
    finite,
    is_blank,
    is_na,
    split_line,
)


@pytest.mark.also_large
def test_ingestion_numbers_data_lines_and_quarantines_malformed_lines(portal, tmp_path):
    files = parse_portal_files(portal)
    expected = [
        (line_id, file_id, row_no, cells)
        for file_id, file in files.items()
        for row_no, (line_id, cells) in enumerate(file.rows.items())
    ]
    portal.check(ingestion.ingest_delimited_files, expected, output=str(tmp_path))

    outputs = Outputs(portal.spark, str(tmp_path))
    malformed_lines = [
        (line_id, file_id, status, file.lines[line_id])
        for file_id, file in files.items()
        for line_id, status in file.statuses.items()
        if status in ("short", "long", "broken")
    ]
    assert_same_rows(outputs.read_table("quarantine"), malformed_lines)
    headers = [(file_id, file.names) for file_id, file in files.items() if file.names]
    assert_same_rows(
        outputs.read_table("columns").select("file_id", "column_names"), headers
    )


def test_audit_counts_lines_by_status(portal):
    expected = []
    for file_id, file in parse_portal_files(portal).items():
        counts = Counter(file.statuses.values())
        statuses = ("data", "header_repeat", "short", "long", "broken", "empty")
        expected.append(
            (
                file_id,
                len(file.lines),
                len(file.names) or None,
                *(counts[status] for status in statuses),
            )
        )
    portal.check(ingestion.file_line_audit, expected)


def test_reports_mismatches_between_plain_split_and_quote_aware_parsing(portal):
    expected = []
    for file_id, file in parse_portal_files(portal).items():
        for line_id, line in file.lines.items():
            cells = split_line(line, file.sep)
            if line and (cells is None or len(cells) != len(line.split(file.sep))):
                expected.append(
                    (line_id, file_id, line.split(file.sep), cells and len(cells))
                )
    portal.check(ingestion.plain_split_mismatches, expected)


def test_preview_returns_first_data_lines(portal):
    expected = [
        (file_id, row_no, file.names, cells)
        for file_id, file in parse_portal_files(portal).items()
        for row_no, cells in enumerate(list(file.rows.values())[:5])
    ]
    portal.check(ingestion.preview_files, expected)


@pytest.mark.also_large
def test_null_rows_are_numbered_by_line_position_in_file(portal, tmp_path):
    expected, broken_lines = [], []
    for file_id, file in parse_portal_files(portal).items():
        for row_no, (line_id, line) in enumerate(file.lines.items()):
            cells = split_line(line, file.sep) or []
            if any(map(is_blank, cells)):
                expected.append(
                    (
                        file_id,
                        row_no,
                        len(cells),
                        len(cells) - sum(map(is_blank, cells)),
                    )
                )
            elif line and not cells:
                broken_lines.append((file_id, line_id, line))
    portal.check(ingestion.find_null_rows, expected, output=str(tmp_path))
    assert_same_rows(
        Outputs(portal.spark, str(tmp_path)).read_table("broken_lines"), broken_lines
    )


def test_valuations_are_cast_to_schema_or_quarantined(portal, tmp_path):
    accepted, rejected = [], []
    for row_id, record in TableModel.of_table(portal, "valuations").records().items():
        typed_values, invalid_columns = [], []
        for name, cell in record.items():
            value = finite(cell)
            if is_na(cell) or name.endswith(
                ("address", "neighborhood", "lot", "class", "section")
            ):
                typed_values.append(None if is_na(cell) else cell)
            elif value is not None and name.endswith(("per_sqft", "miles")):
                typed_values.append(value)
            elif value is not None and value.is_integer() and abs(value) < 2**53:
                typed_values.append(int(value))
            else:
                invalid_columns.append(name)
        if invalid_columns:
            rejected.append((row_id, *record.values(), invalid_columns))
        else:
            accepted.append((row_id, *typed_values))
    portal.check(ingestion.load_typed_valuations, accepted, output=str(tmp_path))
    assert_same_rows(
        Outputs(portal.spark, str(tmp_path)).read_table("quarantine"), rejected
    )
