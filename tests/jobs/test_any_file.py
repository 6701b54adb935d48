from collections import Counter, defaultdict

import pytest

from rowsieve.jobs import dbscan, ingestion
from rowsieve.sources.outputs import Outputs
from tests.support import geometry_model as geometry
from tests.support.harness import assert_same_rows
from tests.support.text_model import column_class, parse_portal_files, finite


@pytest.mark.also_large
def test_combine_part_files_preserves_all_rows_and_columns(portal):
    parts_by_dataset, expected = defaultdict(list), []
    for file_id, file in sorted(parse_portal_files(portal).items()):
        dataset_code = file.listing.get("dataset_code")
        column_keys = [
            (name, file.names[:index].count(name))
            for index, name in enumerate(file.names)
        ]
        if column_keys:
            parts_by_dataset[file_id if dataset_code is None else dataset_code].append(
                (file_id, column_keys, file.rows)
            )
    for parts in parts_by_dataset.values():
        columns = list(
            dict.fromkeys(key for _, column_keys, _ in parts for key in column_keys)
        )
        records = [
            (line_id, dict(zip(column_keys, cells)))
            for _, column_keys, rows in parts
            for line_id, cells in rows.items()
        ]
        expected += [
            (
                line_id,
                parts[0][0],
                row_no,
                [name for name, _ in columns],
                list(map(cells.get, columns)),
            )
            for row_no, (line_id, cells) in enumerate(records)
        ]
    portal.check(ingestion.combine_part_files, expected)


@pytest.mark.also_large
def test_dbscan_clusters_each_file_on_its_numeric_columns(portal, tmp_path):
    files = parse_portal_files(portal)
    expected = []
    expected_reports = []
    for file_id, file in files.items():
        numeric_columns = {
            col_no - 1: name
            for col_no, name, cells in file.columns()
            if column_class(cells) == "numeric"
        }
        if not (numeric_columns and file.rows):
            continue
        vectors = {
            line_id: [finite(cells[index]) for index in numeric_columns]
            for line_id, cells in file.rows.items()
        }
        points = {
            line_id: vector for line_id, vector in vectors.items() if None not in vector
        }
        labels = dict.fromkeys(vectors, ("incomplete", None)) | (
            geometry.dbscan(points) if points else {}
        )
        for line_id, (role, cluster, *_) in labels.items():
            expected.append(
                (line_id, file_id, role, None if role == "noise" else cluster)
            )
        expected_reports.append(
            (
                file_id,
                [*numeric_columns.values()],
                len(labels),
                Counter(x[0] for x in labels.values())["noise"],
            )
        )
    portal.check(dbscan.density_labels_for_any_file, expected, output=str(tmp_path))
    outputs = Outputs(portal.spark, str(tmp_path))
    assert_same_rows(outputs.read_table("files"), expected_reports)
    assert outputs.read_table("skipped_files").count() == len(files) - len(
        expected_reports
    )
