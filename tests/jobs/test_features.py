from collections import defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

from rowsieve.jobs import features
from rowsieve.sources.outputs import Outputs
from tests.support.harness import assert_same_rows, large_input_plans
from tests.support.text_model import (
    TableModel,
    column_class,
    file_columns,
    parse_portal_files,
    finite,
    is_missing,
)


def test_clean_and_encode_returns_numeric_and_indicator_features(portal, tmp_path):
    table_model = TableModel.of_table(portal, "crashes")
    names = table_model.feature_names()
    n = len(table_model.layout()[0])
    encoded = table_model.encoded()
    expected = [
        (row_id, names[:n], vector[:n], list(compress(names[n:], vector[n:])))
        for row_id, vector in encoded.items()
    ]
    portal.check(features.clean_and_encode, expected, output=str(tmp_path))

    outputs = Outputs(portal.spark, str(tmp_path))
    assert_same_rows(
        outputs.read_table("encoded"),
        [(row_id, *vector) for row_id, vector in encoded.items()],
    )
    assert outputs.read_json("layout")["features"] == names


def crashes_with_one_non_numeric_value(n_rows):
    """Build a synthetic table where one non-numeric value turns every distinct coordinate into a category level."""
    return pa.table(
        {
            "row_id": range(n_rows),
            "x_feet": ["N/A", *(f"{n:06}" for n in range(1, n_rows))],
        }
    )


def test_single_non_numeric_value_does_not_change_output_format(made_up, tmp_path):
    portal = made_up.copy(
        tmp_path / "in", crashes=crashes_with_one_non_numeric_value(2100)
    )
    rows = portal.run(features.clean_and_encode, output=str(tmp_path))
    outputs = Outputs(portal.spark, str(tmp_path))
    encoded_df = outputs.read_table("encoded")
    layout = outputs.read_json("layout")
    assert (
        encoded_df.columns == ["row_id", *layout["columns"]]
        and len(layout["columns"]) == 2100
    )
    expected = [(n, n == 0, n == 2099) for n in range(2100)]
    assert_same_rows(
        encoded_df.select("row_id", "x_feet_N/A", "x_feet_002099"), expected
    )
    portal.check(features.clean_and_encode, rows, compact=True, output=str(tmp_path))
    assert_same_rows(outputs.read_table("encoded_compactly"), rows)


def test_saved_encoder_supports_high_cardinality_columns(made_up, tmp_path):
    feed = pa.table(
        {"msg_id": [1, 2], "change_kind": ["put"] * 2, "x_feet": ["119998", "new"]}
    )
    portal = made_up.copy(
        tmp_path, crashes=crashes_with_one_non_numeric_value(120_000), crash_feed=feed
    )
    with large_input_plans(portal.spark, task_rows=10_000):
        actual = portal.run(features.apply_saved_encoder)
    sparse_rows = [
        (msg_id, len(vector), np.flatnonzero(vector).tolist(), invalid)
        for msg_id, vector, invalid in actual
    ]
    assert sorted(sparse_rows) == [
        (1, 120_000, [119_997], []),
        (2, 120_000, [], ["x_feet"]),
    ]


def test_one_hot_creates_selectable_column_per_level(portal, tmp_path):
    records = TableModel.of_table(portal, "donations").records()
    input_cols = ("office_code", "schedule", "pay_method")
    levels = [
        (name, level)
        for name in input_cols
        for level in sorted({record[name] or "" for record in records.values()})
    ]
    flags = {
        row_id: [int((record[name] or "") == level) for name, level in levels]
        for row_id, record in records.items()
    }
    expected = [
        (row_id, flags[row_id], [f"{name}_{record[name] or ''}" for name in input_cols])
        for row_id, record in records.items()
    ]
    portal.check(features.one_hot_columns, expected, output=str(tmp_path))

    outputs = Outputs(portal.spark, str(tmp_path))
    df = outputs.read_table("encoded")
    output_cols = outputs.read_json("layout")["columns"]
    assert (
        df.columns
        == [
            name
            for name in portal.table("donations").column_names
            if name not in input_cols
        ]
        + output_cols
    )
    selected_df = df.select(
        "row_id", *(f"`{name.replace('`', '``')}`" for name in output_cols)
    )
    assert_same_rows(
        selected_df, [(row_id, *values) for row_id, values in flags.items()]
    )


@pytest.mark.also_large
def test_typed_encoding(portal, tmp_path):
    names, n, vectors = TableModel.of_table(portal, "exam_results").typed_encoding()
    expected = [
        (row_id, vector, list(compress(names[n:], vector[n:])))
        for row_id, vector in vectors.items()
    ]
    portal.check(features.encode_typed_strings, expected, output=str(tmp_path))
    encoded_df = Outputs(portal.spark, str(tmp_path)).read_table("encoded")
    assert_same_rows(
        encoded_df, [(row_id, *vector) for row_id, vector in vectors.items()]
    )


def test_saved_encoder_applies_fitted_layout_to_new_rows(portal, tmp_path):
    table_model = TableModel.of_table(portal, "crashes")
    (numeric, indicators), expected = table_model.layout(), {}
    for message in portal.rows("crash_feed"):
        cells = [message[name] or "" for name in table_model.names]
        vector = [finite(cells[index]) or 0.0 for index in numeric] + [
            float(cells[index] == level) for index, level in indicators
        ]
        invalid = {
            index
            for index in numeric
            if finite(cells[index]) is None and not is_missing(cells[index])
        }
        invalid |= {
            index for index, _ in indicators if (index, cells[index]) not in indicators
        }
        if message["change_kind"] == "put":
            expected[message["msg_id"]] = (
                message["msg_id"],
                vector,
                [table_model.names[index] for index in sorted(invalid)],
            )
    portal.check(
        features.apply_saved_encoder, expected.values(), output=str(tmp_path / "out")
    )
    feed_only = portal.copy(tmp_path / "later", "crash_feed")
    feed_only.check(
        features.apply_saved_encoder, expected.values(), output=str(tmp_path / "out")
    )


@pytest.mark.also_large
def test_each_file_is_cleaned_using_its_own_profile(portal, tmp_path):
    expected, names = [], []
    for file_id, file in parse_portal_files(portal).items():
        n = len(file.layout()[0])
        for line_id, vector in file.encoded().items():
            expected.append(
                (
                    line_id,
                    file_id,
                    vector[:n],
                    np.flatnonzero(vector[n:]).tolist(),
                    len(vector) - n,
                )
            )
        for index, name in enumerate(file.feature_names()):
            names.append(
                (file_id, "number", index, name)
                if index < n
                else (file_id, "indicator", index - n, name)
            )
    portal.check(features.clean_every_file, expected, output=str(tmp_path))

    outputs = Outputs(portal.spark, str(tmp_path))
    assert_same_rows(outputs.read_table("feature_names").drop("col_no"), names)
    dropped = [
        tuple(column)
        for *column, cells in file_columns(portal)
        if column_class(cells) in ("sparse", "text")
    ]
    assert_same_rows(
        outputs.read_table("dropped_columns").select(
            "file_id", "col_no", "column_name"
        ),
        dropped,
    )


def test_feature_distance_share_is_proportional_to_variance(portal):
    table_model = TableModel.of_table(portal, "valuations")
    variances = np.var(list(table_model.cleaned_points().values()), axis=0).tolist()
    indexed_variances = enumerate(zip(table_model.feature_names(), variances))
    portal.check(
        features.feature_distance_share,
        [
            (index, name, value, value / sum(variances))
            for index, (name, value) in indexed_variances
        ],
    )


def test_groups_rows_that_are_duplicates_after_cleaning(portal):
    groups = defaultdict(list)
    for row_id, vector in (
        TableModel.of_table(portal, "donations").cleaned_points().items()
    ):
        groups[tuple(vector)].append(row_id)
    expected = [
        (min(ids), max(ids), len(ids), len(ids) > 20)
        for ids in groups.values()
        if len(ids) > 1
    ]
    portal.check(features.duplicate_point_groups, expected)
