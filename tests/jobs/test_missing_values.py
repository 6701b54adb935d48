import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from rowsieve.jobs import missing_values
from rowsieve.sources.outputs import Outputs
from tests.support import geometry_model as geometry
from tests.support.made_up import MEASURES
from tests.support.text_model import (
    TableModel,
    column_class,
    is_blank,
    is_missing,
    is_na,
    valuation_numeric_values,
)


def matching_column_names(record, predicate):
    return [name for name, cell in record.items() if predicate(cell)]


def month_of(date):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", date or "", re.ASCII):
        return "unknown"
    try:
        return dt.date.fromisoformat(date).isoformat()[:7]
    except ValueError:
        return "unknown"


def test_row_completeness_lists_blank_missing_and_na_columns(portal):
    expected = [
        (
            row_id,
            16 - len(matching_column_names(record, is_blank)),
            *(
                matching_column_names(record, predicate)
                for predicate in (is_blank, is_missing, is_na)
            ),
        )
        for row_id, record in TableModel.of_table(portal, "crashes").records().items()
    ]
    portal.check(missing_values.row_completeness, expected)


def test_missing_patterns_cover_all_rows(portal):
    records = TableModel.of_table(portal, "valuations").records()
    patterns = defaultdict(list)
    for row_id, record in records.items():
        patterns[tuple(matching_column_names(record, is_blank))].append(row_id)
    expected = [
        (",".join(names), len(names), len(ids), len(ids) / len(records), min(ids))
        for names, ids in patterns.items()
    ]
    portal.check(missing_values.missing_patterns, expected)


def test_missing_rates_by_district_and_month(portal):
    table_model = TableModel.of_table(portal, "crashes")
    groups = defaultdict(list)
    for record in table_model.records().values():
        groups[record["district"] or "", month_of(record["crash_date"])].append(record)
    expected = []
    for key, records in groups.items():
        for name in table_model.names:
            n_missing = sum(is_missing(record[name]) for record in records)
            expected.append(
                (*key, name, len(records), n_missing, 10 * n_missing > len(records))
            )
    portal.check(missing_values.missing_rate_by_district_month, expected)


def test_null_row_export_round_trips_and_is_idempotent(portal, tmp_path):
    expected = [
        (row_id, sum(map(is_blank, cells)), *(cell or "" for cell in cells))
        for row_id, cells in TableModel.of_table(portal, "crashes").rows.items()
        if any(map(is_blank, cells))
    ]
    portal.check(missing_values.export_null_rows, expected, output=str(tmp_path))
    portal.check(missing_values.export_null_rows, expected, output=str(tmp_path))


def test_drops_unusable_columns_and_zero_fills_missing_numeric_values(portal):
    table_model = TableModel.of_table(portal, "donations")
    retained_columns = []
    for *_, cells in table_model.columns():
        if column_class(cells) == "numeric":
            retained_columns.append(
                ["0" if is_missing(cell) else cell for cell in cells]
            )
        elif column_class(cells) == "categorical":
            retained_columns.append(cells)
    portal.check(
        missing_values.drop_and_fill_columns, zip(table_model.rows, *retained_columns)
    )


def test_blank_and_zero_rows_are_dropped_and_counted(portal, tmp_path):
    table_model = TableModel.of_table(portal, "meter_reads")
    points = table_model.numeric_points()
    valid_rows = [(row_id, vector) for row_id, vector in points.items() if any(vector)]
    portal.check(
        missing_values.drop_blank_and_zero_rows, valid_rows, output=str(tmp_path)
    )

    outputs = Outputs(portal.spark, str(tmp_path))
    n_blank = sum(not cells[0] for cells in table_model.rows.values())
    n_rejected = len(table_model.rows) - n_blank - len(points)
    counts = {
        "blank_first_cell": n_blank,
        "not_numeric": n_rejected,
        "all_zero": len(points) - len(valid_rows),
        "kept": len(valid_rows),
    }
    assert outputs.read_json("report") == counts
    assert outputs.read_table("set_aside").count() == n_rejected


@pytest.mark.also_large
def test_missing_flow_is_imputed_with_mean_of_nearest_neighbors(portal):
    flows = {row["well_id"]: row["flow_gpm"] for row in portal.rows("wells")}
    points = geometry.complete_points(portal, "wells", MEASURES[:5])
    to_impute = {
        id_: vector
        for id_, vector in points.items()
        if flows[id_] is None or math.isnan(flows[id_])
    }
    donors = {
        id_: vector for id_, vector in points.items() if geometry.is_finite(flows[id_])
    }
    expected = [
        (
            id_,
            [donor for donor, _ in neighbors],
            sum(flows[donor] for donor, _ in neighbors) / len(neighbors),
        )
        for id_, neighbors in geometry.k_nearest_neighbors(to_impute, donors, 5).items()
    ]
    portal.check(missing_values.fill_from_neighbors, expected)


def test_zero_fill_effect_compares_against_ignoring_missing_values(portal):
    with_nans = valuation_numeric_values(portal, gap=math.nan)[1]
    filled = valuation_numeric_values(portal)[1]
    n_missing = {id_: sum(map(math.isnan, vector)) for id_, vector in with_nans.items()}
    complete = {id_: vector for id_, vector in filled.items() if n_missing[id_] == 0}
    incomplete = [id_ for id_ in with_nans if 0 < n_missing[id_] < 23]
    graphs = [
        geometry.k_nearest_neighbors(
            {id_: vectors[id_] for id_ in incomplete}, complete, 5
        )
        for vectors in (filled, with_nans)
    ]
    expected = [
        (id_, n_missing[id_], *(graph[id_][4][1] for graph in graphs))
        for id_ in incomplete
    ]
    portal.check(missing_values.zero_fill_effect, expected)
