import math
from collections import defaultdict

import numpy as np
import pytest

from rowsieve.jobs import kdistance
from rowsieve.sources.outputs import Outputs
from tests.support import geometry_model as geometry
from tests.support.harness import assert_same_rows
from tests.support.text_model import (
    TableModel,
    parse_portal_files,
    finite,
    valuation_numeric_values,
)


def top_with_neighbors(points, k, n=10):
    graph = geometry.build_knn_graph(points, k)
    top = geometry.rank_top_scores(
        {id_: neighbors[-1][1] for id_, neighbors in graph.items()}, n
    )
    return [
        (rank, id_, kdist, [neighbor_id for neighbor_id, _ in graph[id_]])
        for rank, id_, kdist in top
    ]


@pytest.mark.also_large
def test_ranks_outliers_in_raw_table(portal, tmp_path):
    table_model = TableModel.of_table(portal, "valuations")
    points = table_model.cleaned_points()
    portal.check(
        kdistance.kdistance_outliers,
        top_with_neighbors(points, 5),
        output=str(tmp_path),
    )
    non_finite_rows = [
        (row_id, *cells)
        for row_id, cells in table_model.rows.items()
        if row_id not in points
    ]
    assert_same_rows(
        Outputs(portal.spark, str(tmp_path)).read_table("set_aside"), non_finite_rows
    )


def test_with_self_lists_each_row_as_its_own_first_neighbor(portal):
    top = top_with_neighbors(
        TableModel.of_table(portal, "donations").cleaned_points(), 24
    )
    portal.check(
        kdistance.kdistance_outliers_with_self,
        [(rank, id_, kdist, [id_, *ids]) for rank, id_, kdist, ids in top],
    )


@pytest.mark.also_large
def test_distinct_row_scores_exclude_own_duplicates(portal, tmp_path):
    points = TableModel.of_table(portal, "meter_reads").numeric_points()
    ids_by_vector = defaultdict(list)
    for id_, vector in points.items():
        ids_by_vector[tuple(vector)].append(id_)
    graph = geometry.k_nearest_neighbors(
        {min(ids): vector for vector, ids in ids_by_vector.items()},
        points,
        200,
        exclude="copies",
    )
    scores = {
        id_: neighbors[-1][1] ** 2
        for id_, neighbors in graph.items()
        if len(neighbors) == 200
    }
    expected = [
        (rank, id_, len(ids_by_vector[tuple(points[id_])]), score)
        for rank, id_, score in geometry.rank_top_scores(scores, 10)
    ]
    portal.check(
        kdistance.distinct_row_kdistance_outliers, expected, output=str(tmp_path)
    )
    assert Outputs(portal.spark, str(tmp_path)).read_table("unscored").count() == len(
        graph
    ) - len(scores)


def test_ranks_outliers_after_standardization(portal):
    scores = geometry.kdists(
        geometry.standardize_points(valuation_numeric_values(portal)[1]), 5
    )
    portal.check(
        kdistance.standardized_kdistance_outliers,
        geometry.rank_top_scores(scores, 100, decimals=6),
    )


def test_pruning_with_large_k_matches_exact_result(portal):
    scores = geometry.kdists(
        TableModel.of_table(portal, "meter_reads").numeric_points(), 200
    )
    portal.check(
        kdistance.approx_kdistance_outliers, geometry.rank_top_scores(scores, 100)
    )


def test_iterative_outlier_removal_matches_rescoring_each_pass(portal):
    points = TableModel.of_table(portal, "meter_reads").numeric_points()
    expected = []
    for pass_no in range(1, 6):
        for rank, id_, kdist in geometry.rank_top_scores(
            geometry.kdists(points, 5), 10
        ):
            expected.append((id_, pass_no, rank, kdist))
            del points[id_]
    portal.check(kdistance.peel_masked_outliers, expected)


def test_explanations_report_distance_contribution_per_column(portal):
    (names, points), expected = valuation_numeric_values(portal), []
    for rank, id_, _, neighbor_ids in top_with_neighbors(points, 5):
        neighbors = np.array([points[neighbor_id] for neighbor_id in neighbor_ids])
        contributions = ((neighbors - points[id_]) ** 2).sum(axis=0)
        columns = zip(
            names,
            points[id_],
            neighbors.mean(axis=0),
            contributions / contributions.sum(),
        )
        expected += [(id_, name, rank, *stats) for name, *stats in columns]
    portal.check(kdistance.explain_outliers, expected)


def test_scores_for_multiple_k_values(portal):
    graph = geometry.build_knn_graph(geometry.complete_points(portal, "wells"), 200)
    portal.check(
        kdistance.kdistance_scores,
        [(id_, *(knn[k - 1][1] for k in (5, 24, 200))) for id_, knn in graph.items()],
    )


def test_kdistance_curve_reports_core_distance_percentiles(portal):
    sorted_dists = sorted(
        geometry.kdists(geometry.complete_points(portal, "wells"), 2).values()
    )
    radii = {
        percent: sorted_dists[math.ceil(percent * len(sorted_dists) / 100) - 1]
        for percent in range(1, 101)
    }
    expected = [
        (percent, radius, sum(dist <= radius for dist in sorted_dists))
        for percent, radius in radii.items()
    ]
    portal.check(kdistance.kdistance_curve, expected)


@pytest.mark.also_large
def test_every_file_is_scored_or_skipped(portal, tmp_path):
    expected, skipped = [], []
    for file_id, file in parse_portal_files(portal).items():
        points = file.cleaned_points()
        if len(points) >= 6 and file.feature_names():
            expected += [
                (file_id, *row)
                for row in geometry.rank_top_scores(
                    geometry.kdists(points, 5), 10, decimals=6
                )
            ]
            continue
        required = {
            "no_lines": file.lines,
            "no_header": file.names,
            "no_data_lines": file.rows,
            "no_features": file.feature_names(),
        }
        skipped.append(
            (
                file_id,
                next(
                    (reason for reason, value in required.items() if not value),
                    "too_few_lines",
                ),
            )
        )
    portal.check(kdistance.outliers_in_every_file, expected, output=str(tmp_path))
    skipped_df = Outputs(portal.spark, str(tmp_path)).read_table("skipped_files")
    assert_same_rows(skipped_df.select("file_id", "skip_reason"), skipped)


@pytest.mark.also_large
def test_cell_outliers_are_scored_per_column(portal):
    expected = []
    for file_id, file in parse_portal_files(portal).items():
        for col_no, _, cells in file.columns():
            values = {
                line_id: [finite(cell)]
                for line_id, cell in zip(file.rows, cells)
                if finite(cell) is not None
            }
            scores = {
                line_id: kdist
                for line_id, kdist in geometry.kdists(values, 5).items()
                if kdist
            }
            expected += [
                (file_id, col_no, id_, rank, values[id_][0], kdist)
                for rank, id_, kdist in geometry.rank_top_scores(scores, 10)
            ]
    portal.check(kdistance.cell_outliers_by_column, expected)
