import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rowsieve.jobs import kmeans
from rowsieve.sources.outputs import Outputs
from tests.support import geometry_model as geometry
from tests.support.harness import assert_same_rows, is_same
from tests.support.text_model import TableModel


def exam_points(portal):
    return {
        id_: vector
        for id_, vector in TableModel.of_table(portal, "exam_results")
        .typed_encoding()[2]
        .items()
        if any(vector)
    }


def wells_and_centers(portal):
    return geometry.complete_points(portal, "wells"), geometry.complete_points(
        portal, "well_centers"
    )


def distances_by_center(points, centers):
    assigned = geometry.assign_to_centers(points, centers).values()
    return {
        center: np.array([dist for nearest, dist in assigned if nearest == center])
        for center in centers
    }


def test_outliers_are_exact_for_fitted_centers(portal):
    points = exam_points(portal)
    actual = portal.run(kmeans.kmeans_outliers)
    centers = actual[0][4]
    assert len(centers) == 4
    geometry.assert_good_fit(points, centers)
    dists = {
        id_: dist
        for id_, (_, dist) in geometry.assign_to_centers(points, centers).items()
    }
    assert_same_rows(
        actual,
        [
            (rank, id_, points[id_], dist, centers)
            for rank, id_, dist in geometry.rank_top_scores(dists, 20)
        ],
    )
    assert_same_rows(
        portal.spark.sql("SELECT * FROM sd"),
        [(id_, dists[id_], *vector) for id_, vector in points.items()],
    )


def test_sql_can_reference_any_column_of_wide_view(made_up, tmp_path):
    ids = range(2100)
    results = pa.table(
        {"row_id": ids, "tested": list(map(str, ids)), "school": [f"s{n}" for n in ids]}
    )
    portal = made_up.copy(tmp_path, exam_results=results)
    statement = "SELECT row_id, tested, dist > 0 FROM sd WHERE schools2099 = 1"
    portal.check(kmeans.kmeans_outliers, [(2099, 2099, True)], statement=statement)


def test_sql_joins_scores_with_input_and_centers(portal):
    points = exam_points(portal)
    actual = portal.run(kmeans.sql_on_learned_scores)
    centers = actual[0][5]
    records = TableModel.of_table(portal, "exam_results").records()
    districts = defaultdict(dict)
    geometry.assert_good_fit(points, centers)
    for id_, (_, dist) in geometry.assign_to_centers(points, centers).items():
        districts[records[id_]["district"] or ""][id_] = dist
    expected = [
        (
            district,
            len(dists),
            np.mean([*dists.values()]),
            max(dists.values()),
            geometry.rank_top_scores(dists, 1)[0][1],
            centers,
        )
        for district, dists in districts.items()
    ]
    assert_same_rows(actual, expected)


def test_sweep_costs_match_returned_centers(portal):
    points = exam_points(portal)
    actual = sorted(portal.run(kmeans.kmeans_cost_sweep))
    assert [row[0] for row in actual] == list(range(1, 11))
    assert is_same(actual[0][2], [np.mean(list(points.values()), axis=0).tolist()])
    for k, n_points, centers, sum_dist, sum_sq_dist in actual:
        dists = np.array(
            [dist for _, dist in geometry.assign_to_centers(points, centers).values()]
        )
        assert is_same(
            (len(centers), n_points, sum_dist, sum_sq_dist),
            (k, len(points), dists.sum(), dists @ dists),
        )
        assert sum_sq_dist <= actual[0][4]
        geometry.assert_good_fit(points, centers)


def test_center_report_includes_cluster_sizes(portal, tmp_path):
    points = exam_points(portal)
    actual = sorted(portal.run(kmeans.kmeans_center_report, output=str(tmp_path)))
    assert [row[:2] for row in actual] == [
        (k, cluster) for k in (3, 4) for cluster in range(k)
    ]
    for rows in (actual[:3], actual[3:]):
        centers = [row[2] for row in rows]
        geometry.assert_good_fit(points, centers)
        sizes = Counter(
            cluster
            for cluster, _ in geometry.assign_to_centers(points, centers).values()
        )
        assert [row[3] for row in rows] == [
            sizes[cluster] for cluster in range(len(rows))
        ]
    names = Outputs(portal.spark, str(tmp_path)).read_json("report")["feature_names"]
    assert names == TableModel.of_table(portal, "exam_results").typed_encoding()[0]


@pytest.mark.also_large
def test_fits_one_model_per_district(portal):
    table_model = TableModel.of_table(portal, "exam_results")
    groups = defaultdict(dict)
    records = table_model.records()
    actual = portal.run(kmeans.kmeans_per_district)
    for id_, vector in table_model.numeric_points(kmeans.EXAM_MEASURES).items():
        groups[records[id_]["district"] or ""][id_] = vector
    models = {district: centers for _, district, centers, _, _ in actual}
    expected = []
    for district, points in groups.items():
        centers = models[district]
        assert len(centers) == min(4, len(set(map(tuple, points.values()))))
        geometry.assert_good_fit(points, centers)
        expected += [
            (id_, district, centers, *nearest)
            for id_, nearest in geometry.assign_to_centers(points, centers).items()
        ]
    assert_same_rows(actual, expected)


def test_saved_model_scores_without_training_data(portal, tmp_path):
    actual = portal.run(kmeans.kmeans_saved_model_scoring, output=str(tmp_path / "out"))
    centers = actual[0][1]
    assert len(centers) == 4
    geometry.assert_good_fit(geometry.complete_points(portal, "wells"), centers)
    assigned = geometry.assign_to_centers(
        geometry.complete_points(portal, "new_wells"), centers
    )
    assert_same_rows(
        actual, [(id_, centers, *nearest) for id_, nearest in assigned.items()]
    )
    portal.copy(tmp_path / "later", "new_wells").check(
        kmeans.kmeans_saved_model_scoring, actual, output=str(tmp_path / "out")
    )


def test_assignment_breaks_ties_by_lowest_center_id(portal):
    assigned = geometry.assign_to_centers(*wells_and_centers(portal))
    portal.check(
        kmeans.assign_nearest_center,
        [(id_, *nearest) for id_, nearest in assigned.items()],
    )


def test_falls_back_to_neighbor_join_above_max_centers(made_up, monkeypatch):
    jobs = (kmeans.assign_nearest_center, kmeans.center_costs, kmeans.query_scored_view)
    expected = [made_up.run(job) for job in jobs]
    monkeypatch.setattr("rowsieve.operators.centers.MAX_CENTERS", 2)
    for job, rows in zip(jobs, expected):
        made_up.check(job, rows)


def test_costs_include_empty_clusters(portal):
    dists_by_center = distances_by_center(*wells_and_centers(portal))
    expected = [
        (center, len(dists), dists.sum(), dists @ dists, max(dists, default=None))
        for center, dists in dists_by_center.items()
    ]
    portal.check(kmeans.center_costs, expected)


def test_scored_view_supports_default_and_custom_sql(portal):
    dists = {
        id_: dist
        for id_, (_, dist) in geometry.assign_to_centers(
            *wells_and_centers(portal)
        ).items()
    }
    wells = {row["well_id"]: row.values() for row in portal.rows("wells")}
    portal.check(
        kmeans.query_scored_view,
        [(*wells[id_], dist) for _, id_, dist in geometry.rank_top_scores(dists, 20)],
    )
    portal.check(
        kmeans.query_scored_view,
        [(len(dists),)],
        statement="SELECT count(dist) FROM sd",
    )


def test_fit_resumed_from_checkpoint_matches_uninterrupted_fit(portal, tmp_path):
    points, centers = wells_and_centers(portal)
    for _ in range(10):
        centers = geometry.lloyd_step(points, centers)
    dists_by_center = distances_by_center(points, centers)
    expected = [
        (center, centers[center], len(dists), dists.sum(), dists @ dists)
        for center, dists in dists_by_center.items()
    ]
    portal.run(
        kmeans.kmeans_from_given_centers, max_iter=2, output=str(tmp_path / "out")
    )
    without_initial_centers = portal.copy(tmp_path / "later", "wells")
    without_initial_centers.check(
        kmeans.kmeans_from_given_centers, expected, output=str(tmp_path / "out")
    )


@pytest.mark.parametrize("sample_rows", [100_000, 2])
def test_trimmed_kmeans_excludes_farthest_wells_each_iteration(
    portal, monkeypatch, sample_rows
):
    monkeypatch.setattr("rowsieve.operators.centers.GUESS_SAMPLE_ROWS", sample_rows)
    points, centers = wells_and_centers(portal)
    for _ in range(11):
        assigned = geometry.assign_to_centers(points, centers)
        top = geometry.rank_top_scores(
            {id_: dist for id_, (_, dist) in assigned.items()},
            math.ceil(len(points) / 100),
        )
        trimmed_ids = {id_ for _, id_, _ in top}
        centers = geometry.lloyd_step(
            {id_: vector for id_, vector in points.items() if id_ not in trimmed_ids},
            centers,
        )
    portal.check(
        kmeans.trimmed_kmeans_outliers, [(id_, *assigned[id_]) for id_ in trimmed_ids]
    )
