import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from rowsieve.jobs import dbscan
from rowsieve.sources.outputs import Outputs
from tests.support import geometry_model as geometry
from tests.support.made_up import MEASURES


def test_outliers_returns_full_noise_rows_and_writes_report(portal, tmp_path):
    wells = portal.rows("wells")
    points = geometry.complete_points(portal, "wells")
    noise = geometry.dbscan_noise_ids(points)
    portal.check(
        dbscan.dbscan_outliers,
        [tuple(row.values()) for row in wells if row["well_id"] in noise],
        output=str(tmp_path),
    )

    outputs = Outputs(portal.spark, str(tmp_path))
    report = outputs.read_json("report")
    assert report["n_noise"] == len(noise)
    assert [row["well_id"] for row in report["first_rows"]] == [
        row["well_id"] for row in wells[:5]
    ]
    assert outputs.read_table("set_aside").count() == len(wells) - len(points)


@pytest.mark.also_large
def test_labels_match_reference(portal):
    labels = geometry.dbscan(geometry.complete_points(portal, "wells"))
    portal.check(dbscan.dbscan_labels, [(id_, *label) for id_, label in labels.items()])


def test_approximate_labels_are_bounded_by_exact_clusterings(portal):
    points = geometry.complete_points(portal, "wells")
    geometry.assert_between_clusterings(
        points, dict(portal.run(dbscan.approx_dbscan_labels)), 1000, 1100
    )


def test_cluster_summary(portal):
    points = geometry.complete_points(portal, "wells")
    members = defaultdict(dict)
    for id_, (role, cluster, _) in geometry.dbscan(points).items():
        if role != "noise":
            members[cluster][id_] = role
    centers = {
        cluster: np.mean([points[id_] for id_ in roles], axis=0).tolist()
        for cluster, roles in members.items()
    }
    dists = geometry.kdists(centers, 1)
    sizes = {cluster: Counter(roles.values()) for cluster, roles in members.items()}
    expected = [
        (cluster, size["core"], size["border"], centers[cluster], dists[cluster])
        for cluster, size in sizes.items()
    ]
    portal.check(dbscan.dbscan_cluster_summary, expected)


def test_eps_sweep(portal):
    points = geometry.complete_points(portal, "wells")
    expected = []
    for eps in (250, 500, 1000, 2000):
        labels = geometry.dbscan(points, eps).values()
        roles = Counter(role for role, _, _ in labels)
        core_counts = Counter(cluster for role, cluster, _ in labels if role == "core")
        expected.append(
            (
                eps,
                roles["core"],
                roles["border"],
                roles["noise"],
                len(core_counts),
                max(core_counts.values(), default=0),
            )
        )
    portal.check(dbscan.dbscan_eps_sweep, expected)


@pytest.mark.also_large
def test_new_wells_are_assigned_to_existing_clusters(portal):
    points = geometry.complete_points(portal, "wells")
    labels = geometry.dbscan(points)
    cores = {id_: vector for id_, vector in points.items() if labels[id_][0] == "core"}
    neighbors = geometry.ids_within_radius(
        geometry.complete_points(portal, "new_wells"), cores, 1000
    )
    expected = [
        (id_, len(ids), min((labels[core][1] for core in ids), default=-1))
        for id_, ids in neighbors.items()
    ]
    portal.check(dbscan.dbscan_label_new_rows, expected)


def test_published_split_contains_each_well_exactly_once(portal, tmp_path):
    noise = geometry.dbscan_noise_ids(geometry.complete_points(portal, "wells"))
    expected = []
    for row in portal.rows("wells"):
        invalid = [name for name in MEASURES if not geometry.is_finite(row[name])]
        expected.append(
            (
                row["well_id"],
                (
                    "incomplete"
                    if invalid
                    else "outlier" if row["well_id"] in noise else "clean"
                ),
                invalid,
            )
        )
    portal.check(dbscan.publish_clean_split, expected, output=str(tmp_path))

    published = Path(Outputs(portal.spark, str(tmp_path)).folder("split").latest().path)
    counts = Counter(status for _, status, _ in expected)
    assert json.loads((published / "counts.json").read_text()) == counts
    assert {folder.name for folder in published.glob("rows/status=*")} == {
        f"status={status}" for status in counts
    }
