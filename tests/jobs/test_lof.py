import math
from collections import defaultdict

import numpy as np
import pytest

from rowsieve.jobs import lof
from rowsieve.sources.outputs import Outputs
from tests.support import geometry_model as geometry
from tests.support.text_model import TableModel, valuation_numeric_values


def test_ranks_outliers_in_raw_table(portal):
    factors = geometry.lof_by_id(
        TableModel.of_table(portal, "valuations").cleaned_points(), 20
    )
    portal.check(lof.lof_outliers, geometry.rank_top_scores(factors, 10, decimals=6))


@pytest.mark.also_large
def test_with_self_includes_own_density_in_mean(portal):
    factors = geometry.lof_by_id(
        TableModel.of_table(portal, "crashes").cleaned_points(), 24, with_self=True
    )
    portal.check(
        lof.lof_outliers_with_self, geometry.rank_top_scores(factors, 100, decimals=6)
    )


def test_scores_with_many_duplicate_rows(portal):
    scores = geometry.lof(
        TableModel.of_table(portal, "meter_reads").numeric_points(), 20
    )
    portal.check(lof.lof_scores, [(id_, *values) for id_, values in scores.items()])


def test_approximate_lof_is_within_tolerance(portal):
    exact = geometry.lof_by_id(valuation_numeric_values(portal)[1], 20)
    approx = dict(portal.run(lof.approx_lof_scores))
    assert approx.keys() == exact.keys()
    is_close = {
        id_: math.isclose(approx[id_], factor, rel_tol=0.045)
        for id_, factor in exact.items()
    }
    assert np.mean(list(is_close.values())) >= 0.98
    assert (
        np.mean([is_close[id_] for _, id_, _ in geometry.rank_top_scores(exact, 100)])
        >= 0.95
    )


def test_ranks_by_max_lof_over_k_range(portal):
    points = geometry.complete_points(portal, "wells")
    factors_by_k = [geometry.lof_by_id(points, k) for k in (5, 10, 15, 20, 24)]
    lofs = {id_: [factors[id_] for factors in factors_by_k] for id_ in points}
    top = geometry.rank_top_scores(
        {id_: max(values) for id_, values in lofs.items()}, 100, decimals=6
    )
    portal.check(
        lof.lof_over_k_range,
        [(rank, id_, lofs[id_], max_lof) for rank, id_, max_lof in top],
    )


@pytest.mark.also_large
def test_each_neighborhood_is_scored_independently(portal):
    records = TableModel.of_table(portal, "valuations").records()
    groups = defaultdict(dict)
    for id_, vector in valuation_numeric_values(portal)[1].items():
        groups[records[id_]["condo_neighborhood"] or ""][id_] = vector
    expected = [
        (name, *row)
        for name, points in groups.items()
        if len(points) >= 6
        for row in geometry.rank_top_scores(
            geometry.lof_by_id(points, min(20, len(points) - 1)), 10, decimals=6
        )
    ]
    portal.check(lof.lof_per_neighborhood, expected)


def test_new_wells_are_scored_against_reference_wells(portal):
    new_points, reference_points = (
        geometry.complete_points(portal, table) for table in ("new_wells", "wells")
    )
    portal.check(
        lof.lof_score_new_rows,
        [
            (id_, kdist, factor)
            for id_, (kdist, _, factor) in geometry.lof(
                reference_points, 20, new_points
            ).items()
        ],
    )


def test_invalid_embeddings_are_quarantined(portal, tmp_path):
    vectors = {
        row["vec_id"]: row["embedding"] or [] for row in portal.rows("embeddings")
    }
    valid_vectors = {
        id_: vector
        for id_, vector in vectors.items()
        if len(vector) == 64 and all(map(geometry.is_finite, vector))
    }
    expected = [
        (id_, kdist, factor)
        for id_, (kdist, _, factor) in geometry.lof(valid_vectors, 20).items()
    ]
    portal.check(lof.embedding_outliers, expected, output=str(tmp_path))
    quarantined_df = Outputs(portal.spark, str(tmp_path)).read_table("set_aside")
    assert {
        row.vec_id for row in quarantined_df.collect()
    } == vectors.keys() - valid_vectors.keys()
