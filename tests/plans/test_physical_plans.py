"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from rowsieve.jobs import ingestion, kmeans, lof, missing_values, profiles
from rowsieve.operators import lof as lof_operators
from rowsieve.operators.neighbors import knn_join
from rowsieve.plans import shaping
from rowsieve.plans.storage import materialize_with_stats
from rowsieve.sources import datasets


@pytest.fixture(autouse=True)
def as_if_scans_were_large(monkeypatch):
    monkeypatch.setattr(shaping, "SMALL_SCAN_BYTES_PER_CORE", 0)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "job",
    [
        missing_values.row_completeness,
        profiles.sample_rows,
        kmeans.assign_nearest_center,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(made_up, plan_of, job):
    assert not re.search(
        "Exchange|Python|InArrow", plan_of(job(made_up.spark, str(made_up.folder)))
    )


@pytest.mark.parametrize(
    "job", [profiles.classify_columns, ingestion.find_null_rows, lof.lof_scores]
)
def test_large_inputs_are_never_broadcast_or_shuffled_to_single_partition(
    made_up, large_plans, plan_of, job
):
    plan = plan_of(job(made_up.spark, str(made_up.folder)))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )
    assert all(
        "_salts" in child_node
        for child_node in re.findall(
            r"BroadcastExchange.*\n(?:.*Filter.*\n)?(.*)", plan
        )
    )


def test_scan_prunes_unused_columns(made_up, plan_of):
    assert "lease_id" not in plan_of(
        kmeans.assign_nearest_center(made_up.spark, str(made_up.folder))
    )


def test_preview_applies_partial_limit_before_shuffle(made_up, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(ingestion.preview_files(made_up.spark, str(made_up.folder))),
    )


def test_lof_joins_reuse_one_exchange(made_up, large_plans, plan_of):
    scores = lof_operators.lof_from_graph(
        materialize_with_stats(
            knn_join(datasets.read_well_points(made_up.spark, str(made_up.folder)), 3)
        ),
        3,
    )
    scores.collect()
    assert "ReusedExchange" in plan_of(scores)
