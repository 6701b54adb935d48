"""Tests for the peak memory that each step of a task allocates on top of its input. All points are synthetic."""

import re
import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from rowsieve.kernels import cell_tree, nearest, radius
from rowsieve.kernels.batches import PointBatch, flat, build_list_array, vectors
from rowsieve.kernels.block import Block
from rowsieve.operators import lof


@contextmanager
def allocating_at_most(megabytes):
    tracemalloc.start()
    try:
        yield
        peak_mb = tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
    assert peak_mb <= megabytes


def matrix_to_list_array(matrix):
    return build_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def make_batched_table(coords, **constants):
    """Build an Arrow table of points, split into batches of Spark's default Arrow batch size."""
    columns = {"id": np.arange(len(coords)), "features": matrix_to_list_array(coords)}
    columns |= {name: np.full(len(coords), value) for name, value in constants.items()}
    return pa.Table.from_batches(pa.table(columns).to_batches(10_000))


def test_inner_edges_are_summed_in_chunks(spark, monkeypatch):
    ids = np.arange(50_000)
    offsets = np.repeat(np.arange(1, 11), 2) * np.tile([-1, 1], 10)
    list_columns = {
        "neighbor_ids": (ids[:, None] + offsets) % len(ids),
        "sq_dists": np.tile(offsets**2.0, (len(ids), 1)),
    }
    ring_graph = pa.table(
        {"id": ids}
        | {name: matrix_to_list_array(matrix) for name, matrix in list_columns.items()}
    )
    graph_df = spark.createDataFrame(ring_graph.take([0]))
    monkeypatch.setattr(type(graph_df), "mapInArrow", lambda df, func, schema: func)
    sum_partition_edges = lof.sum_inner_edges(graph_df, [20])
    with allocating_at_most(25):
        sums = pa.Table.from_batches(sum_partition_edges(ring_graph.to_batches(10_000)))
    assert np.array_equal(sums["id"], ids) and not len(flat(sums["ranks"]))
    for name, value in {
        "degree": 20,
        "kdist_20": 10,
        "reach_20": 200,
        "around_20": 2,
    }.items():
        assert np.allclose(sums[name], value)


def test_matrix_conversion_avoids_extra_copies():
    coords = np.random.default_rng(0).normal(size=(65_000, 23))
    points = make_batched_table(coords)
    with allocating_at_most(3 * coords.nbytes / 1e6):
        matrix = PointBatch(points).matrix(np.arange(len(coords))[::-1])
    assert np.array_equal(matrix, coords[::-1].T)


def test_local_components_do_not_materialize_all_candidate_pairs():
    coords = np.random.default_rng(0).random((6, 65_000))
    coords[0, 40_000:] += 100
    block = Block(np.arange(65_000), coords, np.ones(65_000), 6, 128, 1)
    with allocating_at_most(15):
        components = radius._find_local_components(block, 3.0)
    assert np.array_equal(components, np.repeat([0, 40_000], [40_000, 25_000]))


def test_routing_to_all_cells_uses_little_memory_beyond_output():
    points = PointBatch(make_batched_table(np.random.default_rng(0).random((8192, 6))))
    tree = cell_tree.CellTree.of(cell_tree.build_tree(points, 16))
    visit_counts = np.zeros(points.size, dtype=int)

    def count_and_filter_visits(rows, nodes):
        np.add.at(visit_counts, rows, 1)
        return rows % 100 != 0

    with allocating_at_most(50):
        sizes, cells = tree.in_reach(
            points, np.full(points.size, 6.0), is_of_interest=count_and_filter_visits
        )
    is_routed = np.arange(points.size) % 100 != 0
    assert np.array_equal(sizes, 512 * is_routed)
    assert np.array_equal(visit_counts, np.where(is_routed, len(tree.axis), 1))
    assert (np.sort(cells.reshape(-1, 512)) == np.arange(512)).all()


def test_duplicate_component_matches_across_leaves_use_bounded_memory():
    coords = np.random.default_rng(0).random((2, 16_384))
    block = Block(np.arange(16_384), coords, np.ones(16_384), 2, 128, 1)
    with allocating_at_most(15):
        rows, components = radius._touches(
            block,
            coords[:, :8000],
            np.full(8000, 2.0),
            block.ids % 3,
            np.full(8000, -1),
        )
    assert np.array_equal(rows * 3 + components, np.arange(24_000))


def test_queries_for_skewed_cell_are_copied_in_chunks():
    queries, references = np.split(
        np.random.default_rng(0).random((250_300, 24)), [250_000]
    )
    tables = make_batched_table(queries, radius=1.8, group_key=1.8), make_batched_table(
        references, group_key=1.8
    )
    with allocating_at_most(2.25 * queries.nbytes / 1e6):
        counts = pa.Table.from_batches(
            radius.close_counts(*tables, enough=np.inf, carry=["id"])
        )
    expected = (np.linalg.norm(queries[::500, None] - references, axis=2) <= 1.8).sum(
        axis=1
    )
    assert np.array_equal(counts["n_near"].to_numpy()[::500], expected)


def test_large_k_search_with_tied_candidates_uses_bounded_memory():
    tables = make_batched_table(np.zeros((650, 5))), make_batched_table(
        np.repeat(np.r_[np.eye(5), -np.eye(5)], 200, axis=0)
    )
    with allocating_at_most(80):
        neighbors = pa.Table.from_batches(
            nearest.neighbor_lists(*tables, k=200, exclude="copies", carry=["id"])
        )
    assert (vectors(neighbors["neighbor_ids"]) == np.arange(200)).all()
    assert np.array_equal(vectors(neighbors["sq_dists"]), np.ones((650, 200)))
