"""Spatial partitioning: assign points to cells and find the cells that can contain their neighbours."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.functions import sql
from rowsieve.functions.sampling import is_sampled
from rowsieve.kernels import cell_tree
from rowsieve.kernels.batches import PointBatch, build_list_array, vectors
from rowsieve.kernels.block import FLOAT_TOLERANCE
from rowsieve.kernels.cell_tree import CellTree
from rowsieve.plans.shaping import aggregate, evaluate_once
from rowsieve.plans.storage import Stored, materialize

# The columns that determine a point's location. Only ``features`` is required.
SPATIAL_COLUMNS = ("group_key", "features", "labels")

# Caps the size of the broadcast tree. Beyond this limit cells get larger, and the join splits them into shards.
MAX_CELLS = 1 << 20
# Caps the sample collected to the driver. Deeper splits are computed on the executors.
MAX_TOP_LEVEL_CELLS = 2048
SAMPLE_PER_CELL = 64


def get_spatial_columns(points: DataFrame) -> list[str]:
    """Return the ``SPATIAL_COLUMNS`` present in ``points``."""
    return [name for name in SPATIAL_COLUMNS if name in points.columns]


class Partitioner:
    """Assigns cell IDs to points using a broadcast tree of splits."""

    def __init__(self, spark: SparkSession, cuts: list[cell_tree.Split]):
        self.tree = CellTree.of(cuts)
        self._arrays = spark.sparkContext.broadcast(tuple(self.tree))
        self.n_cells = self.tree.n_cells
        self.outer_rings = range(1, int(self.tree.ring.max()) + 1)

    @classmethod
    def fit(cls, points: DataFrame, n_rows: int, cell_rows: int) -> "Partitioner":
        """Choose splits so that each cell holds at most roughly ``cell_rows`` of the ``n_rows`` points."""
        n_cells = min(max(n_rows, 1) / cell_rows, MAX_CELLS)
        sample, samples_per_cell = _sample_points(
            points, n_rows, min(n_cells, MAX_TOP_LEVEL_CELLS)
        )
        top_splits = cell_tree.build_tree(
            PointBatch(sample.toArrow().sort_by("id")), samples_per_cell
        )
        if n_cells <= MAX_TOP_LEVEL_CELLS:
            return cls(points.sparkSession, top_splits)

        sample, samples_per_cell = _sample_points(points, n_rows, n_cells)

        def build_subtree(rows: pa.Table) -> pa.Table:
            splits = np.array(
                cell_tree.build_tree(PointBatch(rows.sort_by("id")), samples_per_cell),
                dtype=float,
            )
            return pa.table({"cell": rows["cell"][:1], "cuts": [splits.tolist()]})

        by_cell = cls(points.sparkSession, top_splits).with_cell(sample).groupBy("cell")
        subtree_rows = by_cell.applyInArrow(
            build_subtree, "cell int, cuts array<array<double>>"
        ).collect()
        subtrees = {
            cell: [(int(axis), value, group) for axis, value, group in splits]
            for cell, splits in subtree_rows
        }
        return cls(points.sparkSession, cell_tree.attach_subtrees(top_splits, subtrees))

    def with_cell(self, points: DataFrame) -> DataFrame:
        """Add a ``cell`` column with the ID of the cell that contains each point."""
        tree_broadcast = self._arrays

        @F.arrow_udf("int")
        def locate(locations: pa.Array) -> pa.Array:
            return pa.array(
                CellTree(*tree_broadcast.value).locate(
                    PointBatch(pa.Table.from_struct_array(locations))
                )
            )

        # A nullable join key would add a null check, which makes every task start a second Python worker.
        return points.withColumn(
            "cell", F.coalesce(locate(_spatial_struct(points)), F.lit(0))
        )

    def router(
        self, ring: int | None = None
    ) -> Callable[[pa.Table, np.ndarray], pa.ListArray]:
        """Return the routing function behind ``with_cells_in_reach``, for tasks that already run in Python."""
        tree_broadcast = self._arrays
        return lambda points, reach: build_list_array(
            *CellTree(*tree_broadcast.value).in_reach(PointBatch(points), reach, ring)
        )

    def with_cells_in_reach(
        self, points: DataFrame, reach: str, ring: int | None = None
    ) -> DataFrame:
        """Add ``cells``: the cells within squared distance ``reach`` of each point, optionally limited to one ring."""
        router = self.router(ring)

        @F.arrow_udf("array<int>")
        def route(locations: pa.Array, sq_radii: pa.Array) -> pa.Array:
            return router(pa.Table.from_struct_array(locations), sq_radii.to_numpy())

        return points.withColumn("cells", route(_spatial_struct(points), F.expr(reach)))

    def with_enclosed_counts(
        self, points: DataFrame, reach: str, indexed_points: DataFrame
    ) -> DataFrame:
        """Add ``n_enclosed``, the indexed point count of cells fully within ``reach``, and the partly covered ``cells``.

        Each subtree stores its point count and bounding box, so the interior of a dense region is never traversed.
        """
        axes = range(indexed_points.selectExpr("size(features)").first()[0])
        bounds = {
            agg: sql.array((f"{agg}(features[{axis}])" for axis in axes), "DOUBLE")
            for agg in ("min", "max")
        }
        stats = aggregate(indexed_points, ["cell"], size="count(*)", **bounds).toArrow()
        sizes = np.zeros(self.n_cells, np.int64)
        nonempty = stats["cell"].to_numpy()
        low, high = (
            np.full((self.n_cells, len(axes)), fill) for fill in (np.inf, -np.inf)
        )
        sizes[nonempty], low[nonempty], high[nonempty] = (
            stats["size"],
            vectors(stats["min"]),
            vectors(stats["max"]),
        )
        boxes = (
            self.tree.fold(sizes, np.add),
            self.tree.fold(low, np.minimum),
            self.tree.fold(high, np.maximum),
        )
        tree_broadcast = self._arrays
        boxes_broadcast = points.sparkSession.sparkContext.broadcast(boxes)

        @F.arrow_udf("n_enclosed bigint, cells array<int>")
        def route(locations: pa.Array, sq_radii: pa.Array) -> pa.Array:
            (node_size, node_low, node_high), limit = (
                boxes_broadcast.value,
                sq_radii.to_numpy(),
            )
            coords = vectors(locations.field("features"))
            n_enclosed = np.zeros(len(locations), np.int64)

            def is_partly_covered(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
                with np.errstate(over="ignore"):
                    below = node_low[nodes] - coords[rows]
                    above = coords[rows] - node_high[nodes]
                    is_enclosed = (np.minimum(below, above) ** 2).sum(axis=1) * (
                        1 + FLOAT_TOLERANCE
                    ) <= limit[rows]
                    intersects = (np.maximum(below, above).clip(0) ** 2).sum(axis=1) * (
                        1 - FLOAT_TOLERANCE
                    ) <= limit[rows]
                np.add.at(n_enclosed, rows[is_enclosed], node_size[nodes[is_enclosed]])
                return intersects & ~is_enclosed

            batch = PointBatch(pa.Table.from_struct_array(locations))
            cells = build_list_array(
                *CellTree(*tree_broadcast.value).in_reach(
                    batch, limit, is_of_interest=is_partly_covered
                )
            )
            return pa.StructArray.from_arrays(
                [n_enclosed, cells], ["n_enclosed", "cells"]
            )

        routed = points.withColumn(
            "_found", route(_spatial_struct(points), F.expr(reach))
        )
        return evaluate_once(routed, "_route", "_found").select(
            *points.columns, "_route.*"
        )

    def with_cells_of_other_clusters(self, points: DataFrame, reach: str) -> DataFrame:
        """Add the other ``cells`` to search, so that any two points within ``reach`` in different clusters are compared.

        Every point skips cells that contain only its own ``cluster``. A point in its cell's dominant cluster also skips
        cells with the same dominant cluster, because their remaining points are routed to its cell. This avoids
        self-joining a dense cluster.
        """
        located = materialize(self.with_cell(points))
        sizes = aggregate(located, ["cell", "cluster"], size="count(*)")
        stats = aggregate(
            sizes,
            ["cell"],
            low="min(cluster)",
            high="max(cluster)",
            main="max_by(cluster, size)",
        )
        cells, min_cluster, max_cluster, dominant = (
            column.to_numpy() for column in stats.toArrow().columns
        )
        # Per cell, then per subtree: the ID range of all clusters (column 0) and of dominant clusters (column 1).
        low, high = (
            np.full((self.n_cells, 2), fill)
            for fill in (np.iinfo(np.int64).max, np.iinfo(np.int64).min)
        )
        low[cells], high[cells] = np.column_stack(
            [min_cluster, dominant]
        ), np.column_stack([max_cluster, dominant])
        ranges = (
            low[:, 1],
            self.tree.fold(low, np.minimum),
            self.tree.fold(high, np.maximum),
        )
        tree_broadcast = self._arrays
        ranges_broadcast = points.sparkSession.sparkContext.broadcast(ranges)

        @F.arrow_udf("array<int>")
        def route(
            locations: pa.Array, sq_radii: pa.Array, clusters: pa.Array
        ) -> pa.Array:
            tree, (dominant_by_cell, node_low, node_high) = (
                CellTree(*tree_broadcast.value),
                ranges_broadcast.value,
            )
            batch = PointBatch(pa.Table.from_struct_array(locations))
            cluster_ids = clusters.to_numpy()
            home_cells = tree.locate(batch)
            range_col = (dominant_by_cell[home_cells] == cluster_ids).astype(int)

            def has_other_cluster(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
                differs = (node_low[nodes, range_col[rows]] < cluster_ids[rows]) | (
                    node_high[nodes, range_col[rows]] > cluster_ids[rows]
                )
                return differs & (tree.cell[nodes] != home_cells[rows])

            return build_list_array(
                *tree.in_reach(
                    batch, sq_radii.to_numpy(), is_of_interest=has_other_cluster
                )
            )

        return located.drop("cell").withColumn(
            "cells", route(_spatial_struct(points), F.expr(reach), "cluster")
        )


class RandomTrees:
    """Multiple partitionings of the same points, each under its own random rotation. Cell IDs are unique across trees."""

    def __init__(self, points: Stored, cell_rows: int, seeds: Sequence[Sequence[int]]):
        n_features = points.rows.selectExpr("size(features)").first()[0]
        trees = []
        self.n_trees = len(seeds)
        self.n_cells = 0
        for seed in seeds:
            rotation = np.linalg.qr(
                np.random.default_rng(seed).normal(size=(n_features, n_features))
            ).Q
            rotate = F.arrow_udf(
                lambda features, matrix=rotation: _rotate_features(features, matrix),
                "array<double>",
            )
            rotated = points.rows.select("id", rotate("features").alias("features"))
            tree = Partitioner.fit(rotated, points.n_rows, cell_rows).tree
            trees.append((rotation, tuple(tree), self.n_cells))
            self.n_cells += tree.n_cells
        self._trees = points.rows.sparkSession.sparkContext.broadcast(trees)

    def with_cell(self, points: DataFrame) -> DataFrame:
        """Return one row per point and tree, with the point's ``cell`` in that tree."""
        trees_broadcast = self._trees

        @F.arrow_udf("array<int>")
        def locate(features: pa.Array) -> pa.Array:
            cells = [
                offset
                + CellTree(*arrays).locate(
                    PointBatch(
                        pa.table({"features": _rotate_features(features, rotation)})
                    )
                )
                for rotation, arrays, offset in trees_broadcast.value
            ]
            return build_list_array(
                np.full(len(features), len(cells)), np.column_stack(cells).ravel()
            )

        return points.withColumn("cell", F.explode(locate("features")))


def _rotate_features(features: pa.Array, rotation: np.ndarray) -> pa.Array:
    rotated = vectors(features).reshape(len(features), len(rotation)) @ rotation
    return build_list_array(
        np.full(len(features), len(rotation)), np.nan_to_num(rotated).ravel()
    )


def _spatial_struct(points: DataFrame) -> Column:
    return F.expr(f"struct({', '.join(get_spatial_columns(points))})")


def _sample_points(
    points: DataFrame, n_rows: int, n_cells: float
) -> tuple[DataFrame, int]:
    """Return a sample large enough to build ``n_cells`` balanced cells, and the sampled points per full cell."""
    sample_size = min(max(n_cells, 1) * SAMPLE_PER_CELL, max(n_rows, 1))
    keys = [name for name in ("id", "group_key") if name in points.columns]
    sample = points.where(is_sampled(keys, sample_size / max(n_rows, 1), seed=0))
    return sample.select("id", *get_spatial_columns(points)), max(
        1, int(sample_size / n_cells)
    )
