"""Near-duplicate detection using bottom-k MinHash sketches.

1. A single hash function is applied to all shingles, and each document's sketch keeps its lowest values. Documents
   with identical shingle sets are collapsed into one node, however many there are.
2. Similar nodes share most of their sketches, so each is indexed only under its rarest sketch values (prefix
   filtering). Posting lists with the same first node are merged into a candidate pool. Any two similar nodes share
   at least one pool.
3. Similarity estimates from union sketches narrow each pool down to candidate clusters.
4. Full shingle sets are computed for the remaining nodes, which are linked by exact Jaccard similarity. Each task
   compares one bounded tile and returns a spanning forest, so pairs are never materialized.
5. A pool too large for one tile is hash-partitioned into blocks, and its most typical node, the hub, is replicated to
   each block. Members connected to the hub need not be compared with each other. Only the rest are compared across
   blocks, exactly, using the few shingles in which they differ from the hub.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowsieve.kernels.batches import vectors
from rowsieve.kernels.components import label_connected_components
from rowsieve.llm.frames import column, fields, with_join_hint, row_key, apply_text_udf
from rowsieve.llm.sketches import JaccardSimilarity
from rowsieve.llm.words import Runs
from rowsieve.plans.components import connected_components
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import (
    Stored,
    materialize,
    measure_table,
    materialize_with_stats,
)

_SHINGLE_SET_SCHEMA = "size bigint, digest binary, hashes array<bigint>"
# Hub blocks are smaller than tiles by this factor, because their per-member cost grows with block size.
_BLOCKS_PER_TILE = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    tile_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, n_shingles, component_id, kept)`` for every row. Each group's smallest id labels it and is kept.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its set of ``width``-word
    shingles, or by a single shingle if it is shorter. Sets with a Jaccard similarity of at least ``threshold`` are
    linked, and groups are the connected components. Shingles are compared by 64-bit hash. Every link is verified, and
    the sketches miss a true link with probability below 1e-8. ``tile_size`` limits how many documents a task compares
    and does not affect the result.

    Text that is null or has no words is never linked. Each row is matched on its own text, so all rows that share a
    group's smallest id are kept. Null ids sort last and label a group only if it has no other id.
    """
    rows = _select_representatives(
        docs,
        JaccardSimilarity(width, threshold, sketch_size),
        tile_size,
        id_column,
        text_column,
    )
    return rows.select(
        F.col("own.id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("keeper.id").alias("component_id"),
        F.expr("own.id <=> keeper.id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    tile_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, even if the row with its smallest id is duplicated."""
    rows = _select_representatives(
        docs,
        JaccardSimilarity(width, threshold, sketch_size),
        tile_size,
        id_column,
        text_column,
    )
    decisions = aggregate(
        rows,
        ["own.id AS id", "own.row AS row"],
        stays="bool_or(own = keeper)",
        n_rows="count(*)",
    )
    duplicates = materialize_with_stats(decisions.where("NOT stays OR n_rows > 1"))
    repeated_keys = measure_table(duplicates.rows.where("stays"))
    keyed = docs.select(
        F.struct("*").alias("doc"),
        column(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias("doc_row"),
    )
    join_condition = F.expr("doc_row = row AND doc_id <=> id")
    deduplicated = keyed.join(
        with_join_hint(duplicates.rows, duplicates.n_bytes), join_condition, "left_anti"
    ).select("doc")
    if repeated_keys.n_rows:
        repeated_rows = keyed.join(
            with_join_hint(repeated_keys.rows, repeated_keys.n_bytes),
            join_condition,
            "left_semi",
        )
        deduplicated = deduplicated.union(
            aggregate(
                repeated_rows, ["doc_id", "doc_row"], doc="min_by(doc, string(doc))"
            ).select("doc")
        )
    return deduplicated.select("doc.*")


def _select_representatives(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    tile_size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's shingle set ``size``, its id and row key (``own``), and its group representative's (``keeper``)."""
    key = row_key(id_column, text_column).alias("row")
    row_identity = F.struct(
        column(id_column).isNull().alias("unnamed"), column(id_column).alias("id"), key
    )
    sketch = apply_text_udf(
        partial(similarity.shingle_sets, n_lowest=similarity.sketch_size),
        _SHINGLE_SET_SCHEMA,
        text_column,
    )
    rows = materialize(docs.select(row_identity.alias("own"), fields(sketch)))
    distinct_sets = aggregate(
        rows.where("size > 0"),
        ["digest", "size"],
        own="min(own)",
        hashes="first(hashes)",
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    members = materialize_with_stats(
        _refine_candidate_pools(
            _assign_candidate_pools(nodes, similarity), similarity, tile_size
        )
    )
    texts = docs.select(key, column(text_column).alias("text"))
    candidate_texts = texts.join(
        with_join_hint(members.rows.select("row"), 16 * members.n_rows),
        "row",
        "left_semi",
    )
    shingle_sets = candidate_texts.select(
        fields(apply_text_udf(similarity.shingle_sets, _SHINGLE_SET_SCHEMA, "text"))
    )
    edges = _links(
        members,
        shingle_sets.drop("size").dropDuplicates(["digest"]),
        similarity,
        tile_size,
    )

    components = nodes.join(connected_components(edges), "node", "left")
    components = materialize(
        components.selectExpr("digest", "own", "coalesce(component, node) AS component")
    )
    representatives = join_lookup(
        components,
        aggregate(components, ["component"], keeper="min(own)"),
        ["component"],
        unique="digest",
    )
    rows = join_lookup(
        rows.drop("hashes"),
        representatives.select("digest", "keeper"),
        ["digest"],
        unique="own.row",
        how="left",
    )
    return rows.selectExpr("size", "own", "coalesce(keeper, own) AS keeper")


def _assign_candidate_pools(
    nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return one row per node and candidate ``pool``, with a ``typical`` score for how common its sketch values are.

    Uses prefix filtering: two sketches that share ``needed`` values must share one outside the ``needed - 1`` most
    frequent of either. Boilerplate phrases and shared passages therefore pool only documents that consist mostly of them.
    """
    k, (num, den) = similarity.sketch_size, (
        similarity.numerator,
        similarity.denominator,
    )
    full_set_overlap = f"({num} * size + {den - 1}) DIV {den}"
    min_overlap = f"IF({den} * size <= {num * k}, {full_set_overlap}, least({full_set_overlap}, {similarity.fewest_shared[k]}))"
    postings = nodes.selectExpr(
        "node", f"int({min_overlap}) AS needed", "explode(hashes) AS value"
    )
    # Materialize so that both join sides are plain shuffles and AQE can split skewed posting lists.
    posting_lists = materialize(
        aggregate(postings, ["value"], length="count(*)", pool="min(node)").where(
            "length > 1"
        )
    )
    node_pools = aggregate(
        postings.join(posting_lists, "value"),
        ["node", "needed"],
        pools="sort_array(collect_list(struct(length, value, pool))).pool",
        typical="sum(ln(length))",
    )
    prefix_pools = "array_distinct(slice(pools, 1, size(pools) - needed + 1))"
    node_pools = node_pools.where("size(pools) >= needed").join(nodes, "node")
    return materialize(
        node_pools.selectExpr(
            f"explode({prefix_pools}) AS pool",
            "node",
            "typical",
            "digest",
            "own.row",
            "size",
            "hashes",
        )
    )


def _refine_candidate_pools(
    members: DataFrame, similarity: JaccardSimilarity, tile_size: int
) -> DataFrame:
    """Split each pool that fits in a tile into candidate clusters by sketch similarity. Larger pools are unchanged."""

    def cluster_pool(pool: _Tile) -> dict:
        return pool.roots(*np.nonzero(similarity.plausible(pool.hashes, pool.sizes)))

    pool_sizes = aggregate(members, ["pool"], n_members="count(*)").where(
        "n_members > 1"
    )
    with_pool_size = join_lookup(members, pool_sizes, ["pool"], unique="node")
    small_pools = with_pool_size.where(f"n_members <= {tile_size}").selectExpr(
        "*", "array(pool) AS tile", "false AS is_first"
    )
    clusters = (
        _apply_per_tile(small_pools, cluster_pool, "root bigint")
        .where("root IS NOT NULL")
        .withColumn("pool", F.col("root"))
    )
    columns = ["pool", "node", "typical", "digest", "row", "size"]
    return (
        clusters.select(columns)
        .union(with_pool_size.where(f"n_members > {tile_size}").select(columns))
        .distinct()
    )


def _links(
    members: Stored,
    shingle_sets: DataFrame,
    similarity: JaccardSimilarity,
    tile_size: int,
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as the verified links within the pools."""

    def compare_within_block(block: _Tile) -> dict:
        hub_hashes = block.hashes[0]
        return block.roots(
            *np.nonzero(similarity.linked(block.hashes, block.sizes))
        ) | {
            "extra": [
                np.setdiff1d(hashes, hub_hashes, assume_unique=True)
                for hashes in block.hashes
            ],
            "missing": [
                np.setdiff1d(hub_hashes, hashes, assume_unique=True)
                for hashes in block.hashes
            ],
        }

    def compare_across_blocks(tile: _Tile) -> dict:
        probe_indices, target_indices = np.nonzero(
            similarity.linked_across(tile.hashes, tile.sizes, tile.n_first)
        )
        return tile.roots(probe_indices, tile.n_first + target_indices)

    pools = aggregate(
        members.rows,
        ["pool"],
        hub="max_by(node, struct(typical, -size, node))",
        n_blocks=f"ceil(sum({_tile_slots('size')}) * {_BLOCKS_PER_TILE} / {tile_size})",
    )
    block_ids = "IF(node = hub, sequence(0L, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
    block_members = join_lookup(members.rows, pools, ["pool"], unique="node").join(
        shingle_sets, "digest"
    )
    block_members = block_members.selectExpr(
        "*", f"explode({block_ids}) AS block"
    ).selectExpr(
        "array(pool, block) AS tile",
        "node = hub AS is_first",
        "node",
        "size",
        "hashes",
        "hub",
        "n_blocks",
    )
    with_roots = _apply_per_tile(
        block_members,
        compare_within_block,
        "root bigint, extra array<bigint>, missing array<bigint>",
    )
    blocks = materialize_with_stats(
        with_roots.selectExpr("*", "node = hub OR root <=> hub AS settled"),
        n_unsettled="count_if(n_blocks > 1 AND NOT settled)",
    )
    forest = blocks.rows.select("node", "root")
    if blocks.metrics["n_unsettled"]:
        tiles = _build_cross_block_tiles(
            blocks.rows.where("n_blocks > 1"), similarity, tile_size
        )
        forest = forest.union(
            _apply_per_tile(tiles, compare_across_blocks, "root bigint").select(
                "node", "root"
            )
        )
    return forest.withColumnRenamed("root", "other")


def _build_cross_block_tiles(
    members: DataFrame, similarity: JaccardSimilarity, tile_size: int
) -> DataFrame:
    """Build tiles that pair each probe (a member not yet connected to its hub) with every member it might link to."""
    max_side_length = 8 * tile_size
    first_value_aggs = {name: f"first({name})" for name in ("size", "extra", "missing")}
    members = materialize(
        aggregate(
            members, ["hub", "node"], settled="bool_or(settled)", **first_value_aggs
        )
    )
    # If a hub's probes fit on one side of a tile, comparing them with all members is linear in the member count.
    probe_counts = aggregate(
        members.where("NOT settled"), ["hub"], n_seekers=f"sum({_tile_slots('size')})"
    )
    oversized_hubs = materialize_with_stats(
        probe_counts.where(f"n_seekers > {max_side_length}")
    )
    candidates = (
        _thinned(members, oversized_hubs, similarity)
        if oversized_hubs.n_rows
        else members.selectExpr("*", "true AS tight")
    )
    join_sides = "array_compact(array(IF(settled, NULL, true), IF(settled OR tight, false, NULL)))"
    candidates = candidates.selectExpr(
        "hub",
        "node",
        "size",
        "concat(extra, missing) AS hashes",
        f"explode({join_sides}) AS seeks",
    )
    # Tile sides grow with the square root of the member count, balancing the number of tiles against replication.
    slots = _tile_slots("4 * size(hashes)")
    side_length = f"least(5 * sqrt(sum({slots})), {max_side_length})"
    grids = aggregate(
        candidates,
        ["hub"],
        height=f"ceil(sum(IF(seeks, {slots}, 0)) / {side_length})",
        breadth=f"ceil(sum(IF(seeks, 0, {slots})) / {side_length})",
    )
    row_tiles = "transform(sequence(0L, breadth - 1), x -> array(hub, pmod(xxhash64(node), height), x))"
    column_tiles = "transform(sequence(0L, height - 1), y -> array(hub, y, pmod(xxhash64(node), breadth)))"
    with_grid = join_lookup(
        candidates, grids.where("height > 0 AND breadth > 0"), ["hub"], unique="node"
    )
    return with_grid.selectExpr(
        f"explode(IF(seeks, {row_tiles}, {column_tiles})) AS tile",
        "seeks AS is_first",
        "node",
        "size",
        "hashes",
    )


def _thinned(
    members: DataFrame, hubs: Stored, similarity: JaccardSimilarity
) -> DataFrame:
    """Prune the members of ``hubs`` using an exact similarity upper bound based on the shingles unique to each member.

    Members that cannot reach the threshold are dropped. In any linked pair at least one member is ``tight``, meaning
    it could link to another set of its own size. Documents that only share a long passage are thus never compared.
    """
    num = similarity.numerator
    den = similarity.denominator
    shingles = join_lookup(members, hubs, ["hub"], unique="node").selectExpr(
        "hub", "node", "explode(extra) AS shingle"
    )
    unique_shingles = aggregate(
        shingles, ["hub", "shingle"], node="min(node)", n_holders="count(*)"
    ).where("n_holders = 1")
    with_counts = members.join(
        aggregate(unique_shingles, ["hub", "node"], n_unshared="count(*)"),
        ["hub", "node"],
        "left",
    )
    max_overlap = "(size - coalesce(n_unshared, 0))"
    candidates = with_counts.where(f"{den} * {max_overlap} >= {num} * size")
    return materialize(
        candidates.selectExpr(
            "*", f"{den + num} * {max_overlap} >= {2 * num} * size AS tight"
        )
    )


def _tile_slots(n_hashes: str) -> str:
    """Return SQL for the number of tile slots a member occupies: one, or more if it has many hashes."""
    return f"greatest(1, {n_hashes} / 2048)"


class _Tile(NamedTuple):
    """A batch of members compared by one task. The ``n_first`` members flagged ``is_first`` come first."""

    nodes: np.ndarray
    sizes: np.ndarray
    hashes: list[np.ndarray]
    n_first: int

    def roots(self, left: np.ndarray, right: np.ndarray) -> dict:
        """Return each member's ``root``: the first node of its component under the given edges, or null if isolated."""
        has_edge = (
            np.bincount(np.concatenate([left, right]), minlength=len(self.nodes)) > 0
        )
        return {
            "root": np.where(
                has_edge,
                self.nodes[label_connected_components(len(self.nodes), left, right)],
                None,
            )
        }


def _apply_per_tile(
    members: DataFrame, tile_fn: Callable[[_Tile], dict], result_ddl: str
) -> DataFrame:
    """Apply ``tile_fn`` to each ``tile``, replacing ``hashes`` with the result columns declared in ``result_ddl``."""
    result_schema = StructType.fromDDL(result_ddl)
    result_fields = list(to_arrow_schema(result_schema))

    def find_tile_starts(table: pa.Table) -> list[int]:
        tile_keys = vectors(table["tile"])
        return [
            0,
            *(
                1 + np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(axis=1))
            ).tolist(),
        ]

    def process_tiles(table: pa.Table) -> list[pa.RecordBatch]:
        nodes, sizes, is_first = (
            table[name].to_numpy() for name in ("node", "size", "is_first")
        )
        hashes = Runs.of(table["hashes"]).split()
        starts = find_tile_starts(table)
        spans = map(slice, starts, [*starts[1:], len(nodes)])
        results = [
            tile_fn(_Tile(nodes[span], sizes[span], hashes[span], is_first[span].sum()))
            for span in spans
        ]
        for field in result_fields:
            values = [value for result in results for value in result[field.name]]
            table = table.append_column(field, pa.array(values, field.type))
        return table.drop_columns("hashes").to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            last_tile_start = find_tile_starts(table)[-1]
            pending_batches = table.slice(last_tile_start).to_batches()
            if last_tile_start:
                yield from process_tiles(table.slice(0, last_tile_start))
        if pending_batches:
            yield from process_tiles(pa.Table.from_batches(pending_batches))

    sorted_members = members.repartition("tile").sortWithinPartitions(
        "tile", F.desc("is_first"), "node"
    )
    return sorted_members.mapInArrow(
        process_partition, StructType([*members.drop("hashes").schema, *result_schema])
    )
