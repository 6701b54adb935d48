"""Detect benchmark contamination in training documents with a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document that contains it. Items
are therefore partitioned by size, and each partition is probed with overlapping document windows twice as long as its
items. Within a partition, the containment threshold gives a lower bound on Jaccard similarity (Zhu et al., VLDB 2016),
which determines the signature length. An item and a window that share any MinHash value form a candidate pair, which
is verified by computing the exact containment of the item's shingles in the whole document.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.frames import column, apply_text_udf, sanitize_text
from rowsieve.llm.words import Runs, distinct, ngram_hashes, concat_ranges, split_terms
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import materialize, materialize_with_stats

# Probability of missing a passage whose containment of a partition's smallest item is exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-6
# Approximate text size per block of indexed items. Each task holds one block's index, which is about 20 times larger.
BLOCK_BYTES = 4 << 20

_MIN_STRIDE = 16
_WINDOW_CELLS = 1 << 16


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match documents against benchmark ``items`` and return ``(id, contaminated, matches)`` for every row.

    ``items`` must have ``item_id`` and ``text`` columns. ``matches`` lists, sorted by id, each item whose
    ``containment`` (the fraction of its ``width``-word shingles found in the document) is at least ``threshold``.
    Words are lowercased runs of letters and digits, so punctuation and layout are ignored. The search is tuned for
    items whose shared shingles occur within a single passage.

    A document or item that is null or has fewer than ``width`` words has no shingles and never matches. Items are
    deduplicated. The corpus is scanned once per ``block_bytes`` of items, and is not shuffled if they fit in one block.
    """
    matched = _with_matches(
        docs,
        F.struct(column(id_column)),
        items,
        width,
        threshold,
        block_bytes,
        text_column,
    )
    return matched.selectExpr(
        "doc.*", "size(matches) > 0 AS contaminated", "sort_array(matches) AS matches"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, including those with null or empty text."""
    matched = _with_matches(
        docs, F.struct("*"), items, width, threshold, block_bytes, text_column
    )
    return matched.where("size(matches) = 0").select("doc.*")


def _with_matches(
    docs: DataFrame,
    payload: Column,
    items: DataFrame,
    width: int,
    threshold: float,
    block_bytes: int,
    text_column: str,
) -> DataFrame:
    """Return ``(doc, matches)``. The first block is searched lazily; hits from the rest are materialized and joined."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    unique_items = materialize_with_stats(
        items.select("item_id", sanitize_text("text").alias("text")).distinct()
    )
    n_blocks = max(1, math.ceil(unique_items.n_bytes / block_bytes))
    schema = f"matches array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, containment: double>>"

    def search_block(df: DataFrame, block: int) -> DataFrame:
        block_items = unique_items.rows.where(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}"
        ).toArrow()
        result = apply_text_udf(
            _ItemIndex(block_items, width, threshold).search, schema, "text"
        )
        return df.select("*", F.explode(F.array(result["matches"])).alias("matches"))

    texts = docs.select(payload.alias("doc"), sanitize_text(text_column).alias("text"))
    if n_blocks == 1:
        return search_block(texts, 0).drop("text")
    texts = texts.withColumn("digest", F.sha2("text", 256))
    hits = None
    for block in range(1, n_blocks):
        block_hits = materialize(
            search_block(texts, block)
            .selectExpr("digest", "explode(matches) AS hit")
            .distinct()
        )
        hits = block_hits if hits is None else hits.union(block_hits)
    hits_by_digest = aggregate(hits, ["digest"], further="collect_list(hit)")
    joined = join_lookup(
        texts, hits_by_digest, ["digest"], unique="string(doc)", how="left"
    )
    return search_block(joined, 0).selectExpr(
        "doc", "concat(matches, coalesce(further, array())) AS matches"
    )


class _ItemIndex:
    """Shingle sets and MinHash signatures for one block of items, partitioned by size in powers of two."""

    def __init__(self, items: pa.Table, width: int, threshold: float):
        self.width, self.threshold = width, threshold
        self.item_ids = items["item_id"].to_pylist()
        sets = [
            distinct(row)
            for row in self._shingles(
                items["text"].combine_chunks().cast(pa.string())
            ).split()
        ]
        self.sets = Runs(
            np.concatenate([np.zeros(0, np.uint64), *sets]),
            np.array(list(map(len, sets)), np.int64),
        )
        non_empty = np.flatnonzero(self.sets.sizes)
        levels = np.ceil(np.log2(self.sets.sizes[non_empty])).astype(int)
        self.partitions = [
            _SizePartition(self.sets, non_empty[levels == level], 1 << level, threshold)
            for level in distinct(levels).tolist()
        ]

    def search(self, texts: pa.Array) -> dict:
        shingles = self._shingles(texts)
        pairs = [
            batch
            for partition in self.partitions
            for batch in partition.candidates(shingles)
        ]
        pairs = distinct(np.concatenate([np.zeros(0, np.int64), *pairs]))
        candidates = Runs(
            pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(texts))
        )
        item_starts = self.sets.starts
        return {
            "matches": [
                self._verify(*row, item_starts)
                for row in zip(shingles.split(), candidates.split())
            ]
        }

    def _shingles(self, texts: pa.Array) -> Runs:
        return ngram_hashes(split_terms(texts).hashes(), self.width)

    def _verify(
        self, shingles: np.ndarray, candidates: np.ndarray, item_starts: np.ndarray
    ) -> list[tuple]:
        matches = []
        doc_set = np.sort(shingles) if len(candidates) else None
        for item in candidates.tolist():
            item_set = self.sets.values[
                item_starts[item] : item_starts[item] + self.sets.sizes[item]
            ]
            containment = np.mean(
                doc_set.take(np.searchsorted(doc_set, item_set), mode="clip")
                == item_set
            )
            if containment >= self.threshold:
                matches.append((self.item_ids[item], containment))
        return matches


class _SizePartition:
    """MinHash signatures of the ``items`` with more than ``max_size / 2`` and at most ``max_size`` shingles."""

    def __init__(self, sets: Runs, items: np.ndarray, max_size: int, threshold: float):
        self.stride = max(max_size, _MIN_STRIDE)
        min_size = max_size // 2 + 1
        min_jaccard = (
            threshold * min_size / (2 * self.stride + (1 - threshold) * min_size)
        )
        n_hashes = math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-min_jaccard))
        # Multiplying by an odd number permutes the 32-bit values.
        self.permutations = np.random.default_rng(max_size).integers(
            0, 1 << 32, n_hashes, np.uint32
        ) | np.uint32(1)
        item_sets = sets.take(items)
        hashes32 = item_sets.values.astype(np.uint32)
        starts = item_sets.starts
        signatures = np.stack(
            [
                np.minimum.reduceat(hashes32 * factor, starts)
                for factor in self.permutations
            ]
        )
        keys = (np.arange(n_hashes)[:, None] << 32 | signatures).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = np.tile(items.astype(np.int32), n_hashes)[order]
        # A sparse lookup table on the low bits filters out most values before the more expensive binary search.
        self.low_bits = np.uint32((1 << min(int(64 * len(keys)).bit_length(), 24)) - 1)
        self.is_used = np.zeros(int(self.low_bits) + 1, bool)
        self.is_used[signatures & self.low_bits] = True

    def candidates(self, shingles: Runs) -> Iterator[np.ndarray]:
        """Yield ``row << 32 | item`` for items whose signature matches a window of the row in any position."""
        for rows, signatures in self._window_signatures(shingles):
            hash_ids, windows = np.divmod(
                np.flatnonzero(self.is_used.take(signatures & self.low_bits)), len(rows)
            )
            keys = hash_ids << 32 | signatures[hash_ids, windows]
            starts = np.searchsorted(self.keys, keys)
            is_hit = self.keys.take(starts, mode="clip") == keys
            starts, n_items = (
                starts[is_hit],
                np.searchsorted(self.keys, keys[is_hit], side="right") - starts[is_hit],
            )
            yield distinct(
                np.repeat(rows[windows[is_hit]], n_items) << 32
                | self.items[concat_ranges(starts, n_items)]
            )

    def _window_signatures(
        self, shingles: Runs
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each window's row and signature. A window is two consecutive strides, or a row's last stride alone."""
        n_strides = -(-shingles.sizes // self.stride)
        rows = np.repeat(np.arange(len(n_strides)), n_strides)
        stride_starts = shingles.starts[rows] + self.stride * concat_ranges(
            np.zeros_like(n_strides), n_strides
        )
        last_indices = np.cumsum(shingles.sizes)[rows] - 1
        hashes32 = shingles.values.astype(np.uint32)
        batch_size = max(_WINDOW_CELLS // self.stride, 64)
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size + 1)
            # Pad each row's last stride with its last shingle, which does not affect the minimum.
            strides = hashes32[
                np.minimum(
                    stride_starts[batch] + np.arange(self.stride)[:, None],
                    last_indices[batch],
                )
            ]
            minima = np.stack(
                [(strides * factor).min(axis=0) for factor in self.permutations]
            )
            next_stride = np.arange(strides.shape[1])
            next_stride[:-1] += rows[batch][1:] == rows[batch][:-1]
            yield rows[batch][:batch_size], np.minimum(
                minima, minima.take(next_stride, axis=1)
            )[:, :batch_size]
