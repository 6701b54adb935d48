"""Bottom-k sketches of shingle sets, and pairwise comparison of sketches or full sets within a bounded-size tile."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowsieve.llm.words import Runs, distinct, ngram_hashes, split_words

# Maximum probability that a sample of a given size rejects a pair whose similarity is exactly at the threshold.
SAMPLE_FALSE_NEGATIVE_RATE = 1e-10
_MAX_MATRIX_CELLS = 1 << 22


class JaccardSimilarity:
    """Match sets of ``width``-word shingles with Jaccard similarity >= ``threshold``, using bottom-k sketches."""

    def __init__(self, width: int, threshold: float, sketch_size: int):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self.width, self.sketch_size = width, sketch_size
        self.numerator, self.denominator = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        self.fewest_shared = np.array(
            [_binomial_lower_bound(n, threshold) for n in range(2 * sketch_size + 1)]
        )
        if self.fewest_shared[sketch_size] == 0:
            raise ValueError(
                f"sketches of {sketch_size} values are too small for a threshold of {threshold}"
            )

    def shingle_sets(self, texts: pa.Array, n_lowest: int | None = None) -> dict:
        """Return the ``size``, 128-bit ``digest`` and ``n_lowest`` (or all) ``hashes`` of each text's shingle set."""
        shingles = ngram_hashes(
            split_words(pc.ascii_lower(texts)).hashes(), self.width, keep_short=True
        )
        sets = [distinct(hashes.view(np.int64)) for hashes in shingles.split()]
        return {
            "size": [len(hashes) for hashes in sets],
            "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
            "hashes": [hashes[:n_lowest] for hashes in sets],
        }

    def plausible(self, sketches: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate pairs in a tile: those that the union sketch estimate cannot rule out.

        Two sketches contain every element of the union up to the smaller of their maximum hashes. These elements are a
        uniform sample of the union, and the fraction present in both sketches estimates the Jaccard similarity.
        """
        cutoffs = np.where(
            sizes > self.sketch_size,
            [sketch[-1] for sketch in sketches],
            np.iinfo(np.int64).max,
        )
        n_sampled = np.stack(
            [np.searchsorted(sketch, cutoffs, side="right") for sketch in sketches]
        )
        overlap = pairwise_intersection_sizes(sketches)
        # Assuming that all unsampled elements are shared gives a second, deterministic bound on the intersection.
        n_unsampled = sizes[:, None] - n_sampled
        max_overlap = overlap + np.minimum(n_unsampled, n_unsampled.T)
        return (
            overlap >= self.fewest_shared[n_sampled + n_sampled.T - overlap].clip(1)
        ) & self._are_similar(max_overlap, sizes)

    def linked(self, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in a tile that pass both the sketch filter and exact verification."""
        matches = self.plausible([hashes[: self.sketch_size] for hashes in sets], sizes)
        candidates = np.flatnonzero(matches.any(axis=0))
        if len(candidates):
            overlap = pairwise_intersection_sizes([sets[i] for i in candidates])
            matches[np.ix_(candidates, candidates)] &= self._are_similar(
                overlap, sizes[candidates]
            )
        return matches

    def linked_across(
        self, differences: list[np.ndarray], sizes: np.ndarray, n_left: int
    ) -> np.ndarray:
        """Return a mask of the similar pairs between the first ``n_left`` sets and the rest.

        Each set is given as its symmetric difference from a common reference set. Two sets have the same symmetric
        difference as their ``differences`` do, so the similarity threshold reduces to a minimum overlap between those
        differences. That minimum is a sum of one independent term per set.
        """
        num, den = self.numerator, self.denominator
        terms = (den + num) * np.array(list(map(len, differences))) - (
            den - num
        ) * sizes
        return (
            2 * (den + num) * pairwise_intersection_sizes(differences, n_left)
            >= terms[:n_left, None] + terms[n_left:]
        )

    def _are_similar(self, overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.denominator * overlap >= self.numerator * (
            sizes[:, None] + sizes - overlap
        )


def pairwise_intersection_sizes(
    sets: list[np.ndarray], n_left: int | None = None
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using an inverted index of values found in multiple sets.

    If ``n_left`` is given, compare only the first ``n_left`` sets against the rest. Otherwise the diagonal is zero.
    """
    elements = Runs(np.concatenate(sets), np.array([len(values) for values in sets]))
    order = np.argsort(elements.values, kind="stable")
    sorted_values = elements.values[order]
    is_repeat = np.zeros(len(sorted_values) + 1, bool)
    is_repeat[1:-1] = sorted_values[1:] == sorted_values[:-1]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = elements.owners[order[is_shared]]
    value_ids = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    overlap = np.zeros((len(sets[:n_left]), len(sets[n_left:])), np.int64)
    n_values = value_ids.max(initial=-1) + 1
    chunk_size = _MAX_MATRIX_CELLS // len(sets)
    for offset in range(0, n_values, chunk_size):
        start, end = np.searchsorted(value_ids, [offset, offset + chunk_size])
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_values - offset)), np.float32
        )
        incidence[set_ids[start:end], value_ids[start:end] - offset] = 1
        overlap += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    if n_left is None:
        np.fill_diagonal(overlap, 0)
    return overlap


def _binomial_lower_bound(n: int, p: float) -> int:
    """Return the largest count with ``P(X < count) <= SAMPLE_FALSE_NEGATIVE_RATE``, where ``X ~ Binomial(n, p)``."""
    cdf = 0.0
    for count in range(n if p < 1 else 0):
        cdf += math.exp(
            math.log(math.comb(n, count))
            + count * math.log(p)
            + (n - count) * math.log1p(-p)
        )
        if cdf > SAMPLE_FALSE_NEGATIVE_RATE:
            return count
    return n
