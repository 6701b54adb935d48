"""SQL expressions for distances and other operations on ``array<double>`` vectors.

Squared differences are always summed in coordinate order, both here and in the task kernels, so that every plan
produces bit-identical results and breaks ties consistently.
"""

from collections.abc import Sequence

from rowsieve.functions import sql


def squared_euclidean(left: str, right: str) -> str:
    """Compute the squared Euclidean distance between two vectors."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)"


def euclidean(left: str, right: str) -> str:
    """Compute the Euclidean distance between two vectors."""
    return f"sqrt({squared_euclidean(left, right)})"


def squared_distances(vector: str, targets: str) -> str:
    """Compute the squared distance from ``vector`` to each vector in the ``targets`` array."""
    return f"transform({targets}, target -> {squared_euclidean(vector, 'target')})"


def unrolled_squared_distance(
    coordinates: Sequence[str], target: Sequence[float]
) -> str:
    """Compute the squared distance to a constant vector. The unrolled sum compiles to much faster code than a loop."""
    return " + ".join(
        f"pow({name} - {sql.double(value)}, 2)"
        for name, value in zip(coordinates, target, strict=True)
    )


def vector_array(vectors: Sequence[Sequence[float]]) -> str:
    """Build an array literal of vectors."""
    return sql.array(map(sql.double_array, vectors), "ARRAY<DOUBLE>")


def mean_vector(vector: str, size: int) -> str:
    """Build an aggregate expression for the element-wise mean of a vector column."""
    return sql.array((f"avg(get({vector}, {axis}))" for axis in range(size)), "DOUBLE")


def unit_vector(position: str, size: int) -> str:
    """Build a one-hot vector with a 1 at the 1-based ``position``. Position 0 gives the zero vector.

    To avoid a loop, the vector is sliced from a constant array with a single 1 in the middle.
    """
    template = (
        f"concat(array_repeat(0D, {size - 1}), array(1D), array_repeat(0D, {size}))"
    )
    return f"slice({template}, {size + 1} - ({position}), {size})"


def kth_distance(k: int, sq_dists: str = "sq_dists") -> str:
    """Return the distance to the k-th neighbour, or null if the neighbour list has fewer than ``k`` entries."""
    return f"sqrt(get({sq_dists}, {k - 1}))"


def reachability_distance(dist: str, neighbor_kdist: str) -> str:
    """Compute the reachability distance: the greater of the distance to a neighbour and that neighbour's k-distance."""
    return f"greatest({dist}, {neighbor_kdist})"
