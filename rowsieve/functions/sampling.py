"""Deterministic hash-based sampling that is independent of row order and partitioning."""

from collections.abc import Sequence

from rowsieve.functions import sql


def is_sampled(keys: Sequence[str], fraction: float, seed: int) -> str:
    """Build a predicate that is true with probability ``fraction``, independently for each value of ``keys``."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"a sampling fraction must lie between 0 and 1, not {fraction}"
        )
    key_hash = f"shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(map(sql.quote, keys))}), 11)"
    return f"({key_hash} < {int(fraction * 2**53)}L)"
