"""Distributed building blocks: checkpoints, skew-resistant joins, row numbering and the neighbour join."""
