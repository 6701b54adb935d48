"""Conversion between Arrow batches of points and NumPy arrays."""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of coordinates gathered per step. Limited because the index arrays use more memory than the values.
VALUES_PER_STEP = 1 << 16


class PointBatch:
    """The ``features``, ``labels`` and ``group_key`` columns of a batch of points, stored as flat arrays.

    A point's coordinates are its features followed by a numeric code for each label. The number of features and
    labels may differ between groups. If the reference table ``known`` is given, codes are exact indices into its
    vocabulary, for computing distances. Otherwise they are hashes that are consistent across tasks, for partitioning.
    """

    def __init__(self, table: pa.Table, known: pa.Table | None = None):
        self.size = table.num_rows
        self.n_features = list_lengths(table["features"])
        self.n_labels = np.zeros(self.size, dtype=np.int64)
        self.groups = np.zeros(self.size)
        features = map(flat, table["features"].chunks)
        label_codes = np.empty(0)
        if "labels" in table.column_names:
            self.n_labels = list_lengths(table["labels"])
            vocabulary = None if known is None else pc.list_flatten(known["labels"])
            label_codes = _encode_labels(pc.list_flatten(table["labels"]), vocabulary)
        if "group_key" in table.column_names:
            self.groups = _encode_labels(
                table["group_key"], None if known is None else known["group_key"]
            )
        self._values = np.concatenate([*features, label_codes, [0.0]])
        self._feature_start = np.cumsum(self.n_features) - self.n_features
        self._label_start = (
            self.n_features.sum() + np.cumsum(self.n_labels) - self.n_labels
        )

    def coordinate(self, rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
        """Return each row's coordinate on the given axis, or 0 if the row has no such axis."""
        label_idx = axes - self.n_features[rows]
        offsets = np.where(
            label_idx < 0,
            self._feature_start[rows] + axes,
            self._label_start[rows] + label_idx,
        )
        return self._values[np.where(label_idx < self.n_labels[rows], offsets, -1)]

    def shape(self, rows: np.ndarray) -> tuple[int, int]:
        """Return the number of features and the number of labels for rows of a single group."""
        n_features = self.n_features[rows]
        n_labels = self.n_labels[rows]
        if (n_features != n_features[0]).any() or (n_labels != n_labels[0]).any():
            raise ValueError(
                "all points of a group must have the same number of features and labels"
            )
        return int(n_features[0]), int(n_labels[0])

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        """Return the coordinates for rows of a single group as a matrix of shape ``(n_axes, n_points)``."""
        n_features, n_labels = self.shape(rows)
        coords = np.empty((n_features + n_labels, len(rows)))
        chunk_size = max(1, VALUES_PER_STEP // max(len(coords), 1))
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            feature_offsets = (
                self._feature_start[rows[chunk]] + np.arange(n_features)[:, None]
            )
            label_offsets = (
                self._label_start[rows[chunk]] + np.arange(n_labels)[:, None]
            )
            coords[:, chunk] = self._values[
                np.concatenate([feature_offsets, label_offsets])
            ]
        return coords

    def rows_by_group(self) -> dict[float, np.ndarray]:
        """Return a mapping from each group code to the row indices of its points."""
        order = np.argsort(self.groups, kind="stable")
        codes, starts = np.unique(self.groups[order], return_index=True)
        return dict(zip(codes.tolist(), np.split(order, starts[1:])))


def _encode_labels(
    values: pa.ChunkedArray, vocabulary: pa.ChunkedArray | None
) -> np.ndarray:
    """Encode values as numbers. Equal values share a code, and distinct codes are at least 2 apart."""
    if vocabulary is not None:
        return 2.0 * pc.index_in(values, pc.unique(vocabulary)).fill_null(-1).to_numpy()
    distinct = pc.unique(values)
    hashes = np.array(
        [zlib.crc32(str(value).encode()) for value in distinct.to_pylist()], dtype=float
    )
    return 2.0 * hashes[pc.index_in(values, distinct).to_numpy()]


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return np.asarray(pc.list_value_length(lists), dtype=np.int64)


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list array into a one-dimensional NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def vectors(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one list per row."""
    values = flat(lists)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def build_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def batches_to_tables(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine a stream of record batches into tables of about ``n_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def concat_chunks(
    chunks: Iterable[tuple[np.ndarray, ...]], n_values: int = 1 << 18
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate small tuples of arrays field by field, so that many small groups share one output batch."""
    buffer, buffered_values = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_values += max(map(len, chunk))
        if buffered_values >= n_values:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, buffered_values = [], 0
    if buffered_values:
        yield tuple(map(np.concatenate, zip(*buffer)))
