"""NumPy and Arrow routines that run the neighbour search within a single bounded cell."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Floating-point tolerance for distance comparisons. It only ever widens the search.
_TOLERANCE_FACTOR = 1 + 1e-9
_QUERIES_PER_BLOCK = 128

_POINTS_PER_CENTROID = 16
_KMEANS_ITERATIONS = 4


def _column_to_matrix(table: pa.Table, column: str = "inputs") -> np.ndarray:
    return (
        table[column].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    )


def _find_best_split(points: np.ndarray, min_size: int) -> tuple[int, float] | None:
    """Find the highest-gain axis and threshold leaving at least ``min_size`` points per side."""
    left_sizes = np.arange(1, len(points))
    right_sizes = len(points) - left_sizes
    variances = points.var(axis=0)
    best_split, best_gain = None, 0.0
    for axis in np.argsort(-variances, kind="stable"):
        if variances[axis] <= best_gain:
            break
        values = np.sort(points[:, axis])
        # Gain is the between-group variance, which cannot exceed the axis's total variance.
        gains = np.cumsum(values - values.mean())[:-1] ** 2 / (left_sizes * right_sizes)
        gains[
            (values[:-1] == values[1:])
            | (np.minimum(left_sizes, right_sizes) < min_size)
        ] = 0
        idx = gains.argmax()
        if gains[idx] > best_gain:
            midpoint = (values[idx] + values[idx + 1]) / 2
            best_split = (axis, midpoint if midpoint < values[idx + 1] else values[idx])
            best_gain = gains[idx]
    return best_split


def _split_into_boxes(
    points: np.ndarray, max_size: float, min_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition space into boxes ``low < x <= high`` of ``min_size`` to about ``max_size`` points."""
    unbounded = np.full(points.shape[1], np.inf)
    stack = [(points, -unbounded, unbounded)]
    while stack:
        box_points, low, high = stack.pop()
        best_split = (
            _find_best_split(box_points, min_size)
            if len(box_points) > max_size
            else None
        )
        if best_split is None:
            yield low, high
            continue
        axis, threshold = best_split
        axis_mask = np.arange(len(low)) == axis
        left_mask = box_points[:, axis] <= threshold
        stack.append((box_points[left_mask], low, np.where(axis_mask, threshold, high)))
        stack.append(
            (box_points[~left_mask], np.where(axis_mask, threshold, low), high)
        )


def split(
    sample: pa.Table, ids: Sequence[str], k: int, target_size: int, fan_out: int
) -> pa.Table:
    """Fit child boxes on a sample of an oversized cell. Return no rows if it cannot be split.

    Every child holds more than ``k`` points, so each point has ``k`` neighbours in its own cell.
    """
    points = _column_to_matrix(sample.sort_by([(name, "ascending") for name in ids]))
    max_size = len(points) * max(target_size / sample["size"][0].as_py(), 1 / fan_out)
    lows, highs = zip(*_split_into_boxes(points, max_size, k + 1))
    cell = sample["cell"][0].as_py()
    children = [f"{cell}.{i}" for i in range(len(lows))]
    boxes = pa.table(
        {"cell": [cell] * len(lows), "child": children, "low": lows, "high": highs}
    )
    return boxes if len(children) > 1 else boxes.slice(0, 0)


def extent(residents: pa.Table) -> pa.Table:
    """Return the minimum bounding box of a cell's points."""
    points = _column_to_matrix(residents)
    cell = residents["cell"][0].as_py()
    return pa.table(
        {"child": [cell], "lowest": [points.min(0)], "highest": [points.max(0)]}
    )


def assign_to_child_cells(
    rows: pa.Table, boxes: pa.Table, reach: float | None
) -> pa.Table:
    """Assign each row to its containing child cell, or to all within ``reach * radius`` if set."""
    if not rows.num_rows or not boxes.num_rows:
        return rows
    points = _column_to_matrix(rows)
    row_indices = []
    for low, high in zip(
        _column_to_matrix(boxes, "low"), _column_to_matrix(boxes, "high")
    ):
        bounded_axes = np.isfinite(low) | np.isfinite(high)
        values = points[:, bounded_axes]
        low = low[bounded_axes]
        high = high[bounded_axes]
        if reach is None:
            mask = ((low < values) & (values <= high)).all(axis=1)
        else:
            distance = np.linalg.norm(values - values.clip(low, high), axis=1)
            mask = distance <= rows["radius"].to_numpy() * reach * _TOLERANCE_FACTOR
        row_indices.append(np.flatnonzero(mask))
    children = boxes["child"].take(
        np.repeat(np.arange(len(row_indices)), list(map(len, row_indices)))
    )
    assigned = rows.take(np.concatenate(row_indices))
    return assigned.set_column(rows.schema.get_field_index("cell"), "cell", children)


def _brute_force_knn(
    queries: np.ndarray, points: np.ndarray, num_neighbors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's nearest points, breaking ties by index."""
    centre = np.median(points, axis=0)
    centred = points - centre
    squared_norms = (centred**2).sum(axis=1)
    relative_error = 4 * (points.shape[1] + 2) * np.finfo(float).eps
    indices, distances = [], []
    for start in range(0, len(queries), _QUERIES_PER_BLOCK):
        block = queries[start : start + _QUERIES_PER_BLOCK]
        # A matrix product is fast but loses precision on unscaled inputs. Use it only to select
        # candidates, allowing for its error bound, then compute their exact distances.
        scale = ((block - centre) ** 2).sum(axis=1)[:, None] + squared_norms
        approx_sq_dist = scale - 2 * (block - centre) @ centred.T
        error = scale * relative_error
        cutoff = np.partition(approx_sq_dist + error, num_neighbors - 1, axis=1)[
            :, [num_neighbors - 1]
        ]
        query_idx, point_idx = np.nonzero(approx_sq_dist - error <= cutoff)
        exact_dist = np.linalg.norm(block[query_idx] - points[point_idx], axis=1)
        offsets = np.searchsorted(query_idx, np.arange(len(block)))
        top_k = np.lexsort((point_idx, exact_dist, query_idx))[
            offsets[:, None] + np.arange(num_neighbors)
        ]
        indices.append(point_idx[top_k])
        distances.append(exact_dist[top_k])
    return np.concatenate(indices), np.concatenate(distances)


def fit_centroids(sample: pa.Table, max_centroids: int, k: int) -> np.ndarray:
    """Fit k-means on a shuffled sample, keeping the largest clusters and any over ``k`` points."""
    points = _column_to_matrix(sample)
    centroids = points[
        : max(1, min(max_centroids, len(points) // _POINTS_PER_CENTROID))
    ]
    for iteration in range(_KMEANS_ITERATIONS + 1):
        assignments = _brute_force_knn(points, centroids, 1)[0][:, 0]
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        if iteration < _KMEANS_ITERATIONS:
            sums = np.stack(
                [
                    np.bincount(assignments, coords, len(centroids))
                    for coords in points.T
                ],
                axis=1,
            )
            centroids = sums / cluster_sizes.clip(1)[:, None]
        centroids = centroids[
            (cluster_sizes > k) | (cluster_sizes == cluster_sizes.max())
        ]
    return centroids


def nearest_centroids(
    inputs: pa.Array, centroids: np.ndarray, num_probes: int
) -> pa.Array:
    """Return the indices of each vector's ``num_probes`` nearest centroids, nearest first."""
    indices, _ = _brute_force_knn(
        _column_to_matrix(pa.table({"inputs": inputs})), centroids, num_probes
    )
    return pa.ListArray.from_arrays(
        np.arange(len(indices) + 1) * num_probes, indices.ravel()
    )


def add_search_radius(residents: pa.Table, k: int) -> pa.Table:
    """Add ``radius``, the k-th neighbour distance within the cell: an upper bound on the true one."""
    points = _column_to_matrix(residents)
    _, distances = _brute_force_knn(points, points, k + 1)
    return residents.append_column("radius", pa.array(distances[:, k]))


def search(
    queries: pa.Table, residents: pa.Table, ids: Sequence[str], k: int
) -> pa.Table:
    """Find each query's nearest points within its radius: up to ``k + 1``, to allow a self-match."""
    residents = residents.sort_by([(name, "ascending") for name in ids])
    query_idx, neighbor_idx, distance = np.empty(0, int), np.empty(0, int), np.empty(0)
    if queries.num_rows:
        num_neighbors = min(k + 1, residents.num_rows)
        indices, distances = _brute_force_knn(
            _column_to_matrix(queries), _column_to_matrix(residents), num_neighbors
        )
        in_radius = (
            distances <= queries["radius"].to_numpy()[:, None] * _TOLERANCE_FACTOR
        )
        query_idx, neighbor_idx, distance = (
            np.nonzero(in_radius)[0],
            indices[in_radius],
            distances[in_radius],
        )
    return pa.table(
        {
            **{name: queries[name].take(query_idx) for name in ids},
            **{f"neighbor_{name}": residents[name].take(neighbor_idx) for name in ids},
            "distance": distance,
        }
    )
