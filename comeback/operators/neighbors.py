"""Distributed k-nearest-neighbour search that avoids comparing all pairs.

1. Recursively partition the space into boxes until no cell holds more than a few thousand points.
   The boxes stay in a DataFrame and are never collected to the driver.
2. Compute each point's search radius: the distance to its k-th neighbour within its own cell.
3. Search every cell whose box comes within that radius, and keep the k nearest candidates.

This is exact. With ``slack``, a query skips cells beyond ``radius / (1 + slack)``; no neighbour is
then more than ``1 + slack`` times as far as the true one (Arya et al., JACM 45(6), 1998).

Boxes prune well only if a few axes dominate. With a ``recall`` below 1, cells are instead formed
around centroids, and each query probes the cells of its nearest centroids. The number of probes is
calibrated on a sample of points whose true neighbours are found by exhaustive search.
"""

from collections.abc import Callable, Sequence
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode
from pyspark.sql.types import StructType

from comeback.config import SEED
from comeback.functions.draws import random_bigint, random_uniform
from comeback.functions.sql import double, alias_expressions
from comeback.operators import neighbor_cells
from comeback.operators.frames import (
    aggregate,
    with_columns,
    window_clause,
    repartition_by_keys,
)
from comeback.operators.joins import join_lookup, fits_broadcast
from comeback.sources.workspace import materialize

# Pickle the cell functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(neighbor_cells)

NEIGHBORS = 5
APPROXIMATE_RECALL = 0.95
CELL_SIZE = 2048

# An oversized cell is split into about _FAN_OUT children, using boundaries fitted on a sample.
_SAMPLE_PER_CELL = 16_384
_FAN_OUT = 256

# Sample size for fitting centroids. The first rows initialise them; the last calibrate recall.
_CENTROID_SAMPLE_SIZE = 65_536
_RECALL_SAMPLE_SIZE = 400

_VISITORS_PER_GROUP = 16_384
_VISITORS_PER_TASK = 100_000
_EXTENT_SCHEMA = "child string, lowest array<double>, highest array<double>"
_ROOT_CELL = "'root'"

# A 128-bit hash of the vector, which is much faster to sort and join on than the vector itself.
_VECTOR_HASH_COLUMNS = {
    "position_a": "xxhash64(1, inputs)",
    "position_b": "xxhash64(2, inputs)",
}


def nearest_neighbors(
    points: DataFrame,
    ids: Sequence[str],
    k: int = NEIGHBORS,
    slack: float = 0.0,
    cell_size: int = CELL_SIZE,
    recall: float = 1.0,
) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each point by Euclidean distance, excluding itself.

    ``points`` must have unique ``ids`` and a finite vector ``inputs``. The result has the ids,
    a 1-based ``neighbor_no``, the neighbour's ids prefixed with ``neighbor_``, and ``distance``.
    """
    points = points.selectExpr(*ids, "inputs", *alias_expressions(_VECTOR_HASH_COLUMNS))
    # Only the first k + 1 duplicates of a vector can be selected as neighbours. Spark applies
    # this limit before the shuffle; _neighbors_for_excess_duplicates handles the rest.
    duplicate_no = (
        f"row_number() {window_clause(list(_VECTOR_HASH_COLUMNS), ', '.join(ids))}"
    )
    numbered_df = points.selectExpr(
        "*", f"{_ROOT_CELL} AS cell", f"{duplicate_no} AS twin_no"
    )
    searchable_df = materialize(
        numbered_df.filter(f"twin_no <= {k + 1}"), "neighbor-points"
    )
    num_points, max_duplicates = searchable_df.selectExpr(
        "count(*)", "coalesce(max(twin_no), 0)"
    ).first()

    candidates = searchable_df.drop("twin_no", *_VECTOR_HASH_COLUMNS)
    queries = candidates.selectExpr("*", f"{double(float('inf'))} AS radius")
    if num_points > cell_size and recall < 1:
        queries, candidates = assign_to_centroid_cells(
            candidates, ids, k, recall, cell_size
        )
    elif num_points > cell_size:
        candidates, levels = _partition_into_cells(candidates, ids, k, cell_size)
        queries = _replicate_to_search_cells(
            candidates, levels, ids, k, reach=1 / (1 + slack)
        )
    neighbors_df = _search_cells(queries, candidates, ids, k)
    if max_duplicates > k:
        neighbors_df = neighbors_df.unionByName(
            _neighbors_for_excess_duplicates(points, searchable_df, ids, k)
        )
    return neighbors_df


def _cogroup_by_cell(
    queries: DataFrame,
    cell_data: DataFrame,
    ids: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each cell's queries and its small ``cell_data``, salting skewed cells.

    Each task sorts all the vectors of its cells, so the partition count scales with the queries.
    """
    query_counts = materialize(
        aggregate(queries, ["cell"], {"visits": "count(*)"}), "neighbor-groups"
    )
    salt_counts = query_counts.selectExpr(
        "cell", f"ceil(visits / {_VISITORS_PER_GROUP}) AS salts"
    )
    num_partitions = ceil(
        query_counts.selectExpr("coalesce(sum(visits), 0)").first()[0]
        / _VISITORS_PER_TASK
    )
    # Without a hint, Spark would shuffle all vectors before finding that the counts fit a broadcast.
    if fits_broadcast(salt_counts):
        joined_df = queries.join(salt_counts.hint("broadcast"), "cell", "left")
    else:
        joined_df = join_lookup(queries, salt_counts, ["cell"])
    salted_df = joined_df.selectExpr(
        *queries.columns, f"pmod(xxhash64({', '.join(ids)}), salts) AS salt"
    )
    # Both sides may share lineage, so re-alias the columns to avoid ambiguous references.
    replicated_df = join_lookup(cell_data, salt_counts, ["cell"], "inner").selectExpr(
        *(f"{name} AS {name}" for name in cell_data.columns),
        "explode(sequence(0L, salts - 1)) AS salt",
    )
    salted_df, replicated_df = (
        repartition_by_keys(df, ["cell", "salt"], num_partitions)
        for df in (salted_df, replicated_df)
    )
    cogrouped = salted_df.groupBy("cell", "salt").cogroup(
        replicated_df.groupBy("cell", "salt")
    )
    return cogrouped.applyInArrow(
        lambda left, right: func(left.drop_columns("salt"), right), schema
    )


def _descend_one_level(
    rows: DataFrame, boxes: DataFrame, ids: Sequence[str], reach: float | None
) -> DataFrame:
    def assign_to_children(points: pa.Table, child_boxes: pa.Table) -> pa.Table:
        return neighbor_cells.assign_to_child_cells(points, child_boxes, reach)

    return materialize(
        _cogroup_by_cell(rows, boxes, ids, assign_to_children, rows.schema),
        "neighbor-cells",
    )


def _partition_into_cells(
    points: DataFrame, ids: Sequence[str], k: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Repeatedly split oversized cells. Return the assigned points and each level's boxes."""

    def split_cell(sample: pa.Table) -> pa.Table:
        return neighbor_cells.split(sample, ids, k, cell_size // 2, _FAN_OUT)

    box_schema = "cell string, child string, low array<double>, high array<double>"
    levels = []
    while True:
        oversized_cells = aggregate(points, ["cell"], {"size": "count(*)"}).filter(
            f"size > {cell_size}"
        )
        if oversized_cells.isEmpty():
            return points, levels
        is_sampled = f"{random_uniform(SEED, 'cell', [*ids, 'cell'])} * size < {_SAMPLE_PER_CELL}"
        sample = join_lookup(points, oversized_cells, ["cell"], "inner").filter(
            is_sampled
        )
        boxes = materialize(
            sample.groupBy("cell").applyInArrow(split_cell, box_schema),
            "neighbor-boxes",
        )
        if boxes.isEmpty():
            return points, levels
        points = _descend_one_level(points, boxes, ids, reach=None)
        levels.append(boxes)


def _replicate_to_search_cells(
    points: DataFrame,
    levels: Sequence[DataFrame],
    ids: Sequence[str],
    k: int,
    reach: float,
) -> DataFrame:
    """Replicate each point, with its search ``radius``, to every cell it has to search."""

    def add_radius(cell_points: pa.Table) -> pa.Table:
        return neighbor_cells.add_search_radius(cell_points, k)

    schema = points.selectExpr("*", "0D AS radius").schema
    radius_df = points.groupBy("cell").applyInArrow(add_radius, schema)
    queries = materialize(
        with_columns(radius_df, {"cell": _ROOT_CELL}), "neighbor-radii"
    )
    # Shrink each leaf box to the bounding box of its points so more queries can prune it.
    extents = points.groupBy("cell").applyInArrow(neighbor_cells.extent, _EXTENT_SCHEMA)
    extents = materialize(extents, "neighbor-extents")
    tight_bounds = {"low": "coalesce(lowest, low)", "high": "coalesce(highest, high)"}
    for boxes in levels:
        tight_boxes = with_columns(boxes.join(extents, "child", "left"), tight_bounds)
        queries = _descend_one_level(queries, tight_boxes, ids, reach)
    return queries


def assign_to_centroid_cells(
    points: DataFrame, ids: Sequence[str], k: int, recall: float, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and candidates of each ``cell``, calibrated to reach about ``recall``."""
    sample_df = points.orderBy(expr(random_bigint(SEED, "centroids", ids))).limit(
        _CENTROID_SAMPLE_SIZE
    )
    sample = sample_df.select(*ids, "inputs").toArrow()
    centroids = neighbor_cells.fit_centroids(sample, isqrt(points.count()), k)

    def rank_centroids(rows: DataFrame, num_probes: int) -> DataFrame:
        @arrow_udf("array<long>")
        def find_nearest(inputs: pa.Array) -> pa.Array:
            return neighbor_cells.nearest_centroids(inputs, centroids, num_probes)

        ranked_centroids = posexplode(find_nearest("inputs")).alias("rank", "centroid")
        return rows.select(*ids, "inputs", ranked_centroids)

    assignments = materialize(rank_centroids(points, 1), "neighbor-homes")
    # An oversized cluster is split into several cells, and its queries probe all of them. There
    # are fewer centroids than sampled points, so this table is always small enough to broadcast.
    cell_counts = aggregate(
        assignments, ["centroid"], {"cells": f"ceil(count(*) / {cell_size})"}
    )
    cell_counts = materialize(cell_counts, "neighbor-cell-counts").hint("broadcast")
    cell_expr = (
        f"concat(centroid, '.', pmod(xxhash64({', '.join(ids)}), cells)) AS cell"
    )
    candidates = assignments.join(cell_counts, "centroid").selectExpr(
        *ids, "inputs", cell_expr
    )

    def build_queries(rows: DataFrame, num_probes: int) -> DataFrame:
        cells = "explode(transform(sequence(0L, cells - 1), n -> concat(centroid, '.', n))) AS cell"
        radius = f"{double(float('inf'))} AS radius"
        return (
            rank_centroids(rows, num_probes)
            .join(cell_counts, "centroid")
            .selectExpr(*ids, "inputs", cells, radius)
        )

    calibration_df = points.sparkSession.createDataFrame(sample[-_RECALL_SAMPLE_SIZE:])
    true_neighbors = _search_cells(
        build_queries(calibration_df, len(centroids)), candidates, ids, k
    )
    neighbor_centroids = assignments.selectExpr(
        *(f"{name} AS neighbor_{name}" for name in ids), "centroid"
    )
    ranked_df = true_neighbors.join(
        neighbor_centroids, neighbor_centroids.columns[:-1]
    ).join(rank_centroids(calibration_df, len(centroids)), [*ids, "centroid"])
    required_probes = (
        np.quantile(ranked_df.select("rank").toArrow()["rank"], recall, method="higher")
        + 1
    )
    return build_queries(points, int(required_probes)), candidates


def _search_cells(
    queries: DataFrame, candidates: DataFrame, ids: Sequence[str], k: int
) -> DataFrame:
    def search_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        return neighbor_cells.search(cell_queries, cell_candidates, ids, k)

    neighbor_ids = [f"neighbor_{name}" for name in ids]
    neighbor_aliases = (f"{name} AS neighbor_{name}" for name in ids)
    schema = candidates.selectExpr(*ids, *neighbor_aliases, "0D AS distance").schema
    rank_expr = (
        f"row_number() {window_clause(ids, ', '.join(['distance', *neighbor_ids]))}"
    )
    return (
        _cogroup_by_cell(queries, candidates, ids, search_cell, schema)
        .filter(" OR ".join(f"{name} <> neighbor_{name}" for name in ids))
        .selectExpr(*ids, f"{rank_expr} AS neighbor_no", *neighbor_ids, "distance")
        .filter(f"neighbor_no <= {k}")
    )


def _neighbors_for_excess_duplicates(
    points: DataFrame, searchable_df: DataFrame, ids: Sequence[str], k: int
) -> DataFrame:
    """Return ``k`` duplicates at distance 0 as neighbours of each point excluded from the search."""
    id_struct = f"struct({', '.join(ids)})"
    hash_cols = list(_VECTOR_HASH_COLUMNS)
    # There are at most k + 1 searchable points per vector, so the collected lists stay small.
    duplicate_groups = aggregate(
        searchable_df, hash_cols, {"twins": f"sort_array(collect_list({id_struct}))"}
    )
    return (
        join_lookup(
            points, duplicate_groups.filter(f"size(twins) > {k}"), hash_cols, "inner"
        )
        .filter(f"NOT array_contains(twins, {id_struct})")
        .selectExpr(*ids, f"posexplode(slice(twins, 1, {k})) AS (place, twin)")
        .selectExpr(
            *ids,
            "place + 1 AS neighbor_no",
            *(f"twin.{name} AS neighbor_{name}" for name in ids),
            "0D AS distance",
        )
    )
