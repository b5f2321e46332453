"""Near-duplicate embedding detection using p-stable LSH and exact cosine verification.

Candidate pairs are never materialized as rows. Each bucket is verified with a matrix product that
returns, per vector, its degree and one edge that preserves connectivity. Skew is handled in three
ways:

- Identical vectors are deduplicated into one node with a copy count.
- A *clique* is the set of vectors within half the threshold angle of a centroid. Its members all
  match each other, so their edges are counted directly and they are only compared with non-members.
- A large bucket is split into blocks, and each pair of blocks is a *tile* that any task can verify.

Each hash table needs its own copy of the vectors, so the tables are processed in passes. A pass
materializes its results and cleans up its shuffle files: disk usage does not grow with the number
of tables, and losing an executor only requires recomputing part of one pass.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import acos, cos

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, posexplode_outer

from comeback.config import SEED
from comeback.functions.draws import random_bigint
from comeback.functions.sql import finite_or_null
from comeback.llm.batches import coalesce_batches, group_sorted_batches
from comeback.llm.components import connected_components, label_local_components
from comeback.llm.shuffles import eager_shuffle_cleanup
from comeback.llm.stable_hashing import StableHashing
from comeback.operators.frames import aggregate, union_all
from comeback.operators.joins import join_lookup_salted, broadcast_if_small
from comeback.sources.workspace import materialize, scratch_scope

MIN_COSINE = 0.9
TARGET_RECALL = 0.995
BLOCK_SIZE = 512
# Shuffle budget per pass. Each pass processes as many hash tables as fit, and at least one.
BYTES_PER_PASS = 2**28

# Vectors sampled to find cliques and estimate the similarity of non-matches. Sampling is only an
# optimization: every vector is indexed, and clusters without a clique are verified in tiles.
SAMPLE_SIZE = 2048
_MIN_SAMPLED_MEMBERS = 4

_COSINE_BINS = 100
_NO_CLIQUE = -1
_ROWS_PER_BATCH = 10_000
_IS_VALID_EMBEDDING = f"forall(embedding, x -> {finite_or_null('x')} IS NOT NULL) AND exists(embedding, x -> x <> 0)"
# A 128-bit hash of a vector's exact components, used as its deduplication key.
_VECTOR_KEY_COLUMNS = ("value_a", "value_b")


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors of the same dimension, avoiding overflow."""
    vectors = embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the corresponding unit vectors for each embedding dimension."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        mask = dims == dim
        yield mask, _l2_normalize(embeddings.filter(mask))


def _sample_unit_vectors(nodes: DataFrame, seed: int) -> list[np.ndarray]:
    """Return a hash-based sample of unit vectors, as one matrix per embedding dimension."""
    sampled = nodes.orderBy(expr(random_bigint(seed, "sample", ["node"]))).limit(
        SAMPLE_SIZE
    )
    batches = sampled.select("embedding").toArrow().combine_chunks().to_batches()
    return [
        vectors
        for batch in batches
        for _, vectors in _group_by_dimension(batch["embedding"])
    ]


def _estimate_non_match_histogram(
    sample: list[np.ndarray], num_vectors: int, min_cosine: float
) -> dict[float, float]:
    """Estimate the number of non-matches per vector in each cosine bin below ``min_cosine``."""
    bin_edges = np.linspace(-1, min_cosine, _COSINE_BINS + 1)
    counts = np.zeros(_COSINE_BINS)
    for vectors in sample:
        counts += np.histogram(vectors @ vectors.T, bin_edges)[0] * (
            num_vectors / sum(map(len, sample)) ** 2
        )
    return dict(zip((bin_edges[:-1] + bin_edges[1:]) / 2, counts))


def _find_clique_centroids(
    sample: list[np.ndarray], threshold: float
) -> dict[int, np.ndarray]:
    """Return the normalized centroids of dense clusters in the sample, keyed by dimension."""
    centroids = defaultdict(list)
    for vectors in sample:
        adjacency = vectors @ vectors.T >= threshold
        while (
            members := adjacency[adjacency.sum(axis=1).argmax()]
        ).sum() >= _MIN_SAMPLED_MEMBERS:
            total = vectors[members].sum(axis=0)
            centroid = total / np.linalg.norm(total)
            centroids[vectors.shape[1]].append(centroid)
            adjacency &= ~(members | (vectors @ centroid >= threshold))
    return {dim: np.array(dim_centroids) for dim, dim_centroids in centroids.items()}


@dataclass(frozen=True)
class _LshIndex:
    """Distinct vectors with ``copies`` and ``clique`` columns, their size, and the LSH scheme."""

    nodes: DataFrame
    size_in_bytes: int
    hashing: StableHashing

    def passes(self, pass_bytes: int) -> list[range]:
        """Split the hash tables into passes that each shuffle about ``pass_bytes`` of vectors."""
        tables = range(self.hashing.tables)
        step = max(pass_bytes // max(self.size_in_bytes, 1), 1)
        return [tables[start : start + step] for start in tables[::step]]

    def entries(self, tables: range) -> DataFrame:
        """Return one row per vector and hash table, with its ``table_no`` and ``bucket``."""
        hashing = self.hashing

        @arrow_udf("array<long>")
        def assign_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bucket_fn = hashing.bucket_function()
            for embeddings in batches:
                ids = np.empty((len(embeddings), len(tables)), np.int64)
                for mask, vectors in _group_by_dimension(embeddings):
                    ids[mask] = bucket_fn(vectors, tables)
                yield pa.ListArray.from_arrays(
                    np.arange(len(ids) + 1) * len(tables), ids.ravel()
                )

        bucket_cols = posexplode_outer(assign_buckets("embedding")).alias(
            "table_no", "bucket"
        )
        table_no = col("table_no") + tables.start
        return self.nodes.select("*", bucket_cols).withColumn("table_no", table_no)


def _build_index(
    nodes: DataFrame, min_cosine: float, recall: float, seed: int
) -> _LshIndex:
    """Tune the LSH parameters to the data and materialize the vectors with their clique IDs."""
    clique_threshold = cos(acos(min_cosine) / 2) + 1e-9
    component_bytes = 4 if dict(nodes.dtypes)["embedding"] == "array<float>" else 8
    with scratch_scope() as scratch:
        nodes = materialize(nodes, "distinct-vectors")
        num_vectors, num_elements = nodes.selectExpr(
            "count(*)", "nvl(sum(size(embedding)), 0)"
        ).first()
        sample = _sample_unit_vectors(nodes, seed)
        centroids = _find_clique_centroids(sample, clique_threshold)

        @arrow_udf("long")
        def assign_clique(embeddings: pa.Array) -> pa.Array:
            cliques = np.full(len(embeddings), _NO_CLIQUE)
            for mask, vectors in _group_by_dimension(embeddings):
                if (dim := vectors.shape[1]) in centroids:
                    in_radius = vectors @ centroids[dim].T >= clique_threshold
                    clique_ids = dim * SAMPLE_SIZE + in_radius.argmax(axis=1)
                    cliques[mask] = np.where(
                        in_radius.any(axis=1), clique_ids, _NO_CLIQUE
                    )
            return pa.array(cliques)

        indexed = scratch.result(
            nodes.withColumn("clique", assign_clique("embedding")), "vector-index"
        )
    non_match_histogram = _estimate_non_match_histogram(sample, num_vectors, min_cosine)
    hashing = StableHashing.cheapest(non_match_histogram, min_cosine, recall, seed)
    return _LshIndex(indexed, num_elements * component_bytes, hashing)


def _assign_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to its tiles, with ``side`` set to 1 (left), 2 (right) or 0 (both).

    Blocks of a bucket's largest clique are numbered last and are never paired with each other.
    """
    largest_clique = f"max(IF(clique = {_NO_CLIQUE}, NULL, struct(count, clique)))"
    clique_counts = entries.groupBy("bucket", "clique").count()
    sizes = aggregate(
        clique_counts, ["bucket"], {"size": "sum(count)", "main": largest_clique}
    )
    layouts = sizes.filter(f"size > {block_size}").selectExpr(
        "bucket",
        "main.clique AS main_clique",
        f"ceil((size - coalesce(main.count, 0)) / {block_size}) AS open_blocks",
        f"ceil(coalesce(main.count, 0) / {block_size}) AS clique_blocks",
    )
    with_layout = entries.join(
        broadcast_if_small(materialize(layouts, "layouts")), "bucket", "left"
    )
    blocks = with_layout.fillna({"open_blocks": 1, "clique_blocks": 0}).selectExpr(
        "*",
        "IF(clique = main_clique, open_blocks + pmod(xxhash64(node), clique_blocks), "
        "pmod(xxhash64(node), open_blocks)) AS block",
        "open_blocks + IF(clique = main_clique, 0, clique_blocks) AS partners",
    )
    replicated = blocks.selectExpr(
        "*", "explode(IF(partners > 0, sequence(0L, partners - 1), NULL)) AS partner"
    )
    return replicated.selectExpr(
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
        "CASE WHEN block < partner THEN 1 WHEN block > partner THEN 2 ELSE 0 END AS side",
        *("table_no", "node", "copies", "clique", "embedding"),
    )


def _find_tile_edges(
    tile: pa.RecordBatch, min_cosine: float, bucket_fn: Callable[..., np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield the edge count and local component ``root`` of each node with new edges in the tile."""
    vectors = _l2_normalize(tile["embedding"])
    side = tile["side"].to_numpy()
    clique = tile["clique"].to_numpy()
    left_rows = np.flatnonzero(side != 2)
    right_rows = np.flatnonzero(side != 1)
    left, right = np.nonzero(vectors[left_rows] @ vectors[right_rows].T >= min_cosine)
    left, right = left_rows[left], right_rows[right]
    is_unique_pair = (left < right) | (side[left] != 0)
    is_new = is_unique_pair & (
        (clique[left] != clique[right]) | (clique[left] == _NO_CLIQUE)
    )
    left, right = left[is_new], right[is_new]
    if len(left):
        # Deduplicate across hash tables: count a pair only in the first table where it collides.
        has_edge = np.zeros(len(vectors), bool)
        has_edge[left] = has_edge[right] = True
        compact_index = np.cumsum(has_edge) - 1
        for prev_buckets in bucket_fn(
            vectors[has_edge], range(tile["table_no"][0].as_py())
        ).T:
            no_collision = (
                prev_buckets[compact_index[left]] != prev_buckets[compact_index[right]]
            )
            left = left[no_collision]
            right = right[no_collision]
            if not len(left):
                break
    if len(left):
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(nodes), np.int64)
        np.add.at(
            degrees,
            np.concatenate([left, right]),
            copies[np.concatenate([right, left])],
        )
        roots = nodes[label_local_components(left, right, len(nodes))]
        yield pa.record_batch({"node": nodes, "root": roots, "links": degrees}).filter(
            degrees > 0
        )


def _find_lsh_edges(
    index: _LshIndex, tables: range, min_cosine: float, block_size: int
) -> DataFrame:
    """Run one pass and materialize ``node``, ``root`` and ``links`` for pairs first found in it."""
    hashing = index.hashing

    def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_fn = hashing.bucket_function()
        tiles = (
            tile for tile in group_sorted_batches(batches, "tile") if len(tile) > 1
        )
        edges = (
            batch
            for tile in tiles
            for batch in _find_tile_edges(tile, min_cosine, bucket_fn)
        )
        return coalesce_batches(edges, _ROWS_PER_BATCH)

    with scratch_scope() as scratch:
        tiles = _assign_tiles(index.entries(tables), block_size)
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
        edges = sorted_tiles.mapInArrow(
            verify_tiles, "node long, root long, links long"
        )
        return scratch.result(edges, "vector-links")


def _find_clique_edges(index: _LshIndex) -> DataFrame:
    """Return ``node``, ``root`` and ``links`` for the pairs within each clique."""
    members = index.nodes.filter(f"clique <> {_NO_CLIQUE}").select(
        "node", "copies", "clique"
    )
    # There are fewer cliques than sampled vectors, so the totals are always safe to broadcast.
    totals = aggregate(
        members, ["clique"], {"root": "min(node)", "size": "sum(copies)"}
    )
    with_totals = members.join(totals.hint("broadcast"), "clique")
    return with_totals.selectExpr("node", "root", "size - copies AS links")


def cluster_embeddings(
    vectors: DataFrame,
    least_cosine: float = MIN_COSINE,
    recall: float = TARGET_RECALL,
    block_size: int = BLOCK_SIZE,
    seed: int = SEED,
    pass_bytes: int = BYTES_PER_PASS,
) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has ``vec_id`` and ``embedding`` columns. Two vectors match if their cosine
    similarity, in double precision, is at least ``least_cosine``. There are no false positives. A
    pair exactly at the threshold is found with probability ``recall`` regardless of input size, and
    more similar pairs with higher probability. ``component_id`` is the smallest ID in the connected
    component, and that vector is marked ``kept``. ``block_size`` and ``pass_bytes`` only affect
    performance.

    Vectors that are null, empty, all zeros, or contain a null or non-finite element never match,
    nor do vectors of different dimensions. Duplicate rows count as one vector and produce one
    output row. Rows with a null ID are dropped.
    """
    if not (0 < least_cosine < 1 and 0 < recall < 1):
        raise ValueError("least_cosine and recall must lie strictly between 0 and 1.")
    key_exprs = (
        f"IF(usable, xxhash64('{name}', embedding), NULL) AS {name}"
        for name in _VECTOR_KEY_COLUMNS
    )
    keyed = (
        vectors.filter("vec_id IS NOT NULL")
        .selectExpr(
            "CAST(vec_id AS BIGINT) AS vec_id",
            "embedding",
            f"{_IS_VALID_EMBEDDING} AS usable",
        )
        .selectExpr("*", *key_exprs)
    )
    with eager_shuffle_cleanup(vectors.sparkSession), scratch_scope() as scratch:
        ids = materialize(
            keyed.select("vec_id", *_VECTOR_KEY_COLUMNS).distinct(), "vector-ids"
        )
        exact_groups = aggregate(
            ids, _VECTOR_KEY_COLUMNS, {"node": "min(vec_id)", "copies": "count(*)"}
        )
        exact_groups = materialize(exact_groups.dropna(), "vector-classes")
        distinct = (
            keyed.filter("usable")
            .select(*_VECTOR_KEY_COLUMNS, "embedding")
            .dropDuplicates(_VECTOR_KEY_COLUMNS)
        )
        nodes = distinct.join(exact_groups, list(_VECTOR_KEY_COLUMNS)).drop(
            *_VECTOR_KEY_COLUMNS
        )

        index = _build_index(nodes, least_cosine, recall, seed)
        passes = index.passes(pass_bytes)
        lsh_edges = [
            _find_lsh_edges(index, tables, least_cosine, block_size)
            for tables in passes
        ]
        edges = union_all([_find_clique_edges(index), *lsh_edges])
        clusters_by_key = (
            exact_groups.join(
                aggregate(edges, ["node"], {"links": "sum(links)"}), "node", "left"
            )
            .join(connected_components(edges.select("node", "root")), "node", "left")
            .selectExpr(
                *_VECTOR_KEY_COLUMNS,
                "copies - 1 + coalesce(links, 0) AS links",
                "coalesce(component_id, node) AS smallest",
            )
        )
        result = join_lookup_salted(
            ids, clusters_by_key, _VECTOR_KEY_COLUMNS, spread_by="vec_id"
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(smallest, vec_id) AS component_id",
            "coalesce(smallest = vec_id, true) AS kept",
        )
        return scratch.result(result, "vector-components")
