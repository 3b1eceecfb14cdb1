"""Near-duplicate vector detection: cross-polytope LSH candidates, verified by cosine similarity.

Identical vectors are deduplicated before the search. Bucket keys are shuffled first, and vectors
are joined only to buckets with collisions. Links are counted in each task, never materialized.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from edgelog.llm.buckets import Pairs, assign_tiles, compare_tiles, union_sets
from edgelog.llm.cross_polytope import (
    VECTOR_BATCH_SIZE,
    CrossPolytope,
    CollisionDeduplicator,
)
from edgelog.operators.graphs import connected_components
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.storage.scratch import Scratch, materialize

SHARD_ROWS = 256
# Only this many of the largest hot buckets use the clique optimization; the rest are fully tiled.
MAX_CLIQUES = 256
_IS_VALID_VECTOR = """forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
             AND exists(vector, x -> x != 0)"""


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.99,
    probes: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. A pair at
    the threshold is found with probability ``recall`` at any table size, and closer pairs with
    higher probability. A component is labelled by its smallest id, and rows with that id are kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Duplicate rows are linked to each other and all returned.
    A component's id is null only if all of its rows have null ids. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < probes <= 64):
        raise ValueError("need 0 < threshold <= 1, 0 < recall < 1 and 1 to 64 probes")
    # Single-precision vectors are shuffled as is and upcast to double inside the tasks.
    ((_, dtype),) = embeddings.select(vector_column).dtypes
    vector = col(vector_column).cast(
        dtype if dtype == "array<float>" else "array<double>"
    )
    digest = f"IF({_IS_VALID_VECTOR}, struct(xxhash64(vector) AS a, xxhash64(1, vector) AS b), NULL)"
    rows = embeddings.select(col(id_column).alias("id"), vector.alias("vector"))
    rows = rows.withColumn("digest", expr(digest))
    with Scratch(embeddings.sparkSession) as scratch:
        distinct_vectors = (
            rows.filter("digest IS NOT NULL")
            .groupBy("digest", "vector")
            .agg(count("*").alias("copies"), F.min("id").alias("id"))
            .withColumn("node", monotonically_increasing_id())
        )
        nodes, metrics = scratch.save_and_measure(
            distinct_vectors,
            size=count("*"),
            dimensions=expr("coalesce(max(size(vector)), 1)"),
        )
        lsh = CrossPolytope.tuned(
            **metrics, threshold=threshold, recall=recall, probes=probes, seed=seed
        )
        links = scratch.save(_build_edges(nodes, lsh, threshold, scratch))
        edges = links.selectExpr("node AS src", "root AS dst")
        components = connected_components(nodes, edges, named_by="id")
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        clustered = nodes.join(components.hint("merge"), "node")
        clustered = clustered.join(link_counts.hint("merge"), "node", "left")
        columns = ("digest", "component", "copies - 1 + coalesce(links, 0) AS links")
        clustered = materialize(clustered.selectExpr(*columns))
    component = coalesce("component", "id")
    return join_lookups(
        rows.drop("vector"), Lookup(clustered, "digest"), spread_by=["id"]
    ).select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _build_edges(
    nodes: DataFrame, lsh: CrossPolytope, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return edges from ``node`` to ``root``, each with a partial count of the node's ``links``."""

    def compute_bucket_keys(vectors: np.ndarray) -> pa.Array:
        keys = lsh.buckets(vectors)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys[0].size, keys.ravel()
        )

    keys = _map_vectors(compute_bucket_keys, lsh.width, "array<bigint>")
    nodes = scratch.save(
        nodes.select("node", "digest", "copies", "vector", keys.alias("keys"))
    )
    nodes = _with_cliques(nodes, lsh.width, threshold, scratch)
    entries = nodes.selectExpr("node", "clique", "posexplode(keys) AS (probe, bucket)")
    entries = entries.withColumn("home", col("probe") % lsh.probes == 0).drop("probe")
    tiles = scratch.save(assign_tiles(entries, scratch, SHARD_ROWS))
    vector_lookup = Lookup(nodes.select("node", "copies", "vector"), "node", "inner")
    verified = compare_tiles(
        join_lookups(tiles, vector_lookup, spread_by=["bucket", "high_shard"]),
        lambda rows, pairs: _verify_candidate_pairs(rows, pairs, lsh, threshold),
        "node bigint, root bigint, links bigint",
    )
    members = nodes.filter("clique IS NOT NULL")
    cliques = members.groupBy("clique").agg(
        expr("min(node) root"), expr("sum(copies) total")
    )
    members = members.join(broadcast(cliques), "clique")
    return verified.union(members.selectExpr("node", "root", "total - copies AS links"))


def _with_cliques(
    nodes: DataFrame, width: int, threshold: float, scratch: Scratch
) -> DataFrame:
    """Assign a ``clique`` to nodes within half the threshold angle of a hot bucket's centre.

    Any two members match by the triangle inequality, so large near-duplicate sets take linear time.
    """
    home_buckets = nodes.groupBy(col("keys")[0]).agg(
        expr("count(*) n"), expr("min(digest.a) a")
    )
    hot_buckets = (
        home_buckets.filter(col("n") > SHARD_ROWS // 2)
        .orderBy(desc("n"), "a")
        .take(MAX_CLIQUES)
    )
    if not hot_buckets:
        return nodes.withColumn("clique", lit(None).cast("bigint"))
    centre_nodes = nodes.filter(
        col("digest.a").isin([bucket["a"] for bucket in hot_buckets])
    )
    by_digest = dict(centre_nodes.select("digest.a", "vector").collect())
    centres = _to_scaled_matrix(
        pa.array([by_digest[bucket["a"]] for bucket in hot_buckets]), width
    )
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def find_first_matching_centre(vectors: np.ndarray) -> pa.Array:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        in_range = vectors @ centres.T >= half_angle_cosine * norms
        return pa.array(in_range.argmax(axis=1), mask=~in_range.any(axis=1))

    centre_index = _map_vectors(find_first_matching_centre, width, "bigint")
    return scratch.save(
        nodes.withColumn("clique", centre_index + size("vector") * MAX_CLIQUES)
    )


def _verify_candidate_pairs(
    rows: pa.RecordBatch, pairs: Pairs, lsh: CrossPolytope, threshold: float
) -> dict:
    """Count the pairs that reach the threshold, each only in the first bucket where it collides."""
    nodes, copies, buckets, is_home, cliques = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("node", "copies", "bucket", "home", "clique")
    )
    vectors = _to_scaled_matrix(rows["vector"], lsh.width)
    sizes = np.diff(rows["vector"].offsets)
    norms = np.linalg.norm(vectors, axis=1)
    deduplicator = CollisionDeduplicator(lsh, vectors)
    roots = np.arange(len(rows))
    links = np.zeros(len(rows), np.int64)
    for left, right in pairs:
        # A null clique becomes NaN, which compares unequal even to itself.
        is_candidate = (is_home[left] | is_home[right]) & (
            cliques[left] != cliques[right]
        )
        is_candidate &= sizes[left] == sizes[right]
        left = left[is_candidate]
        right = right[is_candidate]
        dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_similar = dot_products / (norms[left] * norms[right]) >= threshold
        left, right = left[is_similar], right[is_similar]
        is_first_collision = deduplicator.first(left, right) == buckets[left]
        left = left[is_first_collision]
        right = right[is_first_collision]
        links[left] += copies[right]
        links[right] += copies[left]
        union_sets(roots, left, right)
    has_links = links > 0
    return {
        "node": nodes[has_links],
        "root": nodes[roots[has_links]],
        "links": links[has_links],
    }


def _map_vectors(
    func: Callable[[np.ndarray], pa.Array], width: int, kind: str
) -> Column:
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), VECTOR_BATCH_SIZE):
                yield func(
                    _to_scaled_matrix(batch.slice(start, VECTOR_BATCH_SIZE), width)
                )

    return arrow_udf(map_batches, kind)("vector")


def _to_scaled_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Build a zero-padded matrix, scaling each row by a power of two so squares stay in range."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(vectors.offsets)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
