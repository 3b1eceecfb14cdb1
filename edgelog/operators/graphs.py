"""Iterative graph algorithms over edges with the columns ``src`` and ``dst``.

All use message passing: join each node's state to its outgoing edges, then aggregate by
destination. Several iterations run as one job, whose result is checkpointed to shared storage;
this truncates lineage and limits recomputation after an executor failure to one job. Edges of
high-degree nodes are salted to mitigate skew.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from edgelog.operators.joins import (
    Lookup,
    get_broadcast_threshold,
    find_hot_keys,
    fits_broadcast,
    join_lookups,
    salted_join,
)
from edgelog.storage.scratch import Scratch, materialize

STEPS_PER_JOB = 6
# Broadcast size of one node's state: its ID, label and step.
STATE_BYTES = 32


class _Graph:
    """Checkpointed edges, plus a self-loop per node that carries its state between iterations."""

    def __init__(self, scratch: Scratch, edges: DataFrame, nodes: DataFrame):
        self_loops = nodes.withColumns(
            {"src": col("node"), "dst": col("node"), "loop": lit(True)}
        )
        edges = scratch.save(
            edges.unionByName(self_loops.drop("node"), allowMissingColumns=True)
        )
        self.nodes = edges.filter("loop").selectExpr("src AS node")
        if fits_broadcast(edges):
            self._edges, self._hubs = broadcast(edges), []
        else:
            self._edges = edges
            self._hubs = find_hot_keys(edges, ["src"])["src"]

    def send(self, state: DataFrame) -> DataFrame:
        """Emit a message per outgoing edge of the nodes in ``state``; ``node`` is the receiver."""
        state_lookup = Lookup(state.withColumnRenamed("node", "src"), "src", "inner")
        messages = salted_join(self._edges, state_lookup, self._hubs, spread_by=["dst"])
        return messages.withColumnRenamed("dst", "node")


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, preserving any other columns."""
    other_columns = [column for column in edges.columns if column not in ("src", "dst")]
    both_directions = "array(struct(src, dst), struct(dst AS src, src AS dst))"
    return edges.selectExpr(f"inline({both_directions})", *other_columns)


def join_node_attribute(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Inner-join ``nodes`` to both endpoints, adding ``column`` as ``src_*`` and ``dst_*``."""
    endpoint_lookups = [
        Lookup(
            nodes.selectExpr(f"node AS {end}", f"{column} AS {end}_{column}"),
            end,
            "inner",
        )
        for end in ("src", "dst")
    ]
    return join_lookups(edges, *endpoint_lookups, spread_by=["src", "dst"])


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each node's PageRank ``score`` by edge ``weight``, within a relative ``tolerance``.

    Dangling-node and teleport mass is redistributed uniformly. Scores are scaled so that this
    contribution is 1 per node. If no score then changes by more than e in an iteration, the
    relative error is at most e; normalising the scores to sum to 1 can double that bound.
    """
    with Scratch(edges.sparkSession) as scratch:
        endpoints = edges.selectExpr(
            "stack(2, src, double(weight), dst, 0D) AS (node, out)"
        )
        nodes, metrics = scratch.save_and_measure(
            endpoints.groupBy("node").agg(F.sum("out").alias("out")),
            mass=F.count("*"),
            stuck=expr("count_if(out = 0)"),
        )
        num_nodes, scores = metrics["mass"], nodes.selectExpr("node", "1D AS score")
        if not num_nodes:
            return materialize(scores)
        out_weights = Lookup(nodes.withColumnRenamed("node", "src"), "src", "inner")
        edges = join_lookups(edges, out_weights, spread_by=["dst"])
        graph = _Graph(
            scratch, edges.selectExpr("src", "dst", "weight / out AS share"), nodes
        )
        update_exprs = [
            expr(f"1 + {damping}D * coalesce(sum(score * share), 0) AS score"),
            _get_self_loop_value("score").alias("before"),
            _get_self_loop_value("out = 0").alias("dead_end"),
        ]
        while metrics.get("moved", 1) > tolerance / (2 + tolerance):
            base_score = (
                (1 - damping) * metrics["mass"] + damping * metrics["stuck"]
            ) / num_nodes
            scores = scores.selectExpr("node", f"score / {base_score}D AS score")
            for _ in range(STEPS_PER_JOB):
                scores = graph.send(scores).groupBy("node").agg(*update_exprs)
            scores, metrics = scratch.save_and_measure(
                scores,
                mass=F.sum("score"),
                stuck=expr("sum(IF(dead_end, score, 0))"),
                moved=expr("max(abs(score - before))"),
            )
        return materialize(
            scores.selectExpr("node", f"score / {metrics['mass']}D AS score")
        )


def compute_hop_distances(edges: DataFrame, source: object) -> DataFrame:
    """Return each node's breadth-first search ``depth`` from ``source``, or null if unreachable."""
    with Scratch(edges.sparkSession) as scratch:
        graph = _Graph(scratch, edges.select("src", "dst"), get_nodes(edges))
        depths = graph.nodes.withColumn("depth", when(col("node") == source, 0))
        min_depth = expr("min(IF(loop, depth, depth + 1)) AS depth")
        for frontier_depth in count(0, STEPS_PER_JOB):
            frontier = depths.filter(col("depth") == frontier_depth)
            for _ in range(STEPS_PER_JOB):
                frontier = graph.send(frontier).groupBy("node").agg(min_depth)
            depths, metrics = scratch.save_and_measure(
                depths.union(frontier)
                .groupBy("node")
                .agg(F.min("depth").alias("depth")),
                deepest=F.max("depth"),
            )
            if metrics["deepest"] != frontier_depth + STEPS_PER_JOB:
                return materialize(depths)


def connected_components(
    nodes: DataFrame, edges: DataFrame, named_by: str = "node"
) -> DataFrame:
    """Return each bigint ``node`` with its ``component`` and the component's ``size``.

    A component's ID is the minimum of the ``named_by`` column over its nodes. Each round assigns
    new pseudorandom labels, propagates the minimum label for a few hops, and contracts nodes with
    the same label. Even a long chain therefore needs only a logarithmic number of rounds.
    ``xxhash64`` is injective on bigints, so labels never collide.
    """
    with Scratch(edges.sparkSession) as scratch:
        members = nodes.selectExpr("node", f"{named_by} AS value", "node AS name")
        while True:
            hashed = edges.filter("src != dst").selectExpr(
                "xxhash64(src) src", "xxhash64(dst) dst"
            )
            edges, metrics = scratch.save_and_measure(
                symmetrize_edges(hashed).distinct(), left=F.count("*")
            )
            if not metrics["left"]:
                break
            graph = _Graph(scratch, edges, get_nodes(edges))
            labels = graph.nodes.withColumn("smallest", col("node"))
            for _ in range(STEPS_PER_JOB):
                labels = (
                    graph.send(labels)
                    .groupBy("node")
                    .agg(expr("min(smallest) smallest"))
                )
            labels = scratch.save(labels)
            edges = join_node_attribute(edges, labels, "smallest")
            edges = edges.selectExpr("src_smallest AS src", "dst_smallest AS dst")
            members = join_lookups(
                members.withColumn("name", xxhash64("name")),
                Lookup(labels.withColumnRenamed("node", "name"), "name"),
                spread_by=["node"],
            )
            members = members.selectExpr(
                "node", "value", "coalesce(smallest, name) AS name"
            )
            members = scratch.save(members)
        components = members.groupBy("name").agg(
            F.min("value").alias("component"), F.count("*").alias("size")
        )
        labelled = join_lookups(members, Lookup(components, "name"), spread_by=["node"])
        return materialize(labelled.drop("name", "value"))


def label_propagation(edges: DataFrame, update_fraction: float = 0.7) -> DataFrame:
    """Assign each node a community ``label`` by label propagation over edges with a ``weight``.

    Each node adopts the label with the highest total weight among its neighbours, keeping its own
    on a tie, until no node has a strictly better one. Only ``update_fraction`` of the nodes update
    per iteration, because fully synchronous updates can oscillate forever. Node selection and
    other tie-breaking are hash-based, so the result is deterministic.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.save(edges)
        propagate = (
            _propagate_labels_full
            if fits_broadcast(symmetrize_edges(edges))
            else _propagate_labels_incremental
        )
        return materialize(propagate(scratch, edges, update_fraction))


def _propagate_labels_full(
    scratch: Scratch, edges: DataFrame, update_fraction: float
) -> DataFrame:
    """Propagate labels in batched iterations, for small graphs where job overhead dominates."""
    graph = _Graph(scratch, symmetrize_edges(edges), get_nodes(edges))
    # The step is a column rather than a literal, so all iterations reuse the same generated code.
    labels = scratch.save(
        graph.nodes.selectExpr("node", "xxhash64(node) label", "0 step")
    )
    should_update = col("unsettled") & _is_selected_for_update("node", update_fraction)
    next_label = (
        when(should_update, col("heaviest")).otherwise(col("own")).alias("label")
    )
    while True:
        for _ in range(STEPS_PER_JOB):
            votes = _aggregate_label_votes(
                graph.send(labels.selectExpr("node", "label", "step + 1 AS step"))
            )
            labels = votes.select("node", "step", next_label, "unsettled")
        labels, metrics = scratch.save_and_measure(
            labels, unsettled=count_if("unsettled")
        )
        if not metrics["unsettled"]:
            return labels.select("node", "label")


def _propagate_labels_incremental(
    scratch: Scratch, edges: DataFrame, update_fraction: float
) -> DataFrame:
    """Compute the same labels as ``_propagate_labels_full`` on a large graph, using numeric IDs.

    A converged node stays converged until a neighbour's label changes. Once the active nodes fit
    in a broadcast, each iteration therefore shuffles only their incoming edges.
    """
    degrees = (
        symmetrize_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(F.count("*").alias("degree"))
    )
    nodes = scratch.save(degrees.withColumn("number", monotonically_increasing_id()))
    edges = join_node_attribute(edges, nodes, "number")
    edges = symmetrize_edges(
        edges.selectExpr("src_number AS src", "dst_number AS dst", "weight")
    )
    self_loops = nodes.selectExpr("number AS src", "number AS dst", "true AS loop")
    edges = edges.unionByName(self_loops, allowMissingColumns=True)
    # Cluster edges by destination so partial aggregation sums most weights before the shuffle.
    edges = scratch.save(edges.hint("rebalance", "dst").sortWithinPartitions("dst"))
    hot_key_hashes = find_hot_keys(edges, ["src"])["src"]
    num_nodes = nodes.count()
    max_broadcast_nodes = get_broadcast_threshold(edges) // STATE_BYTES
    state = nodes.selectExpr(
        "number node", "node name", "degree", "xxhash64(node) label", "1 step"
    )
    active_edges, max_active_nodes = edges, num_nodes
    while True:
        labels = state.selectExpr("node AS src", "label", "step")
        if num_nodes <= max_broadcast_nodes:
            messages = active_edges.join(broadcast(labels), "src")
        else:
            label_lookup = Lookup(labels.hint("merge"), "src", "inner")
            messages = salted_join(
                active_edges, label_lookup, hot_key_hashes, spread_by=["dst"]
            )
        updates = _aggregate_label_votes(
            messages.withColumnRenamed("dst", "node")
        ).filter("unsettled")
        updates = updates.select("node", "heaviest").hint(
            "broadcast" if max_active_nodes <= max_broadcast_nodes else "merge"
        )
        state, metrics = scratch.save_and_measure(
            state.join(updates, "node", "left")
            .withColumn(
                "moved",
                isnotnull("heaviest")
                & _is_selected_for_update("name", update_fraction),
            )
            .selectExpr(
                "node",
                "name",
                "degree",
                "IF(moved, heaviest, label) AS label",
                "step + 1 AS step",
                "heaviest IS NOT NULL AS unsettled",
                "moved",
            ),
            reach=expr("count_if(unsettled) + sum(IF(moved, degree, 0))"),
        )
        if not metrics["reach"]:
            return state.selectExpr("name AS node", "label")
        active_edges = edges
        max_active_nodes = min(num_nodes, metrics["reach"])
        if max_active_nodes <= max_broadcast_nodes:
            unconverged = broadcast(
                state.filter("unsettled").selectExpr("node AS src", "moved")
            )
            active_nodes = (
                edges.join(unconverged, "src").filter("moved OR loop").select("dst")
            )
            active_nodes = (
                active_nodes
                if metrics["reach"] <= max_broadcast_nodes
                else active_nodes.distinct()
            )
            active_edges = edges.join(broadcast(active_nodes), "dst", "semi")


def _aggregate_label_votes(messages: DataFrame) -> DataFrame:
    """Return each node's current (``own``) and highest-weight (``heaviest``) label.

    ``unsettled`` is true when the highest weight strictly exceeds that of the current label.
    """
    return (
        messages.groupBy("node", "step", "label")
        .agg(expr("coalesce(sum(weight), 0) AS weight"), expr("max(loop) AS loop"))
        .groupBy("node", "step")
        .agg(
            _get_self_loop_value("label").alias("own"),
            expr("max_by(label, struct(weight, xxhash64(label, step))) AS heaviest"),
            (F.max("weight") > _get_self_loop_value("weight")).alias("unsettled"),
        )
    )


def _is_selected_for_update(node_column: str, update_fraction: float) -> Column:
    return expr(f"pmod(xxhash64({node_column}, step), 1000) < {update_fraction * 1000}")


def _get_self_loop_value(column: str) -> Column:
    """Return an aggregate that extracts ``column`` from a node's self-loop message."""
    return expr(f"max(IF(loop, {column}, NULL))")
