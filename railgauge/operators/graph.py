"""Connected components and PageRank over edge tables."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.functions.basics import total
from railgauge.operators.joins import salted_lookup_join
from railgauge.operators.reshape import union_by_name
from railgauge.session import materialize

_STEPS_PER_CHECKPOINT = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the edges ``(source, target)``, where ``root`` is the component's minimum node.

    Roots and isolated nodes are omitted. This alternates the small-star and large-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): long chains shrink
    geometrically and the number of edges never grows.
    """
    links = materialize(_orient_edges(edges, "source", "target"))
    while not _is_star_forest(links):
        # Small star: connect each node and its smaller neighbours to their minimum.
        small_star = salted_lookup_join(
            links, _min_neighbours(links), "node", spread_by="root"
        )
        small_star = small_star.select(
            F.explode(F.array("node", "root")).alias("member"), "lowest"
        )
        links = materialize(_orient_edges(small_star, "member", "lowest"))
        # Large star: reconnect each node's larger neighbours to its minimum neighbour.
        min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
        large_star = salted_lookup_join(links, min_neighbours, "root", spread_by="node")
        links = materialize(
            large_star.select(
                "node", F.coalesce("lowest", "root").alias("root")
            ).distinct()
        )
    return links


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return ``(node, score)`` for distinct ``nodes`` and distinct edges ``(source, target, weight)``.

    Dangling nodes teleport uniformly. Scores sum to 1, with a total error of at most ``tolerance``.

    A score is proportional to the expected number of visits between teleports. Each node tracks its accumulated
    visits and a residual still to be propagated along its edges. Residuals are propagated for several steps per
    checkpoint, and iteration stops once the total residual is small enough to meet the tolerance.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = salted_lookup_join(edges, out_weights, "source", spread_by="target")
    transitions = materialize(
        transitions.selectExpr(
            "source AS node", "target", f"{damping}D * weight / outflow AS step"
        )
    )
    state = materialize(
        nodes.select("node", F.lit(0.0).alias("visits"), F.lit(1.0).alias("r0"))
    )
    total_residual = num_nodes = state.count()
    while total_residual > tolerance * (1 - damping) * num_nodes / 2:
        propagated = state
        for depth in range(1, _STEPS_PER_CHECKPOINT + 1):
            contributions = [f"r{n} * step AS r{n + 1}" for n in range(depth)]
            combined = union_by_name(
                state,
                propagated.join(transitions, "node").selectExpr(
                    "target AS node", *contributions
                ),
            )
            propagated = combined.groupBy("node").agg(
                *[total(name).alias(name) for name in combined.columns[1:]]
            )
        state, total_residual = _apply_residuals(materialize(propagated))
    return state.select(
        "node", (F.col("visits") / state.agg(F.sum("visits")).first()[0]).alias("score")
    )


def _apply_residuals(df: DataFrame) -> tuple[DataFrame, float]:
    """Add the per-step residuals ``r0, r1, ...`` to ``visits`` and return the new state and its total residual.

    Unit weights are equivalent to power iteration. Least-squares weights usually leave a much smaller residual,
    especially on cycles, and are used whenever their residual is smaller.
    """
    steps = range(_STEPS_PER_CHECKPOINT)
    deltas = [f"(r{n} - r{n + 1})" for n in steps]
    dot_products = df.selectExpr(
        *[f"sum({a} * {b})" for a in deltas for b in (*deltas, "r0")]
    ).first()
    dot_products = np.reshape(dot_products, (len(steps), -1))
    candidates = (
        np.ones(len(steps)),
        np.linalg.lstsq(dot_products[:, :-1], dot_products[:, -1], rcond=None)[0],
    )

    def weighted_sum(weights: np.ndarray, terms: list[str]) -> str:
        return " + ".join(
            f"{weight:.17e}D * {term}" for weight, term in zip(weights, terms)
        )

    norms = df.selectExpr(
        *[f"sum(abs(r0 - ({weighted_sum(weights, deltas)})))" for weights in candidates]
    ).first()
    best = candidates[np.argmin(norms)]
    visits = weighted_sum(best, [f"r{n}" for n in steps])
    return df.selectExpr(
        "node",
        f"visits + {visits} AS visits",
        f"r0 - ({weighted_sum(best, deltas)}) AS r0",
    ), min(norms)


def _orient_edges(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``root``, dropping duplicates and self-loops."""
    oriented = edges.select(
        F.greatest(source_col, target_col).alias("node"),
        F.least(source_col, target_col).alias("root"),
    )
    return oriented.filter("node != root").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    degrees = endpoints.groupBy("member").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter("points AND links > 1").isEmpty()
