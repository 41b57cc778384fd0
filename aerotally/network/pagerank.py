"""Weighted PageRank of the airports.

Teleportation and dangling nodes (airports without departures) both distribute score uniformly, so
the scores are proportional to the solution of ``x = 1 + damping * inflow(x)``, which needs no
global sum per step. If one step changes no value by more than ``e``, every value has a relative
error of at most ``e``. This gives a convergence criterion with a guaranteed error bound.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.network.links import build_directed_edges
from aerotally.workspace import materialize, materialize_with_metrics, release

STEPS_PER_CYCLE = 6

_STEP_DELTAS = [f"(x{step + 1} - x{step})" for step in range(STEPS_PER_CYCLE)]
_LAST_STEP_COLUMN = f"x{STEPS_PER_CYCLE}"


def airport_pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute PageRank scores that sum to 1, each with a relative error within ``tolerance``."""
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance above 0")
    transitions = materialize(
        _build_transitions(build_directed_edges(flights), damping)
    )
    airports = transitions.where("source = target").selectExpr(
        "source AS node", "departures"
    )

    start_ranks = ranks = airports.selectExpr("node", f"{1 / (1 - damping)!r}D AS x0")
    extrapolate, change_bound = True, float("inf")
    while True:
        prev_ranks = ranks
        ranks, metrics = _run_iteration_cycle(start_ranks, transitions)
        release(prev_ranks)
        # Normalising the ranks to sum to 1 can double their relative error.
        if (metrics["largest_change"] or 0) <= tolerance / (2 + tolerance):
            break
        # Plain iteration always converges, so switch to it permanently if extrapolation is slower.
        extrapolate = extrapolate and metrics["total_change"] <= change_bound
        change_bound = metrics["total_change"] * damping**STEPS_PER_CYCLE
        estimate = (
            _build_extrapolation_expr(metrics) if extrapolate else _LAST_STEP_COLUMN
        )
        start_ranks = ranks.selectExpr("node", f"{estimate} AS x0")

    return airports.join(ranks, "node").select(
        F.col("node").alias("airport_code"),
        "departures",
        (F.col(_LAST_STEP_COLUMN) / F.lit(metrics["total"]).cast("double")).alias(
            "score"
        ),
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability as ``share``.

    Every airport also gets a self-loop with share 0, so that it is not dropped during a step when
    it has no incoming edges.
    """
    with_self_loops = edges.selectExpr(
        """stack(3, source, target, weight, source, source, 0L, target, target, 0L)
           AS (source, target, weight)"""
    ).distinct()
    return with_self_loops.withColumn(
        "departures", F.sum("weight").over(Window.partitionBy("source"))
    ).withColumn("share", F.expr(f"{damping!r}D * weight / greatest(departures, 1)"))


def _run_iteration_cycle(
    ranks: DataFrame, transitions: DataFrame
) -> tuple[DataFrame, dict]:
    """Run several steps from ``x0`` in one job, keeping the result of each as a column."""
    for step in range(STEPS_PER_CYCLE):
        prev_steps = [
            f"max(IF(source = target, x{i}, NULL)) AS x{i}" for i in range(step + 1)
        ]
        ranks = (
            transitions.join(ranks.withColumnRenamed("node", "source"), "source")
            .groupBy(F.expr("target AS node"))
            .agg(
                *map(F.expr, [*prev_steps, f"1 + sum(share * x{step}) AS x{step + 1}"])
            )
        )
    dot_products = {
        f"product_{i}_{j}": f"sum({_STEP_DELTAS[i]} * {_STEP_DELTAS[j]})"
        for i in range(STEPS_PER_CYCLE)
        for j in range(i + 1)
    }
    return materialize_with_metrics(
        ranks,
        total=f"sum({_LAST_STEP_COLUMN})",
        largest_change=f"max(abs({_STEP_DELTAS[-1]}))",
        total_change=f"sum(abs({_STEP_DELTAS[-1]}))",
        **dot_products,
    )


def _build_extrapolation_expr(metrics: dict) -> str:
    """Build the combination of a cycle's steps that minimises the residual.

    This is reduced rank extrapolation. It cancels the slow oscillation of small isolated
    components, and saves about two thirds of the steps.
    """
    steps = range(STEPS_PER_CYCLE)
    gram = [[metrics[f"product_{max(i, j)}_{min(i, j)}"] for j in steps] for i in steps]
    ridge = 1e-13 * np.trace(gram) * np.eye(STEPS_PER_CYCLE)
    weights = np.linalg.solve(gram + ridge, np.ones(STEPS_PER_CYCLE))
    weights /= weights.sum()
    return " + ".join(
        f"{weight!r}D * x{i + 1}" for i, weight in enumerate(weights.tolist())
    )
