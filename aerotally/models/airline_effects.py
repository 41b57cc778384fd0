"""Compare carriers' delays, controlling for origin airport.

Each airport's optimal effect has a closed form given its carriers' effects. Substituting it leaves
one linear equation per carrier. The system is solved with the Chronopoulos and Gear (1989) variant
of conjugate gradients, which needs one job per iteration. The solver is matrix-free: each product
takes two joins and two aggregations over the *cells*, the observed (carrier, airport) pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.workspace import materialize, materialize_with_metrics, release


def adjusted_airline_delay(
    flights: DataFrame, penalty: float = 100.0, tolerance: float = 0.02
) -> DataFrame:
    """Fit ``arrival delay = mean + carrier effect + origin effect`` by ridge regression.

    ``penalty`` is the L2 regularization weight on all effects, relative to the sum of squared
    errors. Every effect is guaranteed to be within ``tolerance`` minutes of the exact solution.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("The penalty and the tolerance must be above 0")
    cell_totals, metrics = materialize_with_metrics(
        flights.where("cancelled = 0 AND arrival_delay IS NOT NULL")
        .where("airline IS NOT NULL AND origin_airport IS NOT NULL")
        .groupBy("airline", "origin_airport")
        .agg(F.expr("count(*) AS arrivals"), F.expr("sum(arrival_delay) AS minutes")),
        mean="coalesce(sum(minutes) / sum(arrivals), 0)",
    )
    cell_totals = cell_totals.withColumn(
        "excess", F.col("minutes") - F.col("arrivals") * metrics["mean"]
    )
    airport_totals = cell_totals.groupBy("origin_airport").agg(
        (F.sum("arrivals") + float(penalty)).alias("airport_weight"),
        F.sum("excess").alias("airport_excess"),
    )
    cells = materialize(cell_totals.join(airport_totals, "origin_airport"))

    share = "arrivals / airport_weight"
    equations = cells.groupBy("airline").agg(
        F.expr("sum(arrivals) AS arrivals"),
        F.expr("sum(minutes) / sum(arrivals) AS mean_arrival_delay"),
        F.expr(f"sum(excess - {share} * airport_excess) AS residual"),
        (F.expr(f"sum(arrivals * (1 - {share}))") + penalty).alias("diagonal"),
        (F.expr(f"1 + sum({share})") * penalty).alias("row_sum"),
    )
    solution = _solve_airline_effects(equations, cells, penalty, tolerance)
    return solution.select(
        "airline", "arrivals", "mean_arrival_delay", "airline_effect"
    )


def _solve_airline_effects(
    equations: DataFrame, cells: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for ``airline_effect`` using Jacobi-preconditioned conjugate gradients.

    The matrix has non-positive off-diagonal entries and positive row sums, so the error is bounded
    by the largest ratio of an absolute ``residual`` to its row sum.
    """
    initial_values = dict.fromkeys(
        ("airline_effect", "direction", "direction_image"), F.lit(0.0)
    )
    state = materialized = equations.withColumns(initial_values)
    alpha, rho = 1.0, float("inf")
    while True:
        previous = materialized
        materialized, metrics = materialize_with_metrics(
            _with_matrix_vector_product(
                state.withColumn("guess", F.expr("residual / diagonal")), cells, penalty
            ),
            energy="sum(residual * guess)",
            curvature="sum(image * guess)",
            error="coalesce(max(abs(residual) / row_sum), 0)",
        )
        release(previous)
        if metrics["error"] <= tolerance:
            return materialized
        beta = metrics["energy"] / rho
        rho = metrics["energy"]
        alpha = rho / (metrics["curvature"] - beta * rho / alpha)
        direction = F.col("guess") + beta * F.col("direction")
        direction_matvec = F.col("image") + beta * F.col("direction_image")
        state = materialized.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "airline_effect": F.col("airline_effect") + alpha * direction,
                "residual": F.col("residual") - alpha * direction_matvec,
            }
        )


def _with_matrix_vector_product(
    state: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Set ``image`` to the product of the system matrix and the ``guess`` column."""
    airport_terms = (
        cells.join(state.select("airline", "guess"), "airline")
        .groupBy("origin_airport")
        .agg(F.expr("sum(arrivals * guess / airport_weight) AS absorbed"))
    )
    airline_corrections = (
        cells.join(airport_terms, "origin_airport")
        .groupBy("airline")
        .agg(F.expr("sum(arrivals * absorbed) AS returned"))
    )
    matvec = (F.col("arrivals") + penalty) * F.col("guess") - F.col("returned")
    return (
        state.join(airline_corrections, "airline")
        .withColumn("image", matvec)
        .drop("returned")
    )
