"""Stagewise additive model of categorical effects.

Each stage compares observed and expected outcomes for every level of its factors, and adjusts the
current score by the difference. This takes one aggregation per stage and no iterative solver, and
the effects stay in a DataFrame regardless of cardinality. Effects for rare levels are shrunk
towards 0; null and unseen levels have no effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.aggregates import sum_counts
from aerotally.workspace import materialize

# Number of zero-effect pseudo-observations (or pseudo-events) added to each level for smoothing.
PRIOR_STRENGTH = 20

_TOTAL_COLUMNS = ["records", "observed", "expected"]


@dataclass(frozen=True)
class LinkFunction:
    """The relationship between scores and outcomes, defined by two SQL expressions."""

    # Inverse link: the expected outcome of one record given its ``score``.
    prediction: str
    # The score adjustment for a level, from its summed ``records``, ``observed`` and ``expected``.
    effect: str


def identity_link() -> LinkFunction:
    """Return the identity link, where the score equals the expected outcome."""
    return LinkFunction(
        "score", f"(observed - expected) / (records + {PRIOR_STRENGTH})"
    )


def logit_link(base_odds: float) -> LinkFunction:
    """Return the logit (log odds) link for an event whose overall odds are ``base_odds``."""
    prior_events = PRIOR_STRENGTH
    prior_non_events = f"{PRIOR_STRENGTH / base_odds!r}D"
    return LinkFunction(
        "1 / (1 + exp(-score))",
        f"""ln((observed + {prior_events}) / (expected + {prior_events}))
            - ln((records - observed + {prior_non_events}) / (records - expected + {prior_non_events}))""",
    )


@dataclass(frozen=True)
class StageEffects:
    """One stage's fitted effects, as a table of ``factor``, ``level`` and ``effect``."""

    factors: Sequence[str]
    table: DataFrame

    def add_to_score(self, df: DataFrame) -> DataFrame:
        """Add the effects of each row's levels to its ``score``."""
        for factor in self.factors:
            levels = self.table.where(f"factor = '{factor}'")
            df = (
                df.join(
                    levels.selectExpr(f"level AS {factor}", "effect"), factor, "left"
                )
                .withColumn("score", F.expr("score + coalesce(effect, 0)"))
                .drop("effect")
            )
        return df


def fit_effects(
    examples: DataFrame, stages: Sequence[Sequence[str]], link: LinkFunction
) -> list[StageEffects]:
    """Fit the stages sequentially. Correlated factors should go in separate stages.

    ``examples`` must contain the factors as strings, a ``records`` count, the summed outcome as
    ``observed``, and an initial ``score``.
    """
    fitted_stages = []
    for factors in stages:
        with_expected = examples.withColumn(
            "expected", F.expr(f"records * ({link.prediction})")
        )
        levels = with_expected.unpivot(_TOTAL_COLUMNS, list(factors), "factor", "level")
        totals = sum_counts(levels, ["factor", "level"], _TOTAL_COLUMNS)
        effects = materialize(
            totals.selectExpr("factor", "level", f"{link.effect} AS effect")
        )
        fitted_stages.append(StageEffects(factors, effects))
        examples = fitted_stages[-1].add_to_score(examples)
    return fitted_stages


def predict(
    df: DataFrame, fitted_stages: Sequence[StageEffects], link: LinkFunction
) -> DataFrame:
    """Add a ``prediction`` column. ``df`` must contain the factors and an initial ``score``."""
    for stage in fitted_stages:
        df = stage.add_to_score(df)
    return df.withColumn("prediction", F.expr(link.prediction))
