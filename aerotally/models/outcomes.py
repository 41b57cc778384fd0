"""Predict flight outcomes with models trained on earlier years.

Records with identical features are first aggregated into one weighted example. The flights are
therefore read once for training, and all fitting runs on a table the size of the flight schedule.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.clock import MINUTES_PER_HOUR, minute_of_day
from aerotally.functions.delays import LATE_THRESHOLD_MINUTES
from aerotally.functions.routes import DIRECTED_ROUTE_COLUMNS
from aerotally.models.effects import fit_effects, identity_link, logit_link, predict
from aerotally.models.robust import fit_robust_regression
from aerotally.schema import FLIGHT_KEY
from aerotally.workspace import materialize, materialize_with_metrics

FIRST_SCORED_YEAR = 2016

# Numeric features of the delay model. Non-positive values are treated as missing.
_NUMERIC_FEATURES = ("taxi_out", "scheduled_time", "distance")


def predict_late_arrival(
    flights: DataFrame, from_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the probability that an operated flight arrives late, from schedule features only."""
    arrivals = flights.where("cancelled = 0 AND arrival_delay IS NOT NULL")
    labelled = arrivals.withColumn(
        "late", F.expr(f"arrival_delay >= {LATE_THRESHOLD_MINUTES}")
    )
    return _predict_probability("late", labelled, from_year)


def predict_cancellation(
    flights: DataFrame, from_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the probability that a flight is cancelled, from schedule features only.

    The minority class is not upweighted, so the probabilities stay calibrated.
    """
    return _predict_probability(
        "cancelled", flights.where("cancelled IN (0, 1)"), from_year
    )


def predict_arrival_delay(
    flights: DataFrame, from_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the arrival delay at take-off as the departure delay plus a learned change.

    The change is linear in taxi time, scheduled time and distance, with effects for the carrier and
    both airports. Missing numeric features are imputed with the median. Outliers stay in the
    training data; a robust loss gives data entry errors negligible weight.
    """
    numeric_features = {
        name: F.expr(f"IF({name} > 0, double({name}), NULL)")
        for name in _NUMERIC_FEATURES
    }
    operated = flights.where("cancelled = 0").dropna(
        subset=["departure_delay", "arrival_delay"]
    )
    train_df, scoring_df = _split_by_year(
        operated.withColumns(numeric_features), from_year
    )

    delay_change = F.expr("double(arrival_delay) - departure_delay AS change")
    grouped = train_df.groupBy(
        "airline", *DIRECTED_ROUTE_COLUMNS, *_NUMERIC_FEATURES, delay_change
    )
    examples = materialize(grouped.agg(F.expr("count(*) AS records")))
    regression = fit_robust_regression(examples, _NUMERIC_FEATURES, "change", "records")
    weighted = examples.withColumns(
        {
            "score": regression.value,
            "records": regression.weight,
            "observed": regression.weight * F.col("change"),
        }
    )

    link = identity_link()
    fitted_stages = fit_effects(weighted, [["airline"], DIRECTED_ROUTE_COLUMNS], link)
    return predict(
        scoring_df.withColumn("score", regression.value), fitted_stages, link
    ).selectExpr(
        *FLIGHT_KEY,
        "departure_delay",
        "arrival_delay",
        "departure_delay + prediction AS predicted_delay",
    )


def _predict_probability(
    label_col: str, flights: DataFrame, from_year: int
) -> DataFrame:
    # Use four seasons rather than twelve months, which would mostly overfit to past storms.
    time_features = {
        "hour": F.floor(minute_of_day() / MINUTES_PER_HOUR).cast("string"),
        "weekday": F.expr("string(day_of_week)"),
        "season": F.expr("IF(month BETWEEN 1 AND 12, string(month % 12 DIV 3), NULL)"),
    }
    train_df, scoring_df = _split_by_year(flights.withColumns(time_features), from_year)
    examples, class_counts = materialize_with_metrics(
        _aggregate_training_examples(
            train_df,
            ["airline", *time_features, *DIRECTED_ROUTE_COLUMNS],
            f"int({label_col})",
        ),
        events="coalesce(sum(observed), 0)",
        others="coalesce(sum(records - observed), 0)",
    )
    # Add-one smoothing keeps the odds finite if the training data is empty or has only one class.
    base_odds = (class_counts["events"] + 1) / (class_counts["others"] + 1)
    intercept = F.lit(math.log(base_odds))
    link = logit_link(base_odds)

    stages = [["airline", *time_features], DIRECTED_ROUTE_COLUMNS]
    fitted_stages = fit_effects(examples.withColumn("score", intercept), stages, link)
    return predict(
        scoring_df.withColumn("score", intercept), fitted_stages, link
    ).selectExpr(*FLIGHT_KEY, label_col, "prediction AS probability")


def _split_by_year(flights: DataFrame, from_year: int) -> tuple[DataFrame, DataFrame]:
    return flights.where(f"year < {from_year:d}"), flights.where(
        f"year >= {from_year:d}"
    )


def _aggregate_training_examples(
    train_df: DataFrame, features: list[str], label_expr: str
) -> DataFrame:
    return train_df.groupBy(*features).agg(
        F.expr("count(*) AS records"), F.expr(f"sum({label_expr}) AS observed")
    )
