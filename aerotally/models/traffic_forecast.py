"""Forecast each airport's daily departures.

``departures = the airport's level * weekday factor * month factor * growth``. The last three are
fitted on the whole network, since most airports have too little data to estimate them. The level
is the airport's deseasonalised, detrended history, exponentially weighted towards recent days.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.clock import flight_date, is_valid_date
from aerotally.workspace import materialize, materialize_with_metrics

FIRST_DAY = date(2016, 1, 1)
LAST_DAY = date(2016, 3, 31)

DAYS_PER_YEAR = 365
HALF_LIFE_DAYS = DAYS_PER_YEAR

# A month with less than this share of the typical daily records is treated as incomplete, so that
# a few mistyped dates are not mistaken for months with almost no traffic.
FULL_MONTH_SHARE = 0.2

# Pseudo-counts that shrink each factor towards 1. Months and growth need stronger priors than
# weekdays, because traffic drifts for weeks at a time.
WEEKDAY_PRIOR_FLIGHTS = 500
MONTH_PRIOR_FLIGHTS = 10_000
GROWTH_PRIOR_FLIGHTS = 25_000


@dataclass(frozen=True)
class _SeasonalFactors:
    weekday_factors: list[float]
    month_factors: list[float]
    yearly_growth: float
    # Effective length of the history in average days, after weighting.
    exposure: float


def forecast_airport_traffic(
    flights: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Return the daily ``forecast`` and actual ``flights`` per airport active in the prior year.

    The model is trained on all dates strictly before ``first_day``.
    """
    daily_counts = materialize(
        flights.where("origin_airport IS NOT NULL")
        .where(is_valid_date())
        .groupBy("origin_airport", flight_date().alias("flight_date"))
        .agg(F.expr("count(*) AS flights"))
    )
    history = daily_counts.withColumn(
        "age", F.datediff(F.lit(first_day), "flight_date")
    ).where("age > 0")
    seasonality = _fit_seasonal_factors(_daily_totals(history, first_day))

    weighted_sum = F.expr(f"sum(flights * pow(0.5, age / {HALF_LIFE_DAYS}))")
    levels = (
        history.groupBy("origin_airport")
        .agg(
            (weighted_sum / seasonality.exposure).alias("level"),
            F.expr("min(age) AS idle_days"),
        )
        .where(
            F.date_sub(F.lit(first_day), "idle_days")
            >= F.add_months(F.lit(first_day), -12)
        )
    )
    weekday_factor = F.get(F.lit(seasonality.weekday_factors), F.weekday("flight_date"))
    month_factor = F.element_at(
        F.lit(seasonality.month_factors), F.month("flight_date")
    )
    years_ahead = F.datediff("flight_date", F.lit(first_day)) / DAYS_PER_YEAR
    growth = F.pow(seasonality.yearly_growth, years_ahead)
    return (
        levels.withColumn(
            "flight_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .join(daily_counts, ["origin_airport", "flight_date"], "left")
        .select(
            "origin_airport",
            "flight_date",
            F.expr("coalesce(flights, 0) AS flights"),
            (F.col("level") * weekday_factor * month_factor * growth).alias("forecast"),
        )
    )


def _daily_totals(history: DataFrame, first_day: date) -> DataFrame:
    """Return the daily ``total`` and monthly ``mean`` for each day of the months with records."""
    totals = history.groupBy("flight_date").agg(F.expr("double(sum(flights)) AS total"))
    months = totals.select(F.trunc("flight_date", "month").alias("month")).distinct()
    return (
        months.withColumn(
            "flight_date", F.explode(F.sequence("month", F.last_day("month")))
        )
        .withColumn("age", F.datediff(F.lit(first_day), "flight_date"))
        .where("age > 0")
        .join(totals, "flight_date", "left")
        .fillna({"total": 0.0})
        .withColumn("mean", F.avg("total").over(Window.partitionBy("month")))
    )


def _fit_seasonal_factors(daily_totals: DataFrame) -> _SeasonalFactors:
    """Fit the seasonal factors to the totals grouped by weekday and month of the year."""
    days, metrics = materialize_with_metrics(
        daily_totals, typical="coalesce(sum(total * mean) / sum(total), 1)"
    )
    threshold = F.lit(FULL_MONTH_SHARE * metrics["typical"])

    # Estimate growth year over year so that seasonality does not bias it.
    prev_year = days.selectExpr(f"age - {DAYS_PER_YEAR} AS age", "mean AS earlier")
    coverage = F.least("mean", "earlier", threshold) / threshold
    sums = [
        F.sum(coverage * F.greatest(mean_col, threshold))
        for mean_col in ("mean", "earlier")
    ]
    current, previous = days.join(prev_year, "age").agg(*sums).first()
    growth = ((current or 0) + GROWTH_PRIOR_FLIGHTS) / (
        (previous or 0) + GROWTH_PRIOR_FLIGHTS
    )

    scale = F.least(
        F.pow(growth, -F.col("age") / DAYS_PER_YEAR), F.col("mean") / threshold
    )
    grouped = days.groupBy(F.weekday("flight_date"), F.month("flight_date")).agg(
        F.sum("total"),
        F.sum(scale),
        F.sum(scale * F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)),
    )
    totals, scales, weights = stats = np.zeros((3, 7, 12))
    for weekday, month, *group_sums in grouped.collect():
        stats[:, weekday, month - 1] = group_sums

    def estimate_factors(baseline: np.ndarray, axis: int, prior: int) -> np.ndarray:
        expected = baseline * totals.sum() / (baseline.sum() or 1)
        return (totals.sum(axis) + prior) / (expected.sum(axis) + prior)

    weekday_factors = estimate_factors(scales, 1, WEEKDAY_PRIOR_FLIGHTS)
    month_factors = estimate_factors(
        scales * weekday_factors[:, None], 0, MONTH_PRIOR_FLIGHTS
    )
    exposure = float(weekday_factors @ weights @ month_factors) or 1.0
    return _SeasonalFactors(
        weekday_factors.tolist(), month_factors.tolist(), growth, exposure
    )
