"""Bias correction and prediction intervals for early temperature forecasts, fit on revisions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.models.holdout import fetched_from, settled_before
from forecastlake.operators.outcomes import build_temperature_cases
from forecastlake.operators.skew import lookup_join
from forecastlake.session import checkpoint, materialize

# The bias stops growing beyond the usual five-day forecast horizon.
_DRIFT_DAYS = "least(lead, 5D)"
_LEAD_DAY = "least(int(lead), 4) AS lead_day"
# Weight of the global prior in each city's fit, as an equivalent number of cases.
_PRIOR_CASES = 30
# Typical per-city temperature variance, used to scale the prior for the temperature coefficient.
_PRIOR_VARIANCE = 25


@dataclass(frozen=True)
class Correction:
    """Per-city ridge regression of forecast error on lead time and forecast temperature.

    The lead term models the city's drift. The temperature term shrinks extreme forecasts toward the
    city's mean according to their past error. The fit is regularized toward ``drift``, the global
    error per day of lead time, which is also the only correction for cities without history.

    ``cities`` holds the per-city terms added to it: ``offset``, ``per_day`` and ``per_degree``.
    """

    cities: DataFrame
    drift: float

    @classmethod
    def fit(cls, cases: DataFrame) -> "Correction":
        """Compute each city's moments in one aggregation and solve its two normal equations."""
        pairs = (
            "days_days",
            "days_celsius",
            "celsius_celsius",
            "days_error",
            "celsius_error",
        )
        moments = checkpoint(
            cases.selectExpr(
                "city_name",
                f"{_DRIFT_DAYS} AS days",
                "temperature_celsius AS celsius",
                "temperature_celsius - outcome AS error",
            )
            .groupBy("city_name")
            .agg(
                F.count("*").alias("n"),
                *(F.avg(name).alias(name) for name in ("days", "celsius", "error")),
                *(F.covar_pop(*pair.split("_")).alias(pair) for pair in pairs),
            )
        )
        drift = moments.selectExpr("sum(n * error) / sum(n * days)").first()[0] or 0.0

        penalty = _PRIOR_CASES / F.col("n")
        days_days = F.col("days_days") + penalty
        days_celsius = F.col("days_celsius")
        celsius_celsius = F.col("celsius_celsius") + penalty * _PRIOR_VARIANCE
        days_residual = F.col("days_error") - drift * F.col("days_days")
        celsius_residual = F.col("celsius_error") - drift * days_celsius
        determinant = days_days * celsius_celsius - days_celsius * days_celsius
        per_day = (
            celsius_celsius * days_residual - days_celsius * celsius_residual
        ) / determinant
        per_degree = (
            days_days * celsius_residual - days_celsius * days_residual
        ) / determinant
        mean_residual = (F.col("error") - drift * F.col("days")) / (1 + penalty)
        offset = mean_residual - per_day * F.col("days") - per_degree * F.col("celsius")
        coefficients = {"offset": offset, "per_day": per_day, "per_degree": per_degree}
        return cls(
            moments.withColumns(coefficients).select("city_name", *coefficients), drift
        )

    def apply(self, forecasts: DataFrame) -> DataFrame:
        """Add ``corrected_celsius``, using only ``city_name``, ``lead`` and the temperature."""
        city_bias = F.expr(
            f"offset + per_day * {_DRIFT_DAYS} + per_degree * temperature_celsius"
        )
        bias = self.drift * F.expr(_DRIFT_DAYS) + F.zeroifnull(city_bias)
        corrected = (F.col("temperature_celsius") - bias).alias("corrected_celsius")
        joined = lookup_join(forecasts, self.cities, ["city_name"], "left")
        return joined.select(*forecasts.columns, corrected)


@dataclass(frozen=True)
class Intervals:
    """Quantiles of the training residuals of a `Correction`, per city and lead day.

    Bounds for cities with few cases are shrunk toward the median bounds across cities.
    """

    bounds: DataFrame

    @classmethod
    def fit(cls, corrected: DataFrame, coverage: float) -> "Intervals":
        """Approximate the quantiles that enclose the central ``coverage`` fraction of residuals."""
        tail = (1 - coverage) / 2
        bounds = F.percentile_approx(
            F.expr("outcome - corrected_celsius"), [tail, 1 - tail], 1_000
        )
        by_city_and_lead = corrected.groupBy("city_name", F.expr(_LEAD_DAY))
        return cls(
            checkpoint(
                by_city_and_lead.agg(F.count("*").alias("n"), bounds.alias("own"))
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``low_celsius`` and ``high_celsius`` around ``corrected_celsius``."""
        medians = "array(percentile_approx(own[0], 0.5), percentile_approx(own[1], 0.5)) AS typical"
        medians_by_lead_day = self.bounds.groupBy("lead_day").agg(F.expr(medians))

        def bound_expr(index: int, name: str) -> str:
            weighted = f"coalesce(n * own[{index}], 0)"
            prior = f"coalesce(typical[{index}], 0)"
            offset = f"({weighted} + {_PRIOR_CASES} * {prior}) / (coalesce(n, 0) + {_PRIOR_CASES})"
            return f"corrected_celsius + {offset} AS {name}"

        return (
            df.selectExpr("*", _LEAD_DAY)
            .transform(lookup_join, self.bounds, ["city_name", "lead_day"], "left")
            .join(F.broadcast(medians_by_lead_day), "lead_day", "left")
            .selectExpr(
                *df.columns, bound_expr(0, "low_celsius"), bound_expr(1, "high_celsius")
            )
        )


def corrected_cases(history: DataFrame, cutoff: date) -> DataFrame:
    """Fit a correction on outcomes before ``cutoff`` and apply it to cases fetched from then on."""
    correction = Correction.fit(
        build_temperature_cases(history.filter(settled_before(cutoff)))
    )
    return correction.apply(
        build_temperature_cases(history.filter(fetched_from(cutoff)))
    )


def with_prediction_intervals(
    forecasts: DataFrame, train_df: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Bias-correct ``forecasts`` and add prediction intervals with the target ``coverage``.

    Both models are fitted on cases built from the warehouse rows in ``train_df``.
    """
    cases = build_temperature_cases(train_df)
    cases = materialize(
        cases.select("city_name", "lead", "temperature_celsius", "outcome")
    )
    correction = Correction.fit(cases)
    return Intervals.fit(correction.apply(cases), coverage).apply(
        correction.apply(forecasts)
    )


def bounded_cases(history: DataFrame, cutoff: date, coverage: float = 0.8) -> DataFrame:
    """Return the rows of `corrected_cases` with intervals from `with_prediction_intervals`."""
    holdout_df = build_temperature_cases(history.filter(fetched_from(cutoff)))
    return with_prediction_intervals(
        holdout_df, history.filter(settled_before(cutoff)), coverage
    )
