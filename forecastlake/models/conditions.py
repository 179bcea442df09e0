"""Weather condition models: rain probability and imputation of missing descriptions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.weather import condition, plausible_or_null, wet
from forecastlake.models.backoff import BackoffModel
from forecastlake.models.holdout import fetched_from, settled_before
from forecastlake.operators.blocks import overlapping_blocks
from forecastlake.operators.history import distinct_rows
from forecastlake.operators.outcomes import build_verification_cases
from forecastlake.schemas import FORECAST_KEY, LINEAGE_COLUMNS
from forecastlake.session import materialize

_RAIN_CONTEXTS = [
    ("condition", "lead_day", "pressure_band"),
    ("condition", "lead_day"),
    ("wet",),
]
_DESCRIPTION_CONTEXTS = [
    ("before", "after", "chill", "calm"),
    ("before", "after"),
    ("adjacent",),
]


def rain_cases(history: DataFrame) -> DataFrame:
    """Build verification cases with ``wet`` and its ``outcome`` from rows with a description."""
    labeled = history.filter("description IS NOT NULL").select(
        *FORECAST_KEY, "description", "pressure", wet().alias("wet"), *LINEAGE_COLUMNS
    )
    return build_verification_cases(labeled, "wet")


@dataclass(frozen=True)
class RainModel:
    """Estimates rain probability from past cases with similar description, lead and pressure."""

    shares: BackoffModel

    @classmethod
    def fit(cls, cases: DataFrame) -> "RainModel":
        """Fit outcome rates on `rain_cases`. Additive smoothing (0.5) avoids rates of 0 and 1."""
        rate = F.expr("(sum(outcome * examples) + 0.5D) / (sum(examples) + 1)")
        train_df = cls._with_features(cases)
        return cls(
            BackoffModel.fit(
                train_df, _RAIN_CONTEXTS, "outcome", rate, least_examples=100
            )
        )

    def apply(self, forecasts: DataFrame) -> DataFrame:
        """Add ``probability``, falling back to the ``wet`` flag where there is no training data."""
        predictions = self.shares.predict(self._with_features(forecasts), "share")
        probability = F.coalesce("share", F.col("wet").cast("double"))
        return predictions.select(*forecasts.columns, probability.alias("probability"))

    @staticmethod
    def _with_features(forecasts: DataFrame) -> DataFrame:
        return forecasts.withColumns(
            {
                "wet": wet(),
                "condition": condition(),
                "lead_day": F.expr("least(int(lead), 5)"),
                "pressure_band": F.floor(plausible_or_null("pressure") / 10),
            }
        )


def rain_chances(history: DataFrame, cutoff: date) -> DataFrame:
    """Predict the ``probability`` of a wet outcome for cases fetched on or after ``cutoff``."""
    model = RainModel.fit(rain_cases(history.filter(settled_before(cutoff))))
    predictions = model.apply(rain_cases(history.filter(fetched_from(cutoff))))
    return predictions.select("snapshot_name", "pos", "wet", "outcome", "probability")


def _with_neighbouring_labels(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add the adjacent list entries' labels as ``before`` and ``after``."""
    entries, window = overlapping_blocks(
        distinct_rows(df),
        ["fetched_at", "snapshot_name"],
        "pos",
        length=4_096,
        behind=1,
        ahead=1,
    )
    neighbour_labels = {
        name: F.when(
            F.lag("pos", offset).over(window) == F.col("pos").cast("bigint") - offset,
            F.lag("label", offset).over(window),
        )
        for name, offset in (("before", 1), ("after", -1))
    }
    return entries.withColumns(neighbour_labels).filter("own").drop("block", "own")


def imputed_descriptions(history: DataFrame, cutoff: date) -> DataFrame:
    """Predict the condition for unlabeled rows and all rows fetched on or after ``cutoff``.

    Weather changes gradually, so the adjacent entries are the strongest predictors. Temperature and
    wind distinguish snow from rain and fog from cloud. A row's own description is never used to
    compute its ``predicted`` value.
    """
    features_df = history.select(
        *LINEAGE_COLUMNS,
        condition().alias("label"),
        F.expr("int(temperature_celsius < 0) + int(temperature_celsius < 5) AS chill"),
        F.expr("wind_speed < 2 AS calm"),
    )
    df = materialize(_with_neighbouring_labels(features_df))
    df = df.withColumn("adjacent", F.coalesce("before", "after"))
    label_mode = F.expr("min_by(label, struct(-examples, label))")
    train_df = df.filter(F.isnotnull("label") & ~fetched_from(cutoff))
    model = BackoffModel.fit(
        train_df, _DESCRIPTION_CONTEXTS, "label", label_mode, least_examples=3
    )
    inference_df = df.filter(F.isnull("label") | fetched_from(cutoff))
    return model.predict(inference_df, "predicted").select(
        "snapshot_name", "pos", "label", "predicted"
    )
