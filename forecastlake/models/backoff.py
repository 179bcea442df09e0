"""A backoff model that predicts from the most specific context with enough training examples."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastlake.operators.skew import Lookup


def _context_key(features: Sequence[str]) -> Column:
    """Hash feature names and values into a single join key. Null is treated as its own value."""
    hash_args = "".join(f", '{name}', {name}" for name in features)
    return F.expr(f"xxhash64({len(features)}{hash_args})")


@dataclass(frozen=True)
class BackoffModel:
    """A lookup table of predictions by context, trained in a single counting pass.

    ``contexts`` are lists of feature columns, ordered from most to least specific. A row that
    matches no context falls back to ``overall``, the prediction over all training rows.
    """

    contexts: Sequence[Sequence[str]]
    predictions: Lookup
    overall: str | float | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        contexts: Sequence[Sequence[str]],
        target: str,
        estimate: Column,
        least_examples: int,
    ) -> "BackoffModel":
        """Fit ``estimate``, an aggregate over ``target`` values and their ``examples`` counts."""
        features = sorted({feature for context in contexts for feature in context})
        context_keys = F.array(*map(_context_key, [*contexts, ()]))
        is_overall = F.col("context") == _context_key(())
        predictions = Lookup.measure(
            examples.groupBy(*features, target)
            .count()
            .withColumn("context", F.explode(context_keys))
            .groupBy("context", target)
            .agg(F.sum("count").alias("examples"))
            .groupBy("context")
            .agg(estimate.alias("prediction"), F.sum("examples").alias("support"))
            .filter((F.col("support") >= least_examples) | is_overall)
            .drop("support")
        )
        overall = predictions.rows.filter(is_overall).first()
        return cls(contexts, predictions, overall.prediction if overall else None)

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction as ``output_column``; null only if there was no training data."""
        predicted = df.withColumn(output_column, F.lit(self.overall))
        for features in reversed(self.contexts):
            keyed = predicted.withColumn("context", _context_key(features))
            joined = self.predictions.join(keyed, ["context"], "left")
            predicted = joined.select(
                *df.columns,
                F.coalesce("prediction", output_column).alias(output_column),
            )
        return predicted
