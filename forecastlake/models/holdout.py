"""Predicates for a time-based split into training and holdout data.

Both predicates apply to warehouse rows before they are paired with outcomes. An outcome has the
same forecast time as its case and a later fetch time, so either predicate keeps the outcome
whenever it keeps the case.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def settled_before(cutoff: date) -> Column:
    """Match rows with a forecast time before the cutoff; their outcomes were fetched by then."""
    return F.col("forecast_time") < cutoff.isoformat()


def fetched_from(cutoff: date) -> Column:
    """Match rows fetched on or after the cutoff, which are held out from training."""
    return F.expr(f"fetched_at >= TIMESTAMP_NTZ '{cutoff}'")
