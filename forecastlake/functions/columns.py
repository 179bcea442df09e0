"""Small helpers for building column expressions."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Return a Column given a column or its name, as Spark's built-in functions accept."""
    return F.col(value) if isinstance(value, str) else value


def is_one_of(col_name: str, values: Collection[str]) -> Column:
    """Test membership like ``isin``, using one JVM call instead of several per value."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"{col_name} IN ({literals})") if values else F.lit(False)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    labels = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*labels), "")
