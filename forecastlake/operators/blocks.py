"""Bounded windows over arbitrarily long series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec


def overlapping_blocks(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    length: int,
    behind: int,
    ahead: int = 0,
) -> tuple[DataFrame, WindowSpec]:
    """Partition each key's series into blocks of ``length`` along the integer ``position_col``.

    Rows near a boundary are replicated into adjacent blocks, so the returned window includes all
    rows up to ``behind`` positions before and ``ahead`` positions after each original row. After
    computing window columns, filter on ``own`` to drop the replicas.
    """
    first_block = f"floor((bigint({position_col}) - {ahead}) / {length})"
    last_block = f"floor((bigint({position_col}) + {behind}) / {length})"
    replicated = df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    flagged = replicated.selectExpr(
        "*", f"block = floor({position_col} / {length}) AS own"
    )
    return flagged, Window.partitionBy(*keys, "block").orderBy(position_col)
