"""Current state of repeatedly fetched records, and exact-duplicate removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_state(df: DataFrame, id_col: str = "id", version_col: str = "updated_at",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``id_col``: the row with the largest ``version_col``.

    Rows equal in id and version are copies, so ties are harmless. Written as
    an aggregation (``max_by`` of the row), which combines map-side before the
    shuffle, so a record fetched many times costs one row per task, not one
    per fetch. Pass ``columns`` to carry only what the caller needs.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    if id_col not in cols:
        cols = [id_col] + cols
    if version_col not in cols:
        cols = cols + [version_col]
    payload = [c for c in cols if c != id_col]
    return (
        df.groupBy(id_col)
        .agg(F.max_by(F.struct(*payload), F.col(version_col)).alias("_row"))
        .select(id_col, *[F.col(f"_row.{c}").alias(c) for c in payload])
        .select(*cols)
    )


def distinct_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key``; the remaining columns of equal keys are equal copies."""
    return df.dropDuplicates(list(key))
