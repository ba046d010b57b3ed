"""Reading tables for text jobs, and running Arrow functions over them in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 2000
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bounded(spark: SparkSession) -> None:
    """Hold the Arrow batches that Python workers get to a few megabytes, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def with_own_columns(df: DataFrame, used: Iterable[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(df)`` with the columns of ``df``, whatever helper columns ``change`` adds on its way.

    ``change`` sees the columns in ``used`` under their names and all others under names that no
    helper has, so that it can't overwrite them.
    """
    names = [c if c in used else f"own_column_{i}" for i, c in enumerate(df.columns)]
    changed = change(df.toDF(*names))
    return changed.select(*(F.col(f"`{name}`").alias(c) for name, c in zip(names, df.columns)))


def slices(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """The texts in order, in parts of about ``most_bytes``; a longer text is a part of its own."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // most_bytes
    cuts = [0, *np.flatnonzero(np.diff(part)) + 1, len(texts)]
    for low, high in zip(cuts, cuts[1:]):
        yield texts[low:high]


def add_columns(df: DataFrame, make: Callable[[pa.RecordBatch], dict[str, pa.Array]], part_bytes: int | None = None, **types: str) -> DataFrame:
    """``df`` with the columns that ``make`` returns for each batch; existing columns of these names give way.

    ``types`` names the columns and their Spark types. The rest of a row passes through as it is. With
    ``part_bytes``, a batch is cut into parts with about so much of ``text``, and each is passed on when it is done.
    """
    bounded(df.sparkSession)
    kept = df.drop(*types)
    names = kept.columns
    columns = {f.name: f.dataType.simpleString() for f in kept.schema} | types
    schema = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in columns.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for rows in map(len, slices(batch["text"], part_bytes)) if part_bytes else [len(batch)]:
                part = batch.slice(low, rows)
                made = make(part)
                yield pa.RecordBatch.from_arrays([*(part[k] for k in names), *(made[k] for k in types)], [*names, *types])
                low += rows

    return df.mapInArrow(run, schema)
