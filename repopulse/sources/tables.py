"""Reading the activity tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.schemas import TABLES

REPORT_INPUTS = ("commits", "issues", "pull_requests", "stars", "users", "assets")


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(tables_dir, f"{name}.{fmt}") if "://" not in tables_dir else f"{tables_dir}/{name}.{fmt}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet`` read with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, names: Iterable[str] = REPORT_INPUTS) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}


def _as_text_schema(schema: T.StructType) -> T.StructType:
    """The schema with timestamps and booleans read as text, for text formats."""
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.BooleanType)):
            fields.append(T.StructField(f.name, T.StringType()))
        else:
            fields.append(f)
    return T.StructType(fields)


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Type text timestamps and 0/1 or true/false flags; text that does not parse becomes NULL."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.coalesce(F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
                           F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
                           F.try_to_timestamp(c))
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(F.lower(c).isin("1", "true", "t"), F.lit(True)).when(
                F.lower(c).isin("0", "false", "f"), F.lit(False))
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_activity(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one activity table export in Parquet, JSON or CSV with its declared schema.

    Columns bind by name. In text formats, timestamps (RFC 3339 or
    ``yyyy-MM-dd HH:mm:ss``, UTC) and flags are parsed with the ``try_``
    functions, so a malformed value becomes NULL instead of failing the job.
    """
    schema = TABLES[table]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    text_schema = _as_text_schema(schema)
    if fmt == "json":
        raw = spark.read.schema(text_schema).json(path)
    elif fmt == "csv":
        raw = spark.read.schema(text_schema).option("header", True).option("multiLine", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return _typed(raw, schema)
