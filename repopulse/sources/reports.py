"""Writing report documents and reading them back as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.schemas import METRIC_NAMES, REPORT_DOCUMENT


def write_report(document: DataFrame, path: str) -> None:
    """Write report documents as compact JSON lines, replacing the previous output."""
    document.write.mode("overwrite").json(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Report documents back as one row per grain and array position.

    The document is read with its declared schema. Every grain's arrays must
    have the same length: a document whose arrays differ fails the job
    (``raise_error``) instead of being silently truncated.
    """
    doc = spark.read.schema(REPORT_DOCUMENT).json(path)
    grains = doc.select(F.explode("timeseries").alias("grain", "s"))
    arrays = ["date", *METRIC_NAMES]
    lengths = [F.size(F.col(f"s.{a}")) for a in arrays]
    same = F.lit(True)
    for ln in lengths[1:]:
        same = same & (ln == lengths[0])
    checked = grains.withColumn(
        "_ok", F.when(same, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("report arrays differ in length for grain "), F.col("grain"))))
    ).where("_ok")
    zipped = F.arrays_zip(*[F.col(f"s.{a}").alias(a) for a in arrays])
    return checked.select("grain", F.posexplode(zipped).alias("position", "_v")).select(
        "grain", F.col("position").cast("int").alias("position"), *[F.col(f"_v.{a}").alias(a) for a in arrays]
    )


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The headline figures of report documents and the time each was updated, one row per document."""
    return spark.read.schema(REPORT_DOCUMENT).json(path).select("summary.*", "updated_at")
