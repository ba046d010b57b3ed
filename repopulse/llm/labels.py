"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_ROWS = 40_000


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written in decimal, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled(docs: DataFrame, labels: DataFrame, column: str, most: int = MOST_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``most`` labelled documents, chosen by a hash of their ids.

    Models are fitted on these; everything else reads all documents. Rows without id or label are
    left out, and so are null texts. An id labelled more than once counts as 1 if any of them says so.
    """
    known = labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(column).alias("label"))
    share = most / max(known.count(), 1)
    chosen = known.where(F.xxhash64("doc_id") <= min(int(share * 2**64) - 2**63, 2**63 - 1))
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")  # about ``most`` rows
