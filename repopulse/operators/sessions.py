"""Sessions: an actor's events that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_starts(events: DataFrame, actor: str, at: str, pause_seconds: int) -> DataFrame:
    """``events`` with ``started_at``, the time of the first event of its session.

    A session ends where the actor's next event is more than ``pause_seconds`` later. Each day of an actor is
    cut first; only its stretches, of which a day has few, are then put together in time order. So
    an actor with a large part of all events is spread over their days. Null times are not allowed.
    """
    def cut(rows: DataFrame, parts: list[str], begin: str, end: str, into: str) -> DataFrame:
        """Add ``into``, the begin of the first row that later ones follow without a long pause."""
        w = Window.partitionBy(*parts).orderBy(begin)
        pause = F.unix_micros(begin) - F.unix_micros(F.lag(end).over(w))
        fresh = F.when(pause.isNull() | (pause > pause_seconds * 1_000_000), F.col(begin))
        return rows.withColumn("__fresh", fresh).withColumn(into, F.last("__fresh", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("__fresh")

    of_day = cut(events.withColumn("__day", F.to_date(at)), [actor, "__day"], at, at, "__stretch")
    stretches = of_day.groupBy(actor, "__stretch").agg(F.max(at).alias("__end"))
    joined = cut(stretches, [actor], "__stretch", "__end", "started_at").select(actor, "__stretch", "started_at")
    return of_day.join(joined, [actor, "__stretch"]).drop("__day", "__stretch")
