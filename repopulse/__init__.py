"""repopulse: activity analytics for software repositories on Spark.

Pure DataFrame -> DataFrame operators (``repopulse.operators``), typed sources
and sinks (``repopulse.sources``), scalar column helpers
(``repopulse.functions``), report and maintenance jobs over a folder of tables
(``repopulse.plans``) and Structured Streaming jobs (``repopulse.streaming``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
