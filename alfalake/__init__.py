"""alfalake: a Spark-native literacy-indicator lake.

Bronze, Silver and Gold layers for yearly literacy indicators and targets of
states and municipalities, an event-stream ingest, data-quality and
profiling reports, and lake health checks, all written as Spark DataFrame
jobs.
"""

__version__ = "1.0.0"
