"""Lineage columns carried by Bronze tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIPELINE_VERSION = "1.0.0"
LINEAGE_COLUMNS = ("_ingestion_timestamp", "_source_file", "_pipeline_version")


def utc_instant(now: datetime | None = None) -> str:
    """An ISO-8601 UTC instant, the clock of one ingest run."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).isoformat()


def add_lineage(df: DataFrame, source_file: str | Column, ingested_at: str | None = None,
                version: str = PIPELINE_VERSION) -> DataFrame:
    """Append the three lineage columns.

    ``ingested_at`` is one instant for the whole table (taken once on the
    Spark driver, not per row); ``source_file`` is a file name or a column.
    """
    src = F.lit(source_file) if isinstance(source_file, str) else source_file
    return df.withColumns({
        "_ingestion_timestamp": F.lit(ingested_at or utc_instant()),
        "_source_file": src.cast("string"),
        "_pipeline_version": F.lit(version),
    })


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop whichever lineage columns are present."""
    return df.drop(*[c for c in LINEAGE_COLUMNS if c in df.columns])
