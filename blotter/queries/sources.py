"""The input tables of the registered queries, read from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.versions import current_records
from blotter.sources.tables import read_table


def incidents(spark: SparkSession, root: str) -> DataFrame:
    """The raw incident table (22 columns, as extracts deliver them)."""
    return read_table(spark, root, "incident_records")


def revisions(spark: SparkSession, root: str) -> DataFrame:
    """The change feed of later revisions and deletes."""
    return read_table(spark, root, "incident_revisions")


def current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every record (latest update per ID), 22 columns."""
    return current_records(incidents(spark, root))


def lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A reference table: ``iucr_codes``, ``community_areas`` or ``police_beats``."""
    return read_table(spark, root, name)
