"""Reading stored tables: by folder and name, by catalog name, or through a parameterised query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import DATED_COLUMNS, DATED_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole table by its catalog name (``table``, ``db.table`` or ``catalog.db.table``)."""
    return spark.table(name)


def scan_table_by_parts(spark: SparkSession, catalog: str | None, database: str | None, table: str) -> DataFrame:
    """Read a table named by its parts, each quoted so unusual names survive."""
    parts = [p for p in (catalog, database, table) if p]
    return spark.table(".".join(f"`{p.replace('`', '``')}`" for p in parts))


def query_named_table(spark: SparkSession, sql: str, table: str, **args) -> DataFrame:
    """Run ``sql`` whose source is written ``IDENTIFIER(:source)`` against the table named ``table``.

    The name is bound as a parameter, never pasted into the text, so the same
    statement serves any source chosen at run time.
    """
    return spark.sql(sql, args={"source": table, **args})


def read_dated(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored dated table and restore its declared column order.

    A month-partitioned layout moves ``Month`` last on read; selecting the
    declared order puts it back.  The explicit schema also lets an empty
    table be read, which has no files to infer one from.
    """
    return spark.read.schema(DATED_SCHEMA).parquet(path).select(*DATED_COLUMNS)
