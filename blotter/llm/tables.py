"""Carrying a document table through an operator: id and text apart, every other column as one struct."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def named(column: str):
    """A column by its exact name, dots and backticks included."""
    return F.col("`" + column.replace("`", "``") + "`")


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column has."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def document_table(docs: DataFrame, id_col: str, text_col: str, drop: Iterable[str] = ()) -> DataFrame:
    """Columns ``_id`` (long), ``_text`` (string) and ``row``, a struct of the other columns but those in ``drop``."""
    leave = {id_col.lower(), text_col.lower(), *(c.lower() for c in drop)}
    others = [named(c) for c in docs.columns if c.lower() not in leave]
    # A struct needs a field, also where there are no other columns.
    row = F.struct(*others, F.lit(True).alias(unused(docs, "_row"))).alias("row")
    return docs.select(row, named(id_col).cast("long").alias("_id"), named(text_col).cast("string").alias("_text"))


def with_row(done: DataFrame, docs: DataFrame, id_col: str, text_col: str, new: list[str]) -> DataFrame:
    """The columns of ``docs`` in their order, id and text taken from ``done``, followed by the ``new`` ones."""
    names = {c.lower() for c in new}
    own = {id_col.lower(): "_id", text_col.lower(): "_text"}
    columns = [
        (named(own[c.lower()]) if c.lower() in own else F.col("row").getField(c)).alias(c)
        for c in docs.columns
        if c.lower() not in names
    ]
    return done.select(*columns, *[named(c) for c in new])
