"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fraudscope.session import run_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared folder once and return the table.

    Later steps neither compute the rows again nor depend on the executors that made them, and
    Spark knows the table's size when it plans their joins.
    """
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
