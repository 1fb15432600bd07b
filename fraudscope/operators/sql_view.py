"""Ad-hoc SQL over transactions, bound to raw or prepared rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query(df: DataFrame, sql: str, view: str = "transactions") -> DataFrame:
    """Run ``sql`` with ``df`` bound to the temporary view ``view`` (default ``transactions``).

    The statement goes through Catalyst like any DataFrame code, so filters and
    projections reach the scan of ``df``.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
