"""Where jobs write their results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from replyscope.session import new_work_dir
from replyscope.sources.sinks import write_version


def write_table(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the written rows.

    ``out`` is the folder holding the tables; without it a fresh folder under the
    shared checkpoint folder is used.
    """
    spark = df.sparkSession
    base = out if out is not None else new_work_dir(spark, "tables")
    path = write_version(df, f"{base.rstrip('/')}/{name}")
    return spark.read.schema(df.schema).parquet(path)
