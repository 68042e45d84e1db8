"""Write a job's result as a table and go on from what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowlens.session import fresh_folder


def written(df: DataFrame, label: str, out_folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``out_folder``, or a fresh folder named after ``label``, and read it back."""
    path = out_folder or fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
