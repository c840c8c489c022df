"""Intermediate tables in the shared work folder.

A result that several later steps read is written once as Parquet and read
back.  That cuts its lineage: when an executor is lost, its tasks read the
written files again instead of starting from the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candela.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work area and read back."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
