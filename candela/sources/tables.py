"""Typed reads and writes of the warehouse tables.

A :class:`TableSet` names a folder that holds one Parquet table per name
(``<root>/<name>.parquet`` or a folder of that name).  Reads always use the
declared schema.  Writes go to a separate folder given by the caller, so a
job never overwrites the files it is reading.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela import schemas


@dataclass
class TableSet:
    """A folder of Parquet tables, read with declared schemas."""

    spark: SparkSession
    root: str
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        s = schema or schemas.TABLES[name]
        return self.spark.read.schema(s).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)


def empty(spark: SparkSession, name_or_schema: str | T.StructType) -> DataFrame:
    """An empty DataFrame with a table's schema."""
    s = schemas.TABLES[name_or_schema] if isinstance(name_or_schema, str) else name_or_schema
    # Planned as a relation without rows, so that joins and unions with it cost nothing.
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in s.fields]).where(F.lit(False))


def conform(df: DataFrame, name_or_schema: str | T.StructType) -> DataFrame:
    """Select and cast a DataFrame's columns to a table's declared schema."""
    s = schemas.TABLES[name_or_schema] if isinstance(name_or_schema, str) else name_or_schema
    cols = []
    for f in s.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write a table as Parquet, optionally partitioned.

    With ``mode="overwrite"`` and the session's dynamic partition overwrite,
    only the partitions present in ``df`` are replaced.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_written(spark: SparkSession, path: str, name_or_schema: str | T.StructType) -> DataFrame:
    """Read back a table written by :func:`write_table`, in declared column order."""
    s = schemas.TABLES[name_or_schema] if isinstance(name_or_schema, str) else name_or_schema
    df = spark.read.parquet(path)
    return conform(df, s)



def ntz(value: str) -> F.Column:
    """A ``timestamp_ntz`` literal from ISO text."""
    return F.lit(_dt.datetime.fromisoformat(value).isoformat(sep=" ")).cast("timestamp_ntz")
