"""Helpers shared by the corpus operators: staged tables, free column names, shared files."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vantage.session import fresh_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read of the table, and every later
    use sees the same rows in the same file splits.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet, whatever the case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def schema_with(df: DataFrame, **added: str) -> StructType:
    """The schema of ``df`` with further columns, given as name=type."""
    schema = StructType(list(df.schema.fields))
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return schema


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a shared folder's URI, usable from any executor."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))
