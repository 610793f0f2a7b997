"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Readers take the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table this library writes, or an empty frame if nothing is there yet.

    Only a missing path counts as empty; any other read error propagates.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
