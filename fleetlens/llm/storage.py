"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fleetlens.session import ensure_checkpoint_dir


class StoredTable:
    """A DataFrame written once as Parquet and read back.

    The rows survive the loss of any executor and later steps start from them instead of
    repeating the work.  ``discard`` removes the files of a table that no later step reads.
    """

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._path = f"{ensure_checkpoint_dir(self._spark).rstrip('/')}/corpus-tables/{uuid.uuid4().hex}"
        df.write.mode("error").parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back."""
    return StoredTable(df).df
