"""Reading tables that may not have been written yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# No such folder, and a folder without data files.
NOT_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_if_written(spark: SparkSession, *paths: str, **options: str) -> DataFrame | None:
    """The Parquet rows below ``paths``, or None if nothing was written there; any other error is raised."""
    try:
        return spark.read.options(**options).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() not in NOT_WRITTEN:
            raise
        return None


def make_folder(spark: SparkSession, path: str) -> None:
    """Creates the folder at ``path`` unless it is there, so that a stream can start before the first write."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
